"""Deduplication and top-N selection by key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from martwright.functions import ColumnOrName
from martwright.operators import Keys, as_key_list


def top_rows(
    df: DataFrame, keys: Keys, *order: ColumnOrName, count: int, number: str = "place"
) -> DataFrame:
    """Return the first `count` rows per key by `order`, numbered from 1 in the column `number`.

    Spark also applies the limit before the shuffle, so each task emits at most `count` rows for a
    hot key. `order` must break every tie that would affect the result.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_key_list(keys)).orderBy(*order)
    )
    return df.withColumn(number, row_number).filter(col(number) <= count)


def top_row(df: DataFrame, keys: Keys, *order: ColumnOrName) -> DataFrame:
    """Return the first row per key by `order`."""
    return top_rows(df, keys, *order, count=1, number="_place").drop("_place")


def get_latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each id in a versioned table, whether active or not."""
    return top_row(versions, key, desc("updated_at"))


def filter_active(df: DataFrame) -> DataFrame:
    return df.filter(col("current_active") == 1).drop("current_active")


def get_current_rows(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest active version of each id. Ids without one are treated as deleted."""
    return get_latest_versions(filter_active(versions), key).drop("updated_at")
