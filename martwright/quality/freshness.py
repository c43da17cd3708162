"""Source availability and freshness checks to run before a rebuild or refresh."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from martwright.functions.dates import from_millis, hours_between, moment
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.sources.schemas import SOURCE_SCHEMAS

# Columns that record when a row last changed, in order of preference.
CHANGE_TIME_COLUMNS = ("loaded_at", "updated_at", "created_at")


def _last_change_time(df: DataFrame) -> Column:
    dtypes = dict(df.dtypes)
    for name in CHANGE_TIME_COLUMNS:
        if name in dtypes:
            return from_millis(F.max(name)) if dtypes[name] == "bigint" else F.max(name)
    return lit(None).cast("timestamp_ntz")


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each source's row count, last change time in UTC and lag in hours behind `as_of`."""
    extract = Extract(spark, source_dir)
    summaries = (
        extract.table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            _last_change_time(extract.table(name)).alias("last_change"),
        )
        for name in SOURCE_SCHEMAS
    )
    return reduce(DataFrame.union, summaries).withColumn(
        "hours_behind", hours_between("last_change", moment(as_of))
    )
