"""CSV export and import of the manually maintained mapping sheets."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, url_encode, when

from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.sheets import COMPOSITE_KEY_SHEETS
from martwright.sources.tables import Table
from martwright.staging import staged

# RFC 4180 quoting without whitespace trimming. An empty field is null, and "" is an empty string.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sheets(entries: DataFrame, csv_dir: str) -> None:
    """Write `entries` to the new directory `csv_dir` for editing, partitioned by sheet."""
    by_sheet = entries.withColumn("name", url_encode("sheet")).hint("rebalance", "name")
    by_sheet.write.options(**CSV_DIALECT).partitionBy("name").csv(csv_dir)


def read_sheets(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read all CSV files under `csv_dir`, keeping the text of corrupt records in `malformed`."""
    # The reader also parses "" as null unless nullValue is set to something else.
    null_sentinel = uuid4().hex
    return (
        spark.read.schema(SOURCE_SCHEMAS["mapping_sheets"] + ", malformed string")
        .options(
            **CSV_DIALECT, multiLine=True, recursiveFileLookup=True, enforceSchema=False
        )
        .options(nullValue=null_sentinel, columnNameOfCorruptRecord="malformed")
        .csv(csv_dir)
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per sheet and key, with an entry count and a conflict flag."""
    values = struct("value1", "value2")
    second_key = when(col("sheet").isin(*COMPOSITE_KEY_SHEETS), col("key2")).alias(
        "key2"
    )
    return entries.groupBy("sheet", "key1", second_key).agg(
        F.max("row_id").alias("row_id"),
        max_by("value1", "row_id").alias("value1"),
        max_by("value2", "row_id").alias("value2"),
        count("*").alias("entries"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )


def load_sheets(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the lookup table with the sheets in `csv_dir` and return the stored table.

    Rows that are malformed or have an incomplete key are written to a quarantine table.
    """
    has_incomplete_key = (
        col("row_id").isNull()
        | col("sheet").isNull()
        | col("key1").isNull()
        | (col("sheet").isin(*COMPOSITE_KEY_SHEETS) & col("key2").isNull())
    )
    is_invalid = col("malformed").isNotNull() | has_incomplete_key
    with staged(read_sheets(spark, csv_dir)) as entries:
        Table(spark, f"{output_dir}/sheets_quarantine").replace(
            entries.filter(is_invalid)
        )
        lookups = get_latest_entries(entries.filter(~is_invalid))
        return Table(spark, f"{output_dir}/sheet_lookups").replace(lookups)
