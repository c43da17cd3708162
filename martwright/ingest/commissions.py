"""Ingest commission documents delivered as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, from_json, when, zeroifnull

from martwright.functions.money import list_total
from martwright.sources.schemas import SOURCE_SCHEMAS
from martwright.sources.tables import Table
from martwright.staging import staged


def parse_commissions(raw_lines: DataFrame) -> DataFrame:
    """Parse each line into a typed `document`, or keep it as `raw_line` if any part is invalid."""
    schema = SOURCE_SCHEMAS["order_commissions"] + ", broken string"
    parsed = from_json("value", schema, {"columnNameOfCorruptRecord": "broken"})
    document = col("document")
    is_valid = document["broken"].isNull() & document["commission_id"].isNotNull()
    return raw_lines.withColumn("document", parsed).select(
        when(is_valid, document.dropFields("broken")).alias("document"),
        when(~is_valid, col("value")).alias("raw_line"),
    )


def load_commissions(spark: SparkSession, json_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the commission table with the documents in `json_dir` and return the stored table.

    Invalid lines are written unchanged to a quarantine directory.
    """
    with staged(parse_commissions(spark.read.text(json_dir))) as parsed_lines:
        quarantine = Table(
            spark, f"{output_dir}/commissions_quarantine", file_format="text"
        )
        quarantine.replace(parsed_lines.select("raw_line").dropna())
        documents = parsed_lines.filter(col("raw_line").isNull()).select("document.*")
        return Table(spark, f"{output_dir}/commissions").replace(documents)


def compute_control_totals(documents: DataFrame) -> DataFrame:
    """Compute control totals per commission document to reconcile a load with the source system."""
    lines = col("order_commission_lines")
    whole_order_lines = F.filter(
        lines["order_line_id"], lambda line_id: line_id.isNull()
    )
    return documents.select(
        "commission_id",
        "order_id",
        "created_at",
        "flags",
        array_size(lines["order_line_id"]).cast("bigint").alias("line_count"),
        zeroifnull(array_size(whole_order_lines))
        .cast("bigint")
        .alias("whole_order_lines"),
        list_total(lines["total_commission_paise"]).alias("total_commission_paise"),
    )
