"""Apply change data capture (CDC) batches, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.operators.state_log import EVENT_KEY
from martwright.sources.schemas import validate_schema, source_schema
from martwright.sources.tables import Table
from martwright.sources.updates import merge_versions, unseen_keys


def latest_order_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/latest_orders", month_of="created_at")


def merge_order_changes(table: Table, batch: DataFrame) -> None:
    """Upsert raw order versions into the table of latest versions.

    Deleted orders are kept as tombstones (`is_deleted`) so a late older version can't restore them.
    """
    versions = batch.select(
        "order_id",
        "order_status",
        "buyer_id",
        "seller_id",
        "created_at",
        "total_order_sp_paise",
        "updated_at",
        (col("current_active") != 1).alias("is_deleted"),
    )
    merge_versions(table, versions, "order_id")


def state_event_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/state_events", month_of="created_at")


def append_transitions(table: Table, batch: DataFrame) -> None:
    """Append only the new events from a state log batch, without rewriting existing files.

    Columns are matched by name. A batch with missing, extra or wrongly typed columns is rejected.
    """
    expected_schema = (
        table.schema if table.exists else source_schema("state_transitions")
    )
    validate_schema(batch.schema, expected_schema, "state log batch")
    table.append(
        unseen_keys(table, batch, EVENT_KEY, F.min("loaded_at").alias("loaded_at"))
    )
