"""Track each shipment's latest state and milestones from the state log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.state_log import first_transition_time, last_transition_time
from martwright.sources.tables import Table
from martwright.states import ShipmentState
from martwright.streaming.change_log import ChangeLog
from martwright.streaming.runner import stateful_query_settings, start_foreach_batch

DEDUPLICATION_BUCKETS = 64


def _milestone_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    return ChangeLog(
        Table(spark, f"{output_dir}/shipment_milestones"), ["shipment_group_id"]
    )


def _running_milestones(log: DataFrame) -> DataFrame:
    """Aggregate milestones per shipment.

    Duplicates affect only the attempt count, so only attempt events are deduplicated.
    """
    events = log.filter(col("new_state").startswith(ShipmentState.PREFIX)).select(
        col("entity_id").alias("shipment_group_id"), "new_state", "created_at"
    )
    is_attempt = col("new_state") == ShipmentState.ATTEMPTED
    # Streams aren't deduplicated before the shuffle, so salt the first pass to spread hot keys.
    attempts = (
        events.filter(is_attempt)
        .withColumn("part", spark_partition_id() % DEDUPLICATION_BUCKETS)
        .dropDuplicates()
        .drop("part")
        .dropDuplicates()
    )
    latest_event = F.max(struct("created_at", "new_state"))
    return (
        events.filter(~is_attempt)
        .union(attempts)
        .groupBy("shipment_group_id")
        .agg(
            latest_event["new_state"].alias("latest_state"),
            latest_event["created_at"].alias("latest_at"),
            first_transition_time(ShipmentState.IN_TRANSIT).alias("first_shipped_at"),
            last_transition_time(ShipmentState.DELIVERED).alias("delivered_at"),
            count_if(is_attempt).alias("failed_attempts"),
        )
    )


def track_shipments(
    log: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts one row per shipment from a stream of state transitions."""
    spark = log.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _milestone_log(spark, output_dir).apply(batch_id, batch_df)

    checkpoint_dir = f"{output_dir}/progress/shipment_milestones"
    with stateful_query_settings(spark, state_partitions):
        return start_foreach_batch(
            _running_milestones(log), upsert_batch, checkpoint_dir, every
        )


def read_shipment_milestones(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the shipment milestones. Timestamps are in UTC."""
    return _milestone_log(spark, output_dir).read()
