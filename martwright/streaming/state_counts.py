"""Count deduplicated state changes per local hour, routing very late rows to a side table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import floor_to, to_local
from martwright.operators.state_log import EVENT_KEY
from martwright.sources.tables import Table
from martwright.sources.updates import unseen_keys
from martwright.streaming.runner import (
    update_totals_idempotent,
    append_idempotent,
    start_foreach_batch,
)

# Lateness is determined by the row's own timestamps, not by processing time.
LATENESS_THRESHOLD = timedelta(hours=48)


def _count_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/hourly_state_counts")


def late_row_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/late_transitions")


def _to_count_deltas(
    df: DataFrame, timely_events: int = 0, late_rows: int = 0
) -> DataFrame:
    return df.select(
        floor_to(to_local("created_at"), timedelta(hours=1)).alias("hour_start"),
        "new_state",
        lit(timely_events).alias("timely_events"),
        lit(late_rows).alias("late_rows"),
    )


def _count_batch(batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
    spark = batch_df.sparkSession
    is_late = col("loaded_at") > col("created_at") + lit(LATENESS_THRESHOLD)
    late_df = append_idempotent(
        late_row_table(spark, output_dir), batch_df.filter(is_late), batch_id
    )

    seen_events = Table(spark, f"{output_dir}/timely_events", month_of="created_at")
    new_events = append_idempotent(
        seen_events,
        unseen_keys(seen_events, batch_df.filter(~is_late), EVENT_KEY),
        batch_id,
    )

    deltas = _to_count_deltas(new_events, timely_events=1).union(
        _to_count_deltas(late_df, late_rows=1)
    )
    update_totals_idempotent(
        _count_table(spark, output_dir), deltas, ["hour_start", "new_state"], batch_id
    )


def count_state_changes(
    log: DataFrame, output_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains the hourly counts and late-row table from the log stream."""
    return start_foreach_batch(
        log.filter(col("new_state").isNotNull()),
        lambda batch_df, batch_id: _count_batch(batch_df, batch_id, output_dir),
        f"{output_dir}/progress/hourly_state_counts",
        every,
    )


def hourly_state_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts of distinct on-time events and of late rows per local hour and state."""
    return _count_table(spark, output_dir).read()
