"""Track whether orders are ready within the dispatch SLA, from the order and state log streams."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import floor_to, moment
from martwright.functions.rules import first_match, flag
from martwright.operators.joins import semi_join
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.tables import Table
from martwright.sources.updates import days_of, read_days
from martwright.states import OrderState
from martwright.streaming.change_log import ChangeLog
from martwright.streaming.runner import append_idempotent, start_foreach_batch

DISPATCH_LIMIT = timedelta(hours=48)


def match_first_ready_events(events: DataFrame) -> DataFrame:
    """Find the first ready event within `DISPATCH_LIMIT` for each order ID and order time.

    `events` holds orders and ready events (`is_ready`) with their `time`, plus any previously
    matched `ready_at` for orders. Rows are grouped into time buckets as wide as the limit, and each
    ready event is replicated into the preceding bucket. Sorting each bucket then finds the match
    without joining every order row to every ready event.
    """
    time = col("time")
    limit = lit(DISPATCH_LIMIT)
    is_ready = col("is_ready")
    bucket = floor_to(time, DISPATCH_LIMIT)
    buckets = flag(is_ready, array(bucket, bucket - limit), array(bucket))
    lookahead_window = Window.partitionBy("order_id", "span").orderBy(time.desc())
    ready_at = least("ready_at", when(col("next") <= time + limit, col("next")))
    return (
        events.groupBy("order_id", "time", "is_ready")
        .agg(F.min("ready_at").alias("ready_at"))
        .withColumn("span", explode(buckets))
        .withColumn("next", F.min(when(is_ready, time)).over(lookahead_window))
        .filter(~is_ready)
        .select("order_id", time.alias("ordered_at"), ready_at.alias("ready_at"))
    )


def _with_outcome(orders: DataFrame, as_of: date) -> DataFrame:
    is_overdue = col("ordered_at") + lit(DISPATCH_LIMIT) < moment(as_of)
    outcome = first_match(
        [(col("ready_at").isNotNull(), "met"), (is_overdue, "missed")], "open"
    )
    return orders.withColumn("outcome", outcome)


def _outcome_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    table = Table(spark, f"{output_dir}/dispatch_outcomes", month_of="ordered_at")
    return ChangeLog(table, ["order_id", "ordered_at"])


def _match_batch(
    batch_df: DataFrame, batch_id: int, output_dir: str, as_of: date
) -> None:
    spark = batch_df.sparkSession
    ready_event_table = Table(spark, f"{output_dir}/ready_events", month_of="time")
    outcome_log = _outcome_log(spark, output_dir)
    append_idempotent(ready_event_table, batch_df.filter("is_ready"), batch_id)

    time, limit = col("time"), lit(DISPATCH_LIMIT)
    days = days_of(batch_df, time - limit, time + limit)
    affected_order_ids = batch_df.select("order_id")
    events = (
        batch_df.filter("NOT is_ready")
        .union(semi_join(read_days(ready_event_table, days), affected_order_ids))
        .withColumn("ready_at", lit(None).cast("timestamp_ntz"))
    )
    if outcome_log.table.exists:
        existing = outcome_log.read_before(batch_id, days, affected_order_ids)
        events = events.unionByName(
            existing.selectExpr(
                "order_id", "ordered_at AS time", "false AS is_ready", "ready_at"
            )
        )
    outcome_log.apply(batch_id, _with_outcome(match_first_ready_events(events), as_of))


def watch_dispatch(
    orders: DataFrame,
    log: DataFrame,
    output_dir: str,
    as_of: date = DEFAULT_AS_OF,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that maintains each order's dispatch outcome, regardless of arrival order."""
    ready_events = log.filter(col("new_state") == OrderState.READY)
    events = orders.selectExpr(
        "order_id", "created_at AS time", "false AS is_ready"
    ).union(ready_events.selectExpr("entity_id", "created_at", "true"))
    return start_foreach_batch(
        events,
        lambda batch_df, batch_id: _match_batch(batch_df, batch_id, output_dir, as_of),
        f"{output_dir}/progress/dispatch_outcomes",
        every,
    )


def dispatch_outcomes(
    spark: SparkSession, output_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Read the dispatch outcomes, reporting 'open' orders as 'missed' if overdue at `as_of`."""
    return _with_outcome(_outcome_log(spark, output_dir).read(), as_of)
