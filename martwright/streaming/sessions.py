"""Sessionize the order stream by buyer.

A late order can merge two sessions, and distinct counts are not additive. Each session's orders
are therefore stored too, and a micro-batch recomputes only the sessions adjacent to its rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import floor_to
from martwright.operators.joins import lookup, semi_join
from martwright.sources.tables import Table
from martwright.sources.updates import days_of
from martwright.staging import Workspace
from martwright.streaming.change_log import ChangeLog
from martwright.streaming.runner import start_foreach_batch

SESSION_GAP = timedelta(minutes=30)

_ORDER_FIELDS = ("buyer_id", "created_at", "order_id", "seller_id")
_SESSION_KEY = ("buyer_id", "session_start")


def _with_slot(orders: DataFrame) -> DataFrame:
    return orders.withColumn("slot", floor_to("created_at", SESSION_GAP))


def with_session_start(orders: DataFrame) -> DataFrame:
    """Add the start time of each order's session. Reads `orders` twice.

    Orders in the same time slot of width `SESSION_GAP` always share a session. Gaps are therefore
    detected between slots, which bounds the window partition size even for the busiest buyer.
    """
    buyer_window = Window.partitionBy("buyer_id").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(buyer_window) + lit(SESSION_GAP)
    slotted_orders = _with_slot(orders)
    session_starts = (
        slotted_orders.groupBy("buyer_id", "slot")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select(
            "buyer_id",
            "slot",
            F.max("opening").over(buyer_window).alias("session_start"),
        )
    )
    return lookup(slotted_orders, session_starts, ["buyer_id", "slot"]).drop("slot")


def _session_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    table = Table(spark, f"{output_dir}/buyer_sessions", month_of="session_start")
    return ChangeLog(table, _SESSION_KEY)


def _find_adjacent_session_orders(
    order_log: ChangeLog,
    session_log: ChangeLog,
    batch_df: DataFrame,
    batch_id: int,
    workspace: Workspace,
) -> DataFrame:
    """Return all stored orders of the sessions in or adjacent to a time slot of `batch_df`."""
    slot, gap = col("slot"), lit(SESSION_GAP)
    nearby_slots = _with_slot(batch_df).select(
        "buyer_id", explode(array(slot - gap, slot, slot + gap)).alias("slot")
    )
    candidates = order_log.read_before(
        batch_id, days_of(nearby_slots, slot, slot), batch_df.select("buyer_id")
    )
    session_keys = workspace.store(
        semi_join(_with_slot(candidates), nearby_slots).select(*_SESSION_KEY).distinct()
    )
    start_days = days_of(session_keys, "session_start", "session_start")
    affected_sessions = session_log.read_before(batch_id, start_days, session_keys)
    days = days_of(affected_sessions, "session_start", "session_end")
    return semi_join(
        order_log.read_before(batch_id, days, session_keys.select("buyer_id")),
        session_keys,
    )


def _sessionize_batch(batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
    spark = batch_df.sparkSession
    order_table = Table(spark, f"{output_dir}/session_orders", month_of="created_at")
    order_log = ChangeLog(order_table, _ORDER_FIELDS)
    session_log = _session_log(spark, output_dir)
    with Workspace(spark) as workspace:
        orders = batch_df.withColumn("old_start", lit(None).cast("timestamp_ntz"))
        if order_table.exists:
            existing = _find_adjacent_session_orders(
                order_log, session_log, batch_df, batch_id, workspace
            )
            orders = orders.unionByName(
                existing.withColumnRenamed("session_start", "old_start")
            )
        deduplicated = orders.groupBy(*_ORDER_FIELDS).agg(
            F.max("old_start").alias("old_start")
        )
        sessionized = workspace.store(with_session_start(workspace.store(deduplicated)))
        sessions = sessionized.groupBy(*_SESSION_KEY).agg(
            F.max("created_at").alias("session_end"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("seller_id").alias("sellers"),
        )
        changed_orders = sessionized.filter("NOT old_start <=> session_start")
        stale_keys = (
            changed_orders.select("buyer_id", "old_start")
            .dropna()
            .distinct()
            .toDF(*_SESSION_KEY)
        )
        session_log.apply(batch_id, sessions, removed=stale_keys)
        order_log.apply(batch_id, changed_orders.drop("old_start"))


def group_visits(
    orders: DataFrame, output_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains buyer sessions from a stream of raw order versions."""
    return start_foreach_batch(
        orders.select(*_ORDER_FIELDS),
        lambda batch_df, batch_id: _sessionize_batch(batch_df, batch_id, output_dir),
        f"{output_dir}/progress/buyer_sessions",
        every,
    )


def buyer_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each session's first and last order time (UTC) and distinct order and seller counts."""
    return _session_log(spark, output_dir).read()
