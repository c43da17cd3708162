"""Fulfilment reports on order delivery speed and reliability."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    lit,
    struct,
    upper,
    when,
)

from martwright.functions.dates import (
    MICROS_PER_HOUR,
    hours_between,
    local_date,
    local_month,
    micros_between,
)
from martwright.functions.documents import json_field
from martwright.operators.joins import lookup
from martwright.operators.periods import fill_gaps, cumulative_sum
from martwright.operators.quantiles import (
    lower_quantile,
    exact_quantiles,
    upper_quantile,
)
from martwright.operators.running import (
    with_preceding_aggregates,
    deduplicate_for_window,
)
from martwright.operators.skew import has_hot_key
from martwright.operators.state_log import (
    EVENT_KEY,
    first_transition_time,
    get_first_transition_times,
)
from martwright.plans.orders import booked_orders, current_orders
from martwright.plans.shipments import shipment_journeys
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.staging import materialize
from martwright.states import OrderState, ShipmentState

FUNNEL_STAGES = {
    "placed": OrderState.PLACED,
    "ready": OrderState.READY,
    "shipped": OrderState.SHIPPED,
    "delivered": OrderState.DELIVERED,
}
READY_TARGET_HOURS = 24
OVERDUE_AFTER_DAYS = 7


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order outcomes and ready-to-ship times by seller and month."""
    extract = Extract(spark, source_dir)
    ready_times = get_first_transition_times(
        extract.table("state_transitions"), "order_id", ready_at=OrderState.READY
    )
    status = col("order_status")
    hours_to_ready = hours_between("ordered_at", "ready_at")
    return (
        booked_orders(extract)
        .join(ready_times, "order_id", "left")
        # Clock skew can put ready_at before ordered_at.
        .withColumn("hours", when(col("ready_at") >= col("ordered_at"), hours_to_ready))
        .groupBy("seller_id", local_month("ordered_at").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            count_if(status == OrderState.DELIVERED).alias("delivered"),
            count_if(status == OrderState.SELLER_CANCEL).alias("seller_cancelled"),
            count_if(status == OrderState.RETURNED).alias("returned"),
            count("hours").alias("ready_orders"),
            count_if(col("hours") <= READY_TARGET_HOURS).alias("ready_in_24h"),
            avg("hours").alias("mean_ready_hours"),
        )
    )


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders that reached each funnel stage, by month and payment method.

    The state log has gaps, so an order counts towards every stage up to the furthest one logged.
    """
    extract = Extract(spark, source_dir)
    states = list(FUNNEL_STAGES.values())
    max_stages = (
        extract.table("state_transitions")
        .filter(col("new_state").isin(states))
        .groupBy(col("entity_id").alias("order_id"))
        .agg(F.max(array_position(lit(states), col("new_state"))).alias("stage"))
    )
    stage_counts = [
        count_if(col("stage") >= position).alias(name)
        for position, name in enumerate(FUNNEL_STAGES, 1)
    ]
    return (
        current_orders(extract)
        .join(max_stages, "order_id", "left")
        .groupBy(
            local_month("ordered_at").alias("order_month"),
            upper(json_field("extra_data", "selected_payment_method")).alias(
                "payment_mode"
            ),
        )
        .agg(count("*").alias("order_count"), *stage_counts)
    )


def lane_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute outcome counts and exact transit time quantiles by origin and destination state."""
    lane_keys = ["from_state", "to_state"]
    outcomes = ("delivered", "attempted", "returned")
    hours = col("transit_hours")
    journeys = materialize(
        shipment_journeys(Extract(spark, source_dir)).select(
            *lane_keys,
            *(col(f"{name}_at").isNotNull().alias(name) for name in outcomes),
            when(hours >= 0, hours).alias("hours"),
        )
    )
    counts = journeys.groupBy(*lane_keys).agg(
        count("*").alias("shipments"),
        *(count_if(name).alias(name) for name in outcomes),
    )
    quantiles = exact_quantiles(
        journeys,
        lane_keys,
        "hours",
        p50_hours=lower_quantile(50),
        p90_hours=lower_quantile(90),
    )
    return lookup(counts, quantiles, lane_keys, match_nulls=True)


def state_dwell_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute counts and dwell times in hours for each order and shipment state transition."""
    state_log = (
        Extract(spark, source_dir)
        .table("state_transitions")
        .filter("new_state IS NOT NULL")
    )
    sort_cols = ["created_at", "new_state"]
    is_skewed = has_hot_key(state_log, "entity_id")
    events = deduplicate_for_window(
        state_log.select(*EVENT_KEY), "entity_id", is_skewed
    )
    previous_event_agg = {"previous": (F.max, struct(*sort_cols))}
    events = with_preceding_aggregates(
        events, "entity_id", sort_cols, previous_event_agg, is_skewed
    )
    transitions = materialize(
        events.filter(col("previous").isNotNull()).select(
            "entity_id",
            col("previous.new_state").alias("from_state"),
            col("new_state").alias("to_state"),
            micros_between("previous.created_at", "created_at").alias("micros"),
        )
    )
    group_keys = ["from_state", "to_state"]
    stats = transitions.groupBy(*group_keys).agg(
        count("*").alias("moves"),
        count_distinct("entity_id").alias("entities"),
        avg("micros").alias("mean"),
        F.max("micros").alias("max"),
    )
    median_bounds = exact_quantiles(
        transitions,
        group_keys,
        "micros",
        lower=lower_quantile(50),
        upper=upper_quantile(50),
    )
    hour_cols = [
        (col(name) / MICROS_PER_HOUR).alias(f"{name}_hours")
        for name in ("mean", "median", "max")
    ]
    return (
        lookup(stats, median_bounds, group_keys)
        .withColumn("median", (col("lower") + col("upper")) / 2)
        .select(*group_keys, "moves", "entities", *hour_cols)
    )


def daily_shipments_in_transit(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count in-transit and overdue shipments at the end of each day before `as_of`.

    Each shipment produces deltas on at most three days, regardless of its transit time. Cumulative
    sums of those deltas give the daily counts.
    """
    end_states = (ShipmentState.DELIVERED, ShipmentState.RETURNING)
    state_log = Extract(spark, source_dir).table("state_transitions")
    start_times = get_first_transition_times(
        state_log, "entity_id", started_at=ShipmentState.IN_TRANSIT
    )
    events = state_log.filter(
        col("new_state").isin(ShipmentState.IN_TRANSIT, *end_states)
    )
    transit_intervals = (
        lookup(events, start_times, "entity_id", "inner")
        .filter(col("created_at") >= col("started_at"))
        .groupBy("entity_id", "started_at")
        .agg(first_transition_time(*end_states).alias("ended_at"))
        .groupBy(
            local_date("started_at").alias("sent"), local_date("ended_at").alias("done")
        )
        .agg(count("*").alias("n"))
        .withColumn("due", date_add("sent", OVERDUE_AFTER_DAYS + 1))
        .withColumn("cleared", when(col("done").isNotNull(), greatest("done", "due")))
    )
    metric_cols = ("started", "ended", "overdue")
    deltas = transit_intervals.selectExpr("""stack(4,
            sent,     n,   0L,   0L,
            done,     0L,  n,    0L,
            due,      0L,  0L,   n,
            cleared,  0L,  0L,  -n)""").toDF("report_date", *metric_cols)
    daily = deltas.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return fill_gaps(
        daily, "report_date", "day", until=as_of - timedelta(days=1)
    ).select(
        "report_date",
        "started",
        "ended",
        cumulative_sum(col("started") - col("ended"), "report_date").alias(
            "in_transit"
        ),
        cumulative_sum("overdue", "report_date").alias("overdue"),
    )
