"""Buyer acquisition, retention and churn reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    lit,
    months_between,
    trunc,
    when,
    zeroifnull,
)

from martwright.functions.dates import local_date, format_month
from martwright.functions.money import total
from martwright.operators.joins import lookup
from martwright.operators.periods import fill_gaps
from martwright.operators.running import with_preceding_aggregates
from martwright.operators.skew import has_hot_key
from martwright.plans.orders import booked_orders
from martwright.sources.extract import Extract
from martwright.staging import materialize

RECENT_HISTORY = timedelta(days=30)


def _buyer_months(extract: Extract) -> DataFrame:
    """Aggregate to one row per buyer and active month.

    This keeps window partitions small, even for high-volume buyers.
    """
    month = trunc(local_date("ordered_at"), "month").alias("month")
    return (
        booked_orders(extract)
        .groupBy("buyer_id", month)
        .agg(total("total_order_sp_paise").alias("amount_paise"))
    )


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month."""
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return (
        _buyer_months(Extract(spark, source_dir))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("buyer_id")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_buyers"),
            F.sum("amount_paise").alias("amount_paise"),
        )
        .select(
            format_month("cohort").alias("cohort_month"),
            months_since,
            cohort_size.alias("cohort_size"),
            "active_buyers",
            (col("active_buyers") / cohort_size).alias("retention"),
            "amount_paise",
        )
    )


def buyer_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active buyers (new, retained or returning) and churned buyers per month."""
    last_seen = col("last_seen")
    previous_month = add_months("month", -1)
    buyer_window = Window.partitionBy("buyer_id").orderBy("month")
    monthly_counts = (
        _buyer_months(Extract(spark, source_dir))
        .withColumn("last_seen", lag("month").over(buyer_window))
        .groupBy("month")
        .agg(
            count("*").alias("active_buyers"),
            count_if(last_seen.isNull()).alias("new_buyers"),
            count_if(last_seen == previous_month).alias("retained_buyers"),
            count_if(last_seen < previous_month).alias("returning_buyers"),
        )
    )
    previous_active_buyers = lag("active_buyers", default=0).over(
        Window.orderBy("month")
    )
    return fill_gaps(monthly_counts, "month", "month").select(
        format_month("month").alias("order_month"),
        *monthly_counts.columns[1:],
        (previous_active_buyers - col("retained_buyers")).alias("lost_buyers"),
    )


def _buyer_timelines(orders: DataFrame) -> DataFrame:
    """Aggregate order events by buyer and timestamp.

    Each row has the count and value of orders entering and leaving the 30-day lookback window,
    and the number of sellers the buyer ordered from for the first time.
    """
    event_time = col("ordered_at")
    amount = col("total_order_sp_paise")
    one = lit(1)
    order_events = orders.select(
        "buyer_id", event_time, one.alias("placed"), amount.alias("value")
    )
    window_exit_events = orders.withColumn(
        "ordered_at", event_time + lit(RECENT_HISTORY)
    ).select("buyer_id", event_time, one.alias("aged"), amount.alias("aged_value"))
    new_seller_events = (
        orders.groupBy("buyer_id", "seller_id")
        .agg(F.min(event_time).alias("ordered_at"))
        .select("buyer_id", event_time, one.alias("met"))
    )
    events = order_events.unionByName(window_exit_events, allowMissingColumns=True)
    events = events.unionByName(new_seller_events, allowMissingColumns=True)
    return events.groupBy("buyer_id", event_time).agg(
        *(total(name).alias(name) for name in events.columns[2:])
    )


def with_buyer_history(orders: DataFrame) -> DataFrame:
    """Add metrics on the buyer's activity strictly before each order. Reads `orders` several times.

    Metrics come from running aggregates over the buyer's timeline, avoiding a self-join of orders.
    """
    event_time = col("ordered_at")
    timelines = _buyer_timelines(orders)
    delta_columns = timelines.columns[2:]
    measures = {f"{name}_before": (F.sum, col(name)) for name in delta_columns}
    measures["previous_order_at"] = (F.max, when(col("placed") > 0, event_time))
    prior_totals = {name: zeroifnull(f"{name}_before") for name in delta_columns}

    def rolling_total(added_column: str, removed_column: str) -> Column:
        return (
            prior_totals[added_column]
            - prior_totals[removed_column]
            - col(removed_column)
        )

    history = (
        with_preceding_aggregates(
            timelines,
            "buyer_id",
            [event_time],
            measures,
            has_hot_key(orders, "buyer_id"),
        )
        .filter(col("placed") > 0)
        .select(
            "buyer_id",
            event_time,
            prior_totals["placed"].alias("prior_orders"),
            prior_totals["met"].alias("prior_sellers"),
            "previous_order_at",
            rolling_total("placed", "aged").alias("orders_30d"),
            rolling_total("value", "aged_value").alias("amount_30d_paise"),
        )
    )
    return lookup(orders, history, ["buyer_id", "ordered_at"])


def order_buyer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked order with point-in-time buyer metrics, using only earlier orders."""
    input_columns = ("seller_id", "ordered_at", "total_order_sp_paise")
    orders = booked_orders(Extract(spark, source_dir)).select(
        "order_id", "buyer_id", *input_columns
    )
    return with_buyer_history(materialize(orders)).drop(*input_columns)
