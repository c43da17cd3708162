"""Trailing-window refresh of the order table, and an audit of the drift outside that window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from martwright.functions.dates import local_date, format_month
from martwright.functions.money import total
from martwright.incremental.versions import orders_booked_on
from martwright.plans.orders import booked_orders
from martwright.settings import DEFAULT_AS_OF, DEFAULT_PREVIOUS_RUN, REFRESH_WINDOW
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.sources.updates import replace_window
from martwright.staging import resolve_output_dir


def _to_order_table_rows(orders: DataFrame, refreshed_on: date) -> DataFrame:
    return orders.select(
        "order_id",
        local_date("ordered_at").alias("order_date"),
        "order_status",
        "seller_id",
        "total_order_sp_paise",
        lit(refreshed_on).alias("refreshed_on"),
    )


def order_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/orders", month_of="order_date")


def order_window_replace(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    previous_run: date = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Overwrite the trailing window of the order table and return the stored table.

    If the table doesn't exist, it is first backfilled as of `previous_run`.
    """
    extract = Extract(spark, source_dir)
    table = order_table(spark, resolve_output_dir(spark, output_dir))
    if not table.exists:
        table.replace(
            _to_order_table_rows(orders_booked_on(extract, previous_run), previous_run)
        )
    replace_window(
        table,
        _to_order_table_rows(booked_orders(extract), as_of),
        as_of - REFRESH_WINDOW,
    )
    return table.read()


def compute_monthly_drift(refreshed_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compare the refreshed and expected order tables and summarize the differences by month."""
    join_keys = ["order_id", "order_date"]
    values = struct("order_status", "total_order_sp_paise")
    refreshed = col("shown")
    expected = col("actual")
    drift = total(refreshed["total_order_sp_paise"]) - total(
        expected["total_order_sp_paise"]
    )
    return (
        refreshed_df.select(*join_keys, values.alias("shown"))
        .join(expected_df.select(*join_keys, values.alias("actual")), join_keys, "full")
        .groupBy(format_month("order_date").alias("order_month"))
        .agg(
            count_if(refreshed == expected).alias("same_orders"),
            count_if(refreshed != expected).alias("changed_orders"),
            count_if(expected.isNull()).alias("extra_orders"),
            count_if(refreshed.isNull()).alias("missing_orders"),
            drift.alias("drift_paise"),
        )
    )


def refresh_drift_audit(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    previous_run: date = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Report the monthly drift of a table built on `previous_run` and refreshed on `as_of`.

    The table's contents are reconstructed from the order versions, so it need not be written.
    """
    extract = Extract(spark, source_dir)
    in_window = col("order_date") >= as_of - REFRESH_WINDOW
    stale_df = _to_order_table_rows(
        orders_booked_on(extract, previous_run), previous_run
    ).filter(~in_window)
    expected_df = _to_order_table_rows(booked_orders(extract), as_of)
    return compute_monthly_drift(
        stale_df.union(expected_df.filter(in_window)), expected_df
    )
