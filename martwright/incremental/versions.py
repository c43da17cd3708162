"""Point-in-time snapshots and history of orders, derived from their versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from martwright.functions.dates import moment
from martwright.operators.dedupe import get_latest_versions
from martwright.operators.running import (
    with_preceding_aggregates,
    deduplicate_for_window,
)
from martwright.operators.skew import has_hot_key
from martwright.plans.orders import is_booked
from martwright.sources.extract import Extract


def orders_booked_on(extract: Extract, as_of: date) -> DataFrame:
    """Return booked orders at 00:00 UTC on `as_of`. Current active flags don't apply to the past."""
    prior_versions = extract.table("seller_orders").filter(
        col("updated_at") < moment(as_of)
    )
    booked = get_latest_versions(prior_versions, "order_id").filter(is_booked())
    return booked.withColumnRenamed("created_at", "ordered_at")


def build_validity_periods(
    versions: DataFrame, key: str, tracked_cols: list[str]
) -> DataFrame:
    """Collapse a key's consecutive versions with equal `tracked_cols` into SCD Type 2 periods.

    A descending pass finds the versions that end a period, and an ascending pass counts them.
    """
    is_skewed = has_hot_key(versions, key)
    updated_at = col("updated_at")
    values = struct(*tracked_cols)
    next_version = col("following")
    ends_period = ~values.eqNullSafe(next_version["values"])
    lead_aggs = {"following": (F.min, struct(updated_at, values.alias("values")))}
    df = deduplicate_for_window(
        versions.select(key, updated_at, *tracked_cols), key, is_skewed
    )
    df = with_preceding_aggregates(df, key, [updated_at.desc()], lead_aggs, is_skewed)
    df = with_preceding_aggregates(
        df, key, [updated_at], {"closed": (F.sum, ends_period.cast("int"))}, is_skewed
    )
    period_no = (zeroifnull("closed") + 1).cast("int").alias("period_no")
    return df.groupBy(key, period_no, *tracked_cols).agg(
        F.min(updated_at).alias("valid_from"),
        F.max(when(ends_period, next_version["updated_at"])).alias("valid_to"),
        count("*").alias("versions"),
    )


def order_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gapless SCD Type 2 history of order status and total, with an open last period."""
    versions = Extract(spark, source_dir).table("seller_orders")
    return build_validity_periods(
        versions, "order_id", ["order_status", "total_order_sp_paise"]
    )
