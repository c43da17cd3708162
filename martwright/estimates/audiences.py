"""Approximate distinct buyer counts per category and buyer overlap between categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from martwright.functions.dates import local_month
from martwright.plans.lines import current_lines, join_lines_to_orders, with_listing
from martwright.plans.orders import booked_orders
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import materialize, resolve_output_dir

# 2^14 HyperLogLog registers take about 8 KB and have a standard error of 0.8%.
HLL_LOG_SIZE = 14
# A theta sketch of 2^13 entries takes about 64 KB and has a standard error of 1.1%.
THETA_LOG_SIZE = 13


def _get_category_purchases(extract: Extract) -> DataFrame:
    """Return booked lines with a category. Buyer ids are hashed as sketches skip empty strings."""
    orders = booked_orders(extract).select(
        "order_id",
        local_month("ordered_at").alias("order_month"),
        xxhash64("buyer_id").alias("buyer"),
    )
    return join_lines_to_orders(
        orders, with_listing(current_lines(extract), extract).dropna(subset="category")
    )


def monthly_audiences(extract: Extract) -> DataFrame:
    """Return the line count and a mergeable HLL sketch of buyers per category and month."""
    return (
        _get_category_purchases(extract)
        .groupBy("category", "order_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("buyer", HLL_LOG_SIZE).alias("buyer_sketch"),
        )
    )


def estimate_audience_sizes(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up `monthly_audiences` into buyer estimates per category by month, year and 'all'."""
    periods = array("order_month", substring_index("order_month", "-", 1), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )


def approx_active_buyers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly buyer sketches and use them to estimate distinct buyers per category."""
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/monthly_audiences")
    return estimate_audience_sizes(
        table.replace(monthly_audiences(Extract(spark, source_dir)))
    )


def approx_category_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the union and intersection of buyers for each pair of categories.

    Each category's sketch is joined to those that sort before it, avoiding a buyer-level self-join.
    """
    sketches = materialize(
        _get_category_purchases(Extract(spark, source_dir))
        .groupBy("category")
        .agg(theta_sketch_agg("buyer", THETA_LOG_SIZE).alias("sketch"))
    )
    position = row_number().over(Window.orderBy("category")).alias("position")
    sketches = sketches.join(sketches.select("category", position), "category")
    sketches_b = sketches.filter(col("position") > 1).select(
        col("category").alias("category_b"),
        col("sketch").alias("sketch_b"),
        explode(sequence(lit(1), col("position") - 1)).alias("position"),
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "sketch_b", THETA_LOG_SIZE)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "sketch_b"))
    return sketches_b.join(sketches, "position").select(
        col("category").alias("category_a"),
        "category_b",
        union_size.alias("either_buyers"),
        least(intersection_size, union_size).alias("shared_buyers"),
    )
