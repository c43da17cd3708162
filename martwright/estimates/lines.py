"""Approximate quantiles of order line values, and heavy-hitter listings by line count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    year,
)

from martwright.functions.dates import local_date
from martwright.plans.lines import booked_lines, with_listing
from martwright.sources.extract import Extract

PERCENTILES = (10, 25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# A frequent items sketch of this size has a count error below 0.05% of the rows. A threshold of
# 0.15% therefore reports every listing above 0.2% and none below 0.1%.
TRACKED_LISTINGS = 10_000
HEAVY_HITTER_SHARE = 0.0015
MERGE_BRANCHES = 256


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of booked line values per category, without interpolation."""
    extract = Extract(spark, source_dir)
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("order_line_sp_paise", fractions, RANK_ACCURACY)
    return (
        with_listing(
            booked_lines(extract).dropna(subset="order_line_sp_paise"), extract
        )
        .groupBy("category")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .withColumn("by_percent", map_from_arrays(lit(list(PERCENTILES)), "quantiles"))
        .select(
            "category", explode("by_percent").alias("pct", "value_paise"), "line_count"
        )
        .select("category", "pct", "line_count", "value_paise")
    )


def approx_heavy_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the heavy-hitter listings in each year's raw order lines in a single pass.

    Only sketches are shuffled. A two-level tree aggregation limits how many each task merges.
    """
    top_k = math.ceil(1 / HEAVY_HITTER_SHARE)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_LISTINGS}), {top_k})"
    return (
        Extract(spark, source_dir)
        .table("order_lines")
        .filter(col("listing_id").isNotNull())
        .withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy(year(local_date("created_at")).alias("line_year"), "branch")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(listing_id, {TRACKED_LISTINGS})").alias(
                "sketch"
            ),
        )
        .groupBy("line_year")
        .agg(F.sum("rows").alias("year_rows"), expr(top_k_expr).alias("top"))
        .select(
            "line_year",
            inline("top").alias("listing_id", "estimated_rows"),
            "year_rows",
        )
        .filter(col("estimated_rows") >= col("year_rows") * HEAVY_HITTER_SHARE)
    )
