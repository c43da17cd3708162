"""Listing reports: sales rankings, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, try_divide, zeroifnull

from martwright.functions.dates import local_month
from martwright.functions.money import total
from martwright.functions.rules import first_match
from martwright.operators.baskets import frequent_pairs
from martwright.operators.dedupe import top_rows
from martwright.operators.joins import lookup
from martwright.operators.running import with_preceding_aggregates
from martwright.plans.lines import (
    booked_lines,
    current_lines,
    join_lines_to_orders,
    with_listing,
)
from martwright.plans.orders import booked_orders
from martwright.sources.extract import Extract
from martwright.staging import materialize, materialize_with_metric

# A listing is in a class if higher-ranked listings total less than this percentage of all value.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def top_listings_by_category(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top-selling listings per month and category, with their category sales share."""
    extract = Extract(spark, source_dir)
    orders = booked_orders(extract).withColumn("order_month", local_month("ordered_at"))
    monthly_sales = (
        join_lines_to_orders(orders, current_lines(extract))
        .groupBy("order_month", "listing_id")
        .agg(
            total("order_line_sp_paise").alias("amount_paise"),
            count_distinct("buyer_id").alias("buyers"),
        )
    )
    group_keys = ["order_month", "category"]
    listing_cols = ["listing_id", "amount_paise", "buyers"]
    sales = materialize(
        with_listing(monthly_sales, extract)
        .select(*group_keys, *listing_cols)
        .dropna(subset="category")
    )
    totals = sales.groupBy(*group_keys).agg(
        F.sum("amount_paise").alias("category_paise")
    )
    top_listings = top_rows(
        sales, group_keys, desc("amount_paise"), "listing_id", count=top_n
    )
    share = try_divide("amount_paise", "category_paise").alias("category_share")
    return lookup(top_listings, totals, group_keys).select(
        *group_keys, "place", *listing_cols, share
    )


def listing_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank listings with sales by booked value and assign class A, B or C by cumulative share."""
    amount = col("amount_paise")
    sales, grand_total = materialize_with_metric(
        booked_lines(Extract(spark, source_dir))
        .dropna(subset="listing_id")
        .groupBy("listing_id")
        .agg(total("order_line_sp_paise").alias("amount_paise"))
        .filter(amount > 0),
        F.sum(amount),
    )
    ranked = with_preceding_aggregates(
        sales,
        keys=[],
        order=[amount.desc(), "listing_id"],
        measures={"listings_ahead": (F.sum, lit(1)), "paise_ahead": (F.sum, amount)},
    )
    preceding_amount = zeroifnull("paise_ahead")
    # Round thresholds up to whole paise to keep the comparison exact at any magnitude.
    class_rules = [
        (preceding_amount < (grand_total * percent + 99) // 100, name)
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        "listing_id",
        amount,
        (zeroifnull("listings_ahead") + 1).alias("place"),
        (preceding_amount + amount).alias("cumulative_paise"),
        try_divide(preceding_amount + amount, lit(grand_total)).alias(
            "cumulative_share"
        ),
        first_match(class_rules, default="C").alias("abc_class"),
    )


def listings_bought_together(
    spark: SparkSession, source_dir: str, min_support: int = 3
) -> DataFrame:
    """Return listing pairs that co-occur in at least `min_support` orders, with their lift."""
    lines = booked_lines(Extract(spark, source_dir))
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "listing_id AS item").dropna().distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        frequent_pairs(basket_items, min_support)
        .withColumnsRenamed({"item_a": "listing_a", "item_b": "listing_b"})
        .withColumn("lift", col("together") * float(basket_count) / support_product)
    )
