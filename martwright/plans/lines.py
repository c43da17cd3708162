"""Order line attributes: amounts, calendar, product, sales zone and promotion."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    desc,
    explode_outer,
    lit,
    struct,
    substring,
)

from martwright.functions.dates import (
    local_seconds,
    truncate_to_day,
    moment,
    format_month,
    week_label,
)
from martwright.functions.documents import decimal_number, sparse_json_field
from martwright.functions.money import paise_to_rupees
from martwright.functions.rules import first_match, flag
from martwright.operators.dedupe import get_current_rows, top_row
from martwright.operators.joins import JoinFunction, lookup
from martwright.operators.nested import explode_fields, select_array_fields
from martwright.plans.accounts import get_accounts_with_location
from martwright.plans.orders import booked_orders
from martwright.settings import DEFAULT_AS_OF, LOCAL_ZONE
from martwright.sources.extract import Extract
from martwright.staging import materialize
from martwright.states import LineState

# Year-end dates that the business reassigned to a different reporting week.
REPORTING_WEEK_OVERRIDES = {
    date(2018, 12, 31): "2019/1",
    date(2019, 12, 30): "2019/53",
    date(2019, 12, 31): "2019/53",
}

# Orders older than this rarely change, and are flagged as cold in `partition_date`.
COLD_AFTER = timedelta(days=44)

# Start position (1-based) and length of the SKU ID within a catalogue item ID.
SKU_START, SKU_LENGTH = 33, 28

# Listing columns used by the marts, mapped from source name to output name.
LISTING_COLUMNS = {
    "title": "listing_title",
    "tax_details": "tax",
    "vertical": "vertical",
    "sub_category": "sub_category",
    "category": "category",
    "business_unit": "business_unit",
    "brand": "brand",
    "model_name": "model_name",
    "vertical_spec": "vertical_spec",
    "ideal_for": "ideal_for",
    "created_at": "listing_created_at",
    "unit_price": "listing_unit_price",
    "unit_price_wth_tax": "listing_unit_price_tax",
    "business_group": "business_group",
    "business_type": "business_type",
}

AMOUNT_COLUMNS = """
    order_id order_line_id order_status order_type order_line_status unit_qty per_unit_price
    order_line_amount tax_line_amount total_line_amount new_total_line_amount
""".split()


def project_line_versions(raw_lines: DataFrame) -> DataFrame:
    """Project raw order lines to the fields jobs use, to avoid shuffling nested documents."""
    taxes = select_array_fields("tax_lines", ["tax_amount_paise", "current_active"])
    active_taxes = F.filter(taxes, lambda tax: tax["current_active"] == 1)
    return raw_lines.select(
        "order_line_id",
        col("seller_order_id").alias("order_id"),
        col("created_at").alias("line_created_at"),
        "order_line_status",
        "listing_id",
        col("sales_unit_id").alias("sku_id"),
        col("units").alias("unit_qty"),
        "per_unit_sp_paise",
        "order_line_sp_paise",
        active_taxes["tax_amount_paise"].alias("taxes_paise"),
        sparse_json_field("properties", "promotion_info.ad_group_id").alias(
            "ad_group_id"
        ),
        "updated_at",
        "current_active",
    )


def current_lines(extract: Extract) -> DataFrame:
    return get_current_rows(
        project_line_versions(extract.table("order_lines")), "order_line_id"
    )


def join_lines_to_orders(
    orders: DataFrame, lines: DataFrame, join: JoinFunction = lookup
) -> DataFrame:
    """Inner join `lines` to `orders` on `order_id`."""
    return join(lines, orders, "order_id", "inner")


def booked_lines(extract: Extract) -> DataFrame:
    return join_lines_to_orders(booked_orders(extract), current_lines(extract))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add rupee amounts. This sets the marts' grain: one row per line and distinct active tax."""
    total_paise = col("order_line_sp_paise") + coalesce("tax_paise", lit(0))
    is_confirmed = ~col("order_line_status").isin(LineState.DRAFT, LineState.RESERVED)
    lines_with_tax = lines.withColumn(
        "tax_paise", explode_outer(array_distinct("taxes_paise"))
    )
    return lines_with_tax.withColumns(
        {
            "per_unit_price": paise_to_rupees("per_unit_sp_paise"),
            "order_line_amount": paise_to_rupees("order_line_sp_paise"),
            "tax_line_amount": paise_to_rupees("tax_paise"),
            "total_line_amount": paise_to_rupees(total_paise),
            "new_total_line_amount": flag(
                is_confirmed, paise_to_rupees(total_paise), 0.0
            ),
        }
    )


def reporting_week(day: Column) -> Column:
    day = day.cast("date")
    overrides = (
        (day == lit(override_date), week)
        for override_date, week in REPORTING_WEEK_OVERRIDES.items()
    )
    return first_match(overrides, default=week_label(day))


def with_order_calendar(
    orders: DataFrame, as_of: date, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the order's local timestamp, date, reporting week, month and cold data flag."""
    local_time = col("order_date_time")
    return orders.withColumn(
        "order_date_time", local_seconds("ordered_at", time_zone)
    ).withColumns(
        {
            "order_date": truncate_to_day(local_time),
            "order_wk": reporting_week(local_time),
            "order_month": format_month(local_time, "yyyy/MM"),
            "partition_date": flag(
                col("ordered_at") < moment(as_of - COLD_AFTER), 1, 0
            ),
        }
    )


def with_line_calendar(lines: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the line's creation timestamp and date in local time."""
    lines_with_time = lines.withColumn(
        "order_line_created_at", local_seconds("line_created_at", time_zone)
    )
    return lines_with_time.withColumn(
        "order_line_created_date", truncate_to_day("order_line_created_at")
    )


def listing_details(extract: Extract) -> DataFrame:
    return extract.table("listings").selectExpr(
        "listing_id",
        *(f"{source} AS {alias}" for source, alias in LISTING_COLUMNS.items()),
    )


def with_listing(
    lines: DataFrame, extract: Extract, join: JoinFunction = lookup
) -> DataFrame:
    """Add the current listing attributes, regardless of listing status."""
    return join(lines, listing_details(extract), "listing_id")


def with_seller_category(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add the seller's category and business unit from the reference sheets."""
    return extract.sheets.attach(orders, "seller_id", ["seller_category"]).withColumns(
        {
            "seller_category": col("seller_category_entry.value1"),
            "seller_business_unit": col("seller_category_entry.value2"),
        }
    )


def with_category_fallback(lines: DataFrame) -> DataFrame:
    """Fall back to the seller's category and business unit when the listing category is null.

    Both columns fall back together so that they always describe the same hierarchy. The original
    listing category is preserved as `listing_category`.
    """
    listing_category = col("category")
    resolved_columns = {
        name: flag(listing_category.isNull(), col(f"seller_{name}"), col(name))
        for name in ("category", "business_unit")
    }
    return lines.withColumns(resolved_columns | {"listing_category": listing_category})


def with_zone(lines: DataFrame, extract: Extract, listing_category: str) -> DataFrame:
    """Add the sales zone, looked up by original listing category and the buyer's home state."""
    enriched = extract.sheets.attach(lines, [listing_category, "buyer_state"], ["zone"])
    return enriched.withColumn("zone", col("zone_entry.value1"))


def with_promotion(lines: DataFrame) -> DataFrame:
    """Add `is_promoted`. Valid ad group IDs start at 1; other values count as not promoted."""
    return lines.withColumn(
        "is_promoted", flag(decimal_number("ad_group_id") >= 1, 1, 0)
    )


def get_earliest_orders(orders: DataFrame) -> DataFrame:
    """Return each buyer's earliest order, including ties. Reads `orders` twice."""
    first_order_times = orders.groupBy("buyer_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )
    return lookup(orders, first_order_times, ["buyer_id", "ordered_at"], "left_semi")


def get_first_order_categories(
    orders: DataFrame, lines: DataFrame, extract: Extract
) -> DataFrame:
    """Collect the listing categories, including null, of each buyer's first order that has lines.

    Pass materialized booked `orders` and current `lines`. Only first orders are joined to listings.
    """
    orders = orders.select("order_id", "buyer_id", "ordered_at")
    first_orders = get_earliest_orders(
        orders.join(lines.select("order_id").distinct(), "order_id")
    )
    return (
        with_listing(
            join_lines_to_orders(first_orders, lines.select("order_id", "listing_id")),
            extract,
        )
        .groupBy("buyer_id")
        .agg(collect_set(struct("category")).alias("first_categories"))
    )


def true_category_buyer(listing_category: str) -> Column:
    """Flag whether the category was in the buyer's first order (see `get_first_order_categories`)."""
    category = struct(col(listing_category).alias("category"))
    return flag(array_contains("first_categories", category), "Yes", "NO")


def get_latest_weights(extract: Extract) -> DataFrame:
    """Return the latest recorded weight for each SKU."""
    weights = (
        explode_fields(
            extract.table("listings"),
            "catalogue_items",
            ["item_id", "unit_weight_in_gm", "updated_at"],
        )
        .filter(col("item_id").isNotNull())
        .withColumn("sku_id", substring("item_id", SKU_START, SKU_LENGTH))
    )
    latest = top_row(weights, "sku_id", desc("updated_at"), desc("unit_weight_in_gm"))
    return latest.select("sku_id", col("unit_weight_in_gm").alias("unit_weight_gms"))


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked line's price, tax and total in rupees."""
    return with_amounts(booked_lines(Extract(spark, source_dir))).select(
        *AMOUNT_COLUMNS
    )


def line_calendar(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each booked line's local timestamps, reporting periods and cold data flag."""
    extract = Extract(spark, source_dir)
    orders = with_order_calendar(booked_orders(extract), as_of)
    return with_line_calendar(
        join_lines_to_orders(orders, current_lines(extract))
    ).select(
        "order_line_id",
        "order_line_created_at",
        "order_line_created_date",
        "order_date_time",
        "order_date",
        "order_wk",
        "order_month",
        "partition_date",
    )


def line_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked line's product, using the seller's category if the listing has none."""
    extract = Extract(spark, source_dir)
    orders = with_seller_category(booked_orders(extract), extract)
    lines = with_category_fallback(
        with_listing(join_lines_to_orders(orders, current_lines(extract)), extract)
    )
    return lines.select(
        "order_line_id", "listing_id", "sku_id", *LISTING_COLUMNS.values()
    )


def line_sales_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales zone that each booked line is attributed to."""
    extract = Extract(spark, source_dir)
    buyer_states = get_accounts_with_location(extract).selectExpr(
        "org_id AS buyer_id", "state AS buyer_state"
    )
    orders = lookup(booked_orders(extract), buyer_states, "buyer_id")
    lines = with_listing(join_lines_to_orders(orders, current_lines(extract)), extract)
    return with_zone(lines, extract, "category").selectExpr(
        "order_line_id",
        "category AS listing_category",
        "buyer_state AS home_state",
        "zone",
    )


def line_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each booked line is attributed to an advertisement, and its ad group."""
    lines = with_promotion(booked_lines(Extract(spark, source_dir)))
    return lines.select("order_line_id", "ad_group_id", "is_promoted")


def line_true_category_buyer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each booked line's category appeared in its buyer's first order."""
    extract = Extract(spark, source_dir)
    orders = materialize(
        booked_orders(extract).select("order_id", "buyer_id", "ordered_at")
    )
    lines = materialize(
        current_lines(extract).select("order_line_id", "order_id", "listing_id")
    )
    orders = lookup(
        orders, get_first_order_categories(orders, lines, extract), "buyer_id"
    )
    return join_lines_to_orders(orders, with_listing(lines, extract)).select(
        "order_line_id", true_category_buyer("category").alias("true_category_buyer")
    )


def sku_latest_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest unit weight of each SKU, in grams."""
    return get_latest_weights(Extract(spark, source_dir))
