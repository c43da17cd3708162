"""Ordered rules that exclude internal, test and fake orders from reports.

The first matching rule takes precedence. All but one depend only on the order, so they are evaluated
once per order. Each line gets the lower of its order-level and line-level rule numbers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from martwright.functions.dates import local_date
from martwright.functions.rules import contains_any, first_match
from martwright.operators.joins import JoinFunction, prefix_columns, lookup
from martwright.plans.accounts import get_accounts
from martwright.plans.lines import current_lines, join_lines_to_orders, with_listing
from martwright.plans.orders import (
    ROLES,
    booked_orders,
    order_milestones,
    with_prepayment,
)
from martwright.settings import MartSettings
from martwright.sources.extract import Extract
from martwright.states import OrderState

# Effective dates, in local time, of the terminated-order and first-party rules.
TERMINATED_SINCE = date(2019, 2, 1)
FIRST_PARTY_SINCE = date(2019, 5, 1)

# Packing supplies are sold to sellers and don't count as trade. The spelling matches the catalogue.
PACKAGING_CATEGORY = "Fullfilment Material"

RULE_COUNT = 17
KEEP_RULE = 8
PACKAGING_RULE = 16


def _order_rules(settings: MartSettings) -> dict[int, Column]:
    buyer = col("buyer_org_name")
    seller = col("seller_org_name")
    status = col("order_status")
    order_date = local_date("ordered_at", settings.zone)

    def is_in_sheet(sheet: str) -> Column:
        return col(f"{sheet}_entry").isNotNull()

    return {
        1: col("order_type") == "EXCHANGE",
        2: buyer.contains(settings.parent_company_mark),
        3: buyer.contains(settings.house_brand_mark),
        4: seller.contains(settings.house_brand_mark),
        5: buyer.contains(settings.test_account_mark),
        6: seller.contains(settings.test_account_mark),
        7: col("order_tag_entry.value1").contains("Dummy"),
        KEEP_RULE: is_in_sheet("keep_seller"),
        9: is_in_sheet("drop_seller"),
        10: is_in_sheet("drop_buyer"),
        11: is_in_sheet("drop_order"),
        12: (status == OrderState.TERMINATED) & (order_date >= TERMINATED_SINCE),
        13: (status == OrderState.BUYER_CANCEL) & col("prepayment_tag").isNotNull(),
        14: is_in_sheet("first_party")
        & (order_date >= FIRST_PARTY_SINCE)
        & ~is_in_sheet("exempt_order"),
        15: status == OrderState.PAYMENT_OPEN,
        17: col("cancelled_paise").isNotNull(),
    }


def find_oversized_cancellations(extract: Extract) -> DataFrame:
    """Find orders whose buyer-cancelled total exceeds the limit, counting old versions and duplicates."""
    return (
        extract.table("seller_orders")
        .filter(col("order_status") == OrderState.BUYER_CANCEL)
        .groupBy("order_id")
        .agg(F.sum("total_order_sp_paise").alias("cancelled_paise"))
        .filter(col("cancelled_paise") > extract.settings.cancelled_limit_paise)
    )


def orders_with_payment_history(
    extract: Extract, milestones: bool = False
) -> DataFrame:
    """Return booked orders with the prepayment and cancellation history that the rules need.

    All joins are on the order ID. Set `milestones` to add them in the same pass over the state log.
    """
    if milestones:
        orders = booked_orders(extract).join(
            order_milestones(extract), "order_id", "left"
        )
    else:
        orders = with_prepayment(booked_orders(extract), extract)
    return orders.join(find_oversized_cancellations(extract), "order_id", "left")


def with_order_rule(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add `order_rule`. Expects `orders_with_payment_history` output with buyer and seller names."""
    enriched = extract.sheets.attach(
        orders, "order_id", ["order_tag", "drop_order", "exempt_order"]
    )
    enriched = extract.sheets.attach(
        enriched, "buyer_id", ["drop_buyer", "first_party"]
    )
    enriched = extract.sheets.attach(
        enriched, "seller_id", ["keep_seller", "drop_seller"]
    )
    rules = _order_rules(extract.settings)
    matched_rule = first_match(
        (condition, rule_no) for rule_no, condition in rules.items()
    )
    sheet_columns = set(enriched.columns) - set(orders.columns)
    return enriched.withColumn("order_rule", matched_rule).drop(*sheet_columns)


def apply_order_exclusion_rules(
    extract: Extract, milestones: bool = False
) -> DataFrame:
    """Return booked orders with `order_rule`, joining only the few account names a rule can match."""
    settings = extract.settings
    name_markers = (
        settings.parent_company_mark,
        settings.house_brand_mark,
        settings.test_account_mark,
    )
    org_names = (
        get_accounts(extract)
        .filter(contains_any("org_name", name_markers))
        .select("org_id", "org_name")
    )
    orders = orders_with_payment_history(extract, milestones)
    for role in ROLES:
        orders = lookup(
            orders, prefix_columns(org_names, role, org_id=f"{role}_id"), f"{role}_id"
        )
    return with_order_rule(orders, extract)


def apply_line_exclusion_rules(
    orders: DataFrame, lines: DataFrame, extract: Extract, join: JoinFunction = lookup
) -> DataFrame:
    """Join `lines` to their listings and `orders`, and add `rule_no` and `include`.

    `orders` must have `order_rule`. `include` is 'NO' for excluded lines and null otherwise.
    """
    line_rule = when(col("category") == PACKAGING_CATEGORY, PACKAGING_RULE)
    return (
        join_lines_to_orders(orders, with_listing(lines, extract, join), join)
        .withColumn("rule_no", least("order_rule", line_rule))
        .withColumn("include", when(col("rule_no") != KEEP_RULE, "NO"))
    )


def is_included() -> Column:
    return col("include").isNull()


def cancelled_value_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders, booked or not, with an implausibly large cancelled value."""
    return find_oversized_cancellations(Extract(spark, source_dir))


def line_include_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked line's report inclusion flag and the rule that determined it."""
    extract = Extract(spark, source_dir)
    lines = apply_line_exclusion_rules(
        apply_order_exclusion_rules(extract), current_lines(extract), extract
    )
    return lines.select("order_line_id", "include", "rule_no")
