"""Detect likely fake orders that pass the exclusion rules.

Each signal is scaled like a z-score, and an order's anomaly score is their Euclidean norm.
Analysts review the highest scores first; `main_signal` suggests what kind of rule to add.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log2,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from martwright.functions.dates import local_date
from martwright.functions.money import paise_to_rupees, total
from martwright.functions.rules import flag
from martwright.models.training import safe_log1p
from martwright.operators.joins import prefix_columns, lookup
from martwright.operators.running import with_row_number
from martwright.plans.accounts import IDENTIFIER_COLUMNS, get_accounts, with_identifiers
from martwright.plans.exclusions import (
    is_included,
    apply_line_exclusion_rules,
    apply_order_exclusion_rules,
)
from martwright.plans.lines import current_lines
from martwright.plans.orders import ROLES
from martwright.sources.extract import Extract
from martwright.staging import materialize

# Weight, in orders, of the market-wide prior that smooths each account's statistics.
PRIOR_ORDERS = 5
# Typical log-scale deviation of a price from its list price, and of a header from its line total.
PRICE_SPREAD = 0.5
HEADER_SPREAD = 0.5
# Signal value when buyer and seller are the same account or share a phone or tax number.
RELATED_PARTY_SIGNAL = 3.0


def _build_order_features(extract: Extract) -> DataFrame:
    """Compute the amount, price deviation and header mismatch of each order with an included line."""
    price_gap = F.abs(
        log(try_divide(paise_to_rupees("per_unit_sp_paise"), "listing_unit_price"))
    )
    header_total = col("total_order_sp_paise")
    line_total = col("lines_paise")
    return (
        apply_line_exclusion_rules(
            apply_order_exclusion_rules(extract), current_lines(extract), extract
        )
        .groupBy("order_id", "buyer_id", "seller_id", "ordered_at", header_total)
        .agg(
            bool_or(is_included()).alias("kept"),
            total("order_line_sp_paise").alias("lines_paise"),
            F.max(price_gap).alias("price_gap"),
        )
        .filter("kept")
        .withColumn("amount_paise", greatest(header_total, line_total))
        .select(
            "order_id",
            "buyer_id",
            "seller_id",
            local_date("ordered_at").alias("order_date"),
            "amount_paise",
            safe_log1p(paise_to_rupees("amount_paise")).alias("size"),
            "price_gap",
            F.abs(
                safe_log1p(coalesce(header_total, line_total)) - safe_log1p(line_total)
            ).alias("header_gap"),
        )
    )


def _with_party_stats(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add each party's identifiers and order size aggregates, and the pair's same-day order count."""
    size = col("size")
    identifiers = with_identifiers(get_accounts(extract)).select(
        "org_id", *IDENTIFIER_COLUMNS
    )
    pair_day_keys = ["buyer_id", "seller_id", "order_date"]
    same_day_counts = orders.groupBy(*pair_day_keys).agg(
        count("*").alias("same_day_orders")
    )
    enriched = lookup(
        orders, same_day_counts.filter("same_day_orders > 1"), pair_day_keys
    )
    for role in ROLES:
        party_stats = (
            orders.groupBy(col(f"{role}_id").alias("org_id"))
            .agg(
                count("*").alias("n"),
                F.sum(size).alias("sum"),
                F.sum(size**2).alias("squares"),
            )
            .join(identifiers, "org_id", "left")
        )
        enriched = lookup(
            enriched,
            prefix_columns(party_stats, role, org_id=f"{role}_id"),
            f"{role}_id",
        )
    return enriched


def _order_size_zscore(role: str, market_mean: float, market_variance: float) -> Column:
    """Return the z-score of the order's size against the party's other orders and the market prior."""
    size = col("size")
    weight = col(f"{role}_n") - 1 + PRIOR_ORDERS
    mean = (col(f"{role}_sum") - size + PRIOR_ORDERS * market_mean) / weight
    prior_squares = PRIOR_ORDERS * (market_variance + market_mean**2)
    variance = (col(f"{role}_squares") - size**2 + prior_squares) / weight - mean**2
    return try_divide(size - mean, sqrt(greatest(variance, lit(0.0))))


def fake_order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all included orders by descending anomaly score, with the rank in `place`."""
    extract = Extract(spark, source_dir)
    orders = materialize(_build_order_features(extract))
    mean, variance = orders.agg(avg("size"), var_pop("size")).first()
    market_stats = (mean or 0.0, variance or 1.0)
    identifier_matches = [
        col(f"buyer_{name}") == col(f"seller_{name}")
        for name in ("id", *IDENTIFIER_COLUMNS)
    ]
    signals = {
        "large_for_buyer": _order_size_zscore("buyer", *market_stats),
        "large_for_seller": _order_size_zscore("seller", *market_stats),
        "same_day_burst": 2 * log2("same_day_orders"),
        "off_list_price": col("price_gap") / PRICE_SPREAD,
        "header_mismatch": col("header_gap") / HEADER_SPREAD,
        "related_parties": flag(
            greatest(*identifier_matches), RELATED_PARTY_SIGNAL, 0.0
        ),
    }
    top_signal = greatest(
        *(struct(col(name).alias("value"), lit(name).alias("name")) for name in signals)
    )
    # Round to keep the ranking deterministic, since floating-point sums vary slightly between runs.
    scored = (
        _with_party_stats(orders, extract)
        .withColumns(
            {name: F.round(greatest(x, lit(0.0)), 4) for name, x in signals.items()}
        )
        .select(
            *("order_id", "buyer_id", "seller_id", "order_date", "amount_paise"),
            sqrt(sum(col(name) ** 2 for name in signals)).alias("score"),
            when(top_signal["value"] > 0, top_signal["name"]).alias("main_signal"),
            *signals,
        )
    )
    return with_row_number(scored, [], [desc("score"), "order_id"]).select(
        "place", *scored.columns
    )
