"""Validation of raw order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, try_multiply, when

from martwright.functions.documents import is_json_object
from martwright.operators.joins import lookup
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import resolve_output_dir, staged


def _failed_checks() -> Column:
    """Return the comma-separated names of the checks a row fails, in definition order."""
    units, price, amount = map(
        col, ("units", "per_unit_sp_paise", "order_line_sp_paise")
    )
    has_numbers = units.isNotNull() & price.isNotNull() & amount.isNotNull()
    checks = {
        "missing_value": col("listing_id").isNull() | ~has_numbers,
        "bad_units": units <= 0,
        "amount_mismatch": has_numbers & ~amount.eqNullSafe(try_multiply(units, price)),
        "broken_json": col("properties").isNotNull() & ~is_json_object("properties"),
        "unknown_order": col("unknown_order"),
        "unknown_listing": col("unknown_listing"),
    }
    return concat_ws(",", *(when(failed, name) for name, failed in checks.items()))


def _find_unmatched_keys(
    lines: DataFrame, key: str, reference: DataFrame, flag_col: str
) -> DataFrame:
    """Return the distinct keys in `lines` that are missing from `reference`, flagged in `flag_col`.

    Uses a left join so that both sides are deduplicated first. The optimizer would push an anti
    join below the deduplication.
    """
    reference_keys = reference.toDF(key).distinct().withColumn("found", lit(True))
    joined = lines.select(key).distinct().join(reference_keys, key, "left")
    return joined.select(key, col("found").isNull().alias(flag_col)).filter(flag_col)


def order_lines_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split order lines into valid and quarantine tables, and return the failures with reasons.

    Unknown orders and listings are detected using only the key columns. There are normally few of
    them, so the wide rows can be written without a shuffle.
    """
    extract = Extract(spark, source_dir)
    extract.check("order_lines", "seller_orders", "listings")
    output_dir = resolve_output_dir(spark, output_dir)
    lines = extract.table("order_lines")
    order_ids = extract.table("seller_orders").select("order_id")
    listing_ids = extract.table("listings").select("listing_id")
    with (
        staged(
            _find_unmatched_keys(lines, "seller_order_id", order_ids, "unknown_order")
        ) as unknown_orders,
        staged(
            _find_unmatched_keys(lines, "listing_id", listing_ids, "unknown_listing")
        ) as unknown_listings,
    ):
        flagged = lookup(
            lookup(lines, unknown_orders, "seller_order_id"),
            unknown_listings,
            "listing_id",
        )
        checked = flagged.select(*lines.columns, _failed_checks().alias("reasons"))
        is_valid = col("reasons") == ""
        Table(spark, f"{output_dir}/order_lines").replace(
            checked.filter(is_valid).drop("reasons")
        )
        quarantine = Table(spark, f"{output_dir}/order_lines_quarantine")
        invalid_lines = quarantine.replace(checked.filter(~is_valid))
    return invalid_lines.groupBy("order_line_id", "updated_at", "reasons").agg(
        count("*").alias("copies")
    )
