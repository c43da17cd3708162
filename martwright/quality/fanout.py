"""Audit of row fan-out from one-to-many joins in the finance mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, zeroifnull

from martwright.functions.money import paise, paise_to_rupees, total
from martwright.operators.nested import explode_fields
from martwright.plans.exclusions import is_included
from martwright.plans.line_mart import build_mart_core
from martwright.plans.lines import current_lines
from martwright.plans.shipments import logistics_charges, with_shipment
from martwright.sources.extract import Extract


def _count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(alias))


def _fanout_factor(match_count_column: str) -> Column:
    """Return the number of rows a left join produces per input row, given its match count."""
    return coalesce(match_count_column, lit(1))


def _invoice_lines(extract: Extract) -> DataFrame:
    """Return the order ID of every invoice line across all distinct invoice versions."""
    return (
        extract.table("invoices")
        .select(
            "invoice_id", "updated_at", col("invoice_lines.order_id").alias("orders")
        )
        .distinct()
        .select(explode("orders").alias("order_id"))
    )


def monetization_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each included order's row count and GMV in the line mart and the finance mart.

    `multiplied_rows` is the row count if every invoice line were joined as well. The audit
    multiplies match counts instead of expanding rows, so it stays cheap even where fan-out is high.
    """
    extract = Extract(spark, source_dir)
    charges = explode_fields(
        extract.table("order_commissions"),
        "order_commission_lines",
        ["order_line_id"],
        keep=["order_id"],
    )
    line_charge_counts = _count_by(charges, "order_line_id", "line_charges")
    order_charge_counts = _count_by(
        charges.filter("order_line_id IS NULL"), "order_id", "order_charges"
    )
    freight_charge_counts = _count_by(
        logistics_charges(extract), "shipment_group_id", "freight_charges"
    )
    lines = current_lines(extract).join(line_charge_counts, "order_line_id", "left")
    line_fanout = _fanout_factor("line_charges") * _fanout_factor("freight_charges")
    line_amount = paise("total_line_amount")
    finance_rows = col("copies") * _fanout_factor("order_charges")
    return (
        build_mart_core(
            extract, lines=with_shipment(lines, extract, freight_charge_counts)
        )
        .filter(is_included())
        .groupBy("order_id")
        .agg(
            count("*").alias("mart_rows"),
            F.sum(line_fanout).alias("copies"),
            total(line_amount).alias("value"),
            total(line_amount * line_fanout).alias("copied_value"),
        )
        .join(order_charge_counts, "order_id", "left")
        .join(
            _count_by(_invoice_lines(extract), "order_id", "invoice_lines"),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "mart_rows",
            finance_rows.alias("finance_rows"),
            zeroifnull("invoice_lines").alias("invoice_line_count"),
            (finance_rows * _fanout_factor("invoice_lines")).alias("multiplied_rows"),
            paise_to_rupees("value").alias("mart_gmv"),
            paise_to_rupees(
                col("copied_value") * _fanout_factor("order_charges")
            ).alias("finance_gmv"),
        )
    )
