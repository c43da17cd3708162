"""Commission, logistics subsidy, tax and invoice reports for finance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from martwright.functions.dates import local_month
from martwright.functions.money import list_total, paise, paise_to_rupees, total
from martwright.functions.rules import first_match
from martwright.operators.nested import explode_fields
from martwright.plans.exclusions import is_included
from martwright.plans.invoices import billed_lines
from martwright.plans.line_mart import free_shipping, build_mart_core
from martwright.plans.lines import current_lines
from martwright.plans.orders import (
    booked_orders,
    current_orders,
    order_plans,
    with_lane,
)
from martwright.plans.shipments import main_logistics_charges, with_shipment
from martwright.sources.extract import Extract
from martwright.states import OrderState


def _delivered_orders(extract: Extract) -> DataFrame:
    delivered = current_orders(extract).filter(
        col("order_status") == OrderState.DELIVERED
    )
    return delivered.withColumn("order_month", local_month("ordered_at"))


def _line_totals(extract: Extract) -> DataFrame:
    """Sum current line values and active taxes per order, without deduplicating equal amounts."""
    return (
        current_lines(extract)
        .groupBy("order_id")
        .agg(
            total("order_line_sp_paise").alias("lines_paise"),
            total(list_total("taxes_paise")).alias("tax_paise"),
        )
    )


def monthly_take_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute take rate (commission / delivered value) and uncharged orders by seller and month."""
    extract = Extract(spark, source_dir)
    charges = explode_fields(
        extract.table("order_commissions"),
        "order_commission_lines",
        ["commission_paise"],
        keep=["order_id"],
    )
    commission_totals = charges.groupBy("order_id").agg(
        total("commission_paise").alias("charged_paise")
    )
    return (
        _delivered_orders(extract)
        .join(commission_totals, "order_id", "left")
        .groupBy("seller_id", "order_month")
        .agg(
            count("*").alias("order_count"),
            count_if(col("charged_paise").isNull()).alias("uncharged_orders"),
            total("total_order_sp_paise").alias("amount_paise"),
            total("charged_paise").alias("commission_paise"),
        )
        .withColumn("take_rate", try_divide("commission_paise", "amount_paise"))
    )


def free_shipping_subsidy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the logistics cost and free shipping subsidy of included lines by month and category.

    A shipment's cost is allocated evenly across all its mart rows, so only row counts are needed.
    """
    extract = Extract(spark, source_dir)
    lines_with_charges = with_shipment(
        current_lines(extract), extract, main_logistics_charges(extract)
    )
    shipment_row_count = F.sum("rows").over(Window.partitionBy("shipment_group_id"))
    allocations = (
        build_mart_core(
            extract,
            lines=lines_with_charges.filter(col("logistics_amount").isNotNull()),
        )
        .groupBy("shipment_group_id", "logistics_amount", "order_month", "category")
        .agg(
            count("*").alias("rows"),
            count_if(is_included()).alias("kept_rows"),
            count_if(is_included() & (free_shipping() == "Yes")).alias("free_rows"),
            total(paise("total_line_amount"), is_included()).alias("value_paise"),
        )
        .withColumn("per_row", col("logistics_amount") / shipment_row_count)
    )
    return (
        allocations.filter(col("kept_rows") > 0)
        .groupBy("order_month", "category")
        .agg(
            count("*").alias("shipments"),
            count_if(col("free_rows") > 0).alias("free_shipments"),
            F.sum(col("per_row") * col("kept_rows")).alias("logistics_cost"),
            F.sum(col("per_row") * col("free_rows")).alias("subsidy"),
            paise_to_rupees(F.sum("value_paise")).alias("gmv"),
        )
        .withColumn("subsidy_share", try_divide("subsidy", "logistics_cost"))
    )


def interstate_tax_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum delivered orders' taxable value and tax by month, origin state and destination state."""
    extract = Extract(spark, source_dir)
    orders = (
        _delivered_orders(extract)
        .join(_line_totals(extract), "order_id")
        .join(order_plans(extract), "order_id", "left")
    )
    is_intrastate = col("from_state") == col("to_state")
    supply_type = first_match(
        [(is_intrastate, "intrastate"), (~is_intrastate, "interstate")],
        default="unknown",
    )
    return (
        with_lane(orders, extract)
        .groupBy(
            "order_month", "from_state", "to_state", supply_type.alias("supply_type")
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("lines_paise").alias("taxable_paise"),
            F.sum("tax_paise").alias("tax_paise"),
        )
    )


def order_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each booked order's header total with its lines, and its lines with invoices."""
    extract = Extract(spark, source_dir)
    invoice_totals = (
        billed_lines(extract, "order_id", "total_line_price_in_paise")
        .groupBy("order_id")
        .agg(total("total_line_price_in_paise").alias("invoiced_paise"))
    )
    invoiced_amount = col("invoiced_paise")
    expected_amount = col("lines_paise") + col("tax_paise")
    reconciliation_status = first_match(
        [
            (~col("header_paise").eqNullSafe(col("lines_paise")), "header_mismatch"),
            (invoiced_amount.isNull(), "not_invoiced"),
            (invoiced_amount < expected_amount, "under_invoiced"),
            (invoiced_amount > expected_amount, "over_invoiced"),
        ],
        default="matched",
    )
    return (
        booked_orders(extract)
        .select("order_id", col("total_order_sp_paise").alias("header_paise"))
        .join(_line_totals(extract), "order_id", "left")
        .fillna(0, ["lines_paise", "tax_paise"])
        .join(invoice_totals, "order_id", "left")
        .withColumn("verdict", reconciliation_status)
    )
