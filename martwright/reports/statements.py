"""Monthly seller statements. Unlike in the finance mart, each charge is counted exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from martwright.functions.dates import from_millis, local_month
from martwright.functions.money import total
from martwright.functions.rules import first_match, flag
from martwright.operators.joins import semi_join
from martwright.operators.nested import explode_fields
from martwright.plans.shipments import GOODS_INVOICE, LOGISTICS_INVOICE
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import resolve_output_dir

INVOICE_KINDS = {
    GOODS_INVOICE: "goods",
    "CREDIT_NOTE": "credit",
    LOGISTICS_INVOICE: "freight",
}
KINDS = (*INVOICE_KINDS.values(), "commission")


def statement_entries(extract: Extract) -> DataFrame:
    """Return each seller's issued invoices, freight charges and commission lines."""
    invoice_type = col("invoice_type")
    is_freight = invoice_type == LOGISTICS_INVOICE
    kind = first_match(
        (invoice_type == name, kind) for name, kind in INVOICE_KINDS.items()
    )
    invoices = extract.current("invoices").select(
        flag(is_freight, col("buyer_org_id"), col("seller_org_id")).alias("seller_id"),
        local_month("created_at").alias("statement_month"),
        kind.alias("kind"),
        col("invoice_id").alias("document_id"),
        col("amount_in_paisa").alias("amount_paise"),
    )
    commissions = explode_fields(
        extract.table("order_commissions"),
        "order_commission_lines",
        ["total_commission_paise"],
        keep=["seller_org_id", "created_at", "commission_id"],
    ).select(
        "seller_org_id",
        local_month(from_millis("created_at")),
        lit("commission"),
        "commission_id",
        "total_commission_paise",
    )
    sellers = extract.table("seller_orders").select("seller_id")
    return semi_join(invoices.dropna(subset="kind").union(commissions), sellers)


def seller_monthly_statement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the statement and statement entry tables, and return the statements.

    The net amount is goods minus credit notes, freight and commission.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    entries_table = Table(spark, f"{output_dir}/statement_entries")
    sums = (
        total("amount_paise", col("kind") == kind).alias(f"{kind}_paise")
        for kind in KINDS
    )
    statements = (
        entries_table.replace(statement_entries(Extract(spark, source_dir)))
        .groupBy("seller_id", "statement_month")
        .agg(count("*").alias("entries"), *sums)
        .withColumn("net_paise", expr(" - ".join(f"{kind}_paise" for kind in KINDS)))
    )
    return Table(spark, f"{output_dir}/seller_statements").replace(statements)
