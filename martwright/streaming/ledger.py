"""A ledger to which every commission line is posted exactly once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import from_millis, local_month
from martwright.functions.money import total
from martwright.streaming.runner import start

LEDGER_SCHEMA = """
    commission_id string, line_no int, seller_org_id string, order_id string, status string,
    amount_paise bigint, ledger_month string"""


def post_commissions(
    documents: DataFrame, output_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that appends commission document lines to the ledger, partitioned by month.

    Spark's file sink records committed files in its metadata log and readers see only those, so a
    replayed batch isn't posted twice.
    """
    amounts = posexplode("order_commission_lines.total_commission_paise")
    entries = documents.withColumn(
        "ledger_month", local_month(from_millis("created_at"))
    ).select(
        "commission_id",
        "seller_org_id",
        "order_id",
        "status",
        "ledger_month",
        amounts.alias("line_no", "amount_paise"),
    )
    writer = entries.writeStream.format("parquet").option(
        "path", f"{output_dir}/ledger"
    )
    return start(
        writer.partitionBy("ledger_month"), f"{output_dir}/progress/ledger", every
    )


def seller_balances(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return charges, reversals and the running balance per seller and ledger month."""
    amount = col("amount_paise")
    cumulative_window = Window.partitionBy("seller_org_id").orderBy("ledger_month")
    balance = F.sum(col("charged_paise") + col("reversed_paise")).over(
        cumulative_window
    )
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(f"{output_dir}/ledger")
        .groupBy("seller_org_id", "ledger_month")
        .agg(
            count("*").alias("entries"),
            total(amount, amount > 0).alias("charged_paise"),
            total(amount, amount < 0).alias("reversed_paise"),
        )
        .withColumn("balance_paise", balance)
    )
