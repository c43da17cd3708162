"""Append-only archive of closed months. Later corrections never change archived data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martwright.functions.dates import local_month
from martwright.functions.money import total
from martwright.incremental.versions import orders_booked_on
from martwright.settings import DEFAULT_AS_OF, DEFAULT_PREVIOUS_RUN
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import resolve_output_dir


def archive_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(
        spark, f"{output_dir}/closed_months", file_format="orc", month_of="order_month"
    )


def archive_closed_months(extract: Extract, archive: Table, close_date: date) -> None:
    """Append seller totals for each completed month that isn't archived yet."""
    month = col("order_month")
    archive.append(
        orders_booked_on(extract, close_date)
        .withColumn("order_month", local_month("ordered_at"))
        .filter((month < f"{close_date:%Y-%m}") & ~month.isin(sorted(archive.months)))
        .groupBy(month, "seller_id")
        .agg(
            count("*").alias("order_count"),
            total("total_order_sp_paise").alias("amount_paise"),
        )
        .withColumn("closed_on", lit(close_date))
    )


def closed_month_archive(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    previous_run: date = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Archive the months completed before `as_of` and return the stored archive.

    If the archive doesn't exist, it is first backfilled as of `previous_run`, if that is earlier.
    """
    extract = Extract(spark, source_dir)
    archive = archive_table(spark, resolve_output_dir(spark, output_dir))
    if not archive.exists and previous_run < as_of:
        archive_closed_months(extract, archive, previous_run)
    archive_closed_months(extract, archive, as_of)
    return archive.read()
