"""Daily demand per category, based on the earliest version of each order line.

Spark's state store holds each line's earliest version. Counted values are also written to a
journal, which is read only when an earlier version arrives out of order, and only for that line's
date range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import local_date
from martwright.operators.joins import lookup, semi_join
from martwright.sources.tables import Table
from martwright.sources.updates import days_of, read_days
from martwright.streaming.runner import (
    update_totals_idempotent,
    append_idempotent,
    stateful_query_settings,
    start_foreach_batch,
)

GROUP_KEYS = ("line_date", "category")
METRIC_COLUMNS = ("line_count", "units", "amount_paise")


def _demand_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/category_demand")


def _earliest_versions(lines: DataFrame) -> DataFrame:
    """Return each line's earliest version so far, if it arrived in the current micro-batch."""
    line_date = local_date("created_at")
    version = struct(
        "updated_at",
        "batch_at",
        line_date.alias("line_date"),
        "listing_id",
        "units",
        col("order_line_sp_paise").alias("amount_paise"),
    )
    return (
        lines.withColumn("batch_at", current_timestamp())
        .groupBy("order_line_id")
        .agg(
            F.min(version).alias("earliest"),
            (F.min("batch_at") != F.max("batch_at")).alias("met_before"),
            F.min(line_date).alias("first_day"),
            F.max(line_date).alias("last_day"),
        )
        .filter(col("earliest.batch_at") == current_timestamp())
        .select("order_line_id", "met_before", "first_day", "last_day", "earliest.*")
    )


def _entries(batch_df: DataFrame, listings: DataFrame, journal: Table) -> DataFrame:
    """Build journal entries: a line's new values (`added`) and any to retract (`taken_back`)."""
    added = struct(
        "updated_at", *GROUP_KEYS, lit(1).alias("line_count"), *METRIC_COLUMNS[1:]
    )
    categorised = lookup(
        batch_df, listings.select("listing_id", "category"), "listing_id"
    )
    candidates = categorised.select("order_line_id", "line_date", added.alias("added"))
    out_of_order_lines = batch_df.filter("met_before")
    prior_entries = candidates.limit(0)
    if journal.exists:
        prior_entries = read_days(
            journal, days_of(out_of_order_lines, "first_day", "last_day")
        )
    retractions = (
        semi_join(prior_entries, out_of_order_lines.select("order_line_id"))
        .groupBy("order_line_id")
        .agg(F.min("added").alias("taken_back"))
    )
    return candidates.join(retractions, "order_line_id", "left").filter(
        "taken_back IS NULL OR added.updated_at < taken_back.updated_at"
    )


def _compute_deltas(entries: DataFrame) -> DataFrame:
    additions = entries.select("added.*")
    retractions = entries.filter("taken_back IS NOT NULL").select("taken_back.*")
    negated = retractions.withColumns({name: -col(name) for name in METRIC_COLUMNS})
    return additions.union(negated).select(*GROUP_KEYS, *METRIC_COLUMNS)


def count_demand(
    lines: DataFrame,
    listings: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains demand totals from a raw line stream and static listings."""
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Table(spark, f"{output_dir}/counted_lines", month_of="line_date")
        entries = append_idempotent(
            journal, _entries(batch_df, listings, journal), batch_id
        )
        update_totals_idempotent(
            _demand_table(spark, output_dir),
            _compute_deltas(entries),
            GROUP_KEYS,
            batch_id,
        )

    checkpoint_dir = f"{output_dir}/progress/category_demand"
    with stateful_query_settings(spark, state_partitions):
        return start_foreach_batch(
            _earliest_versions(lines), process_batch, checkpoint_dir, every
        )


def category_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the line count, units and amount per local date and category."""
    return _demand_table(spark, output_dir).read().filter(col("line_count") > 0)
