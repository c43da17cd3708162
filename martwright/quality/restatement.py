"""Preview the rows that a mart settings change would restate, before republishing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import prefix_columns, lookup
from martwright.plans.allocations import order_sizes
from martwright.plans.exclusions import is_included
from martwright.plans.history import new_or_repeat, same_week
from martwright.plans.line_mart import classify_lines
from martwright.plans.lines import current_lines, with_amounts
from martwright.settings import DEFAULT_SETTINGS, MartSettings
from martwright.sources.extract import Extract
from martwright.staging import Workspace, materialize

COMPARED_COLUMNS = (
    "order_date",
    "order_wk",
    "include",
    "bulk_retail",
    "buyer_overall_newrep",
)
PROPOSED_SETTINGS = replace(
    DEFAULT_SETTINGS,
    zone="Europe/Berlin",
    test_account_mark="test-org",
    cancelled_limit_paise=2_500_000,
    bulk_limit_paise=10_000_000,
)


def _compared_values(
    extract: Extract, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute the enriched mart's `COMPARED_COLUMNS`, with one row per booked line in `lines`."""
    id_columns = ("order_line_id", "order_id")
    history_columns = ("buyer_org_id", "order_date_time")
    classified_lines = workspace.store(
        classify_lines(extract, lines=lines).select(
            *id_columns, *history_columns, *COMPARED_COLUMNS[:3]
        )
    )
    first_order_time = F.min("order_date_time").alias("buyer_first")
    first_orders = (
        classified_lines.filter(is_included())
        .groupBy("buyer_org_id")
        .agg(first_order_time)
    )
    sizes = order_sizes(with_amounts(lines), extract.settings)
    return (
        lookup(
            lookup(classified_lines, first_orders, "buyer_org_id"), sizes, "order_id"
        )
        .withColumn("buyer_overall_newrep", new_or_repeat("buyer", same_week))
        .select(*id_columns, *COMPARED_COLUMNS)
    )


def settings_change_impact(
    spark: SparkSession,
    source_dir: str,
    proposed: MartSettings = PROPOSED_SETTINGS,
    current: MartSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the booked lines that would change under the `proposed` settings.

    Compares the order date, week, exclusion status, size class and new/repeat buyer label.
    """
    required_columns = (
        "order_line_status listing_id per_unit_sp_paise order_line_sp_paise taxes_paise"
    )
    id_columns = ["order_line_id", "order_id"]
    with Workspace(spark) as workspace:
        lines = workspace.store(
            current_lines(Extract(spark, source_dir)).select(
                *id_columns, *required_columns.split()
            )
        )
        old, new = workspace.store_side_by_side(
            lambda: _compared_values(
                Extract(spark, source_dir, current), lines, workspace
            ),
            lambda: _compared_values(
                Extract(spark, source_dir, proposed), lines, workspace
            ),
        )
        id_aliases = dict(zip(id_columns, id_columns))
        joined = prefix_columns(old, "old", **id_aliases).join(
            prefix_columns(new, "new", **id_aliases), id_columns
        )
        restated = joined.filter(
            " OR ".join(f"NOT old_{name} <=> new_{name}" for name in COMPARED_COLUMNS)
        )
        diff_columns = (
            f"{prefix}_{name}" for name in COMPARED_COLUMNS for prefix in ("old", "new")
        )
        return materialize(restated.select(*id_columns, *diff_columns))
