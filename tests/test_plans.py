"""Test the marts' physical plans when, as on a cluster, sources are too large to auto-broadcast."""

import re

import pytest
from martwright.plans.line_mart import line_mart, line_mart_rebuild
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.sources.sheets import BROADCAST_LIMIT_BYTES, Sheets
from martwright.staging import Workspace


@pytest.fixture
def plan_of(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, plan_of):
    """Return a helper that captures a function's staged and final plans without executing them."""
    plans = []

    class DryRunWorkspace(Workspace):
        def store(self, df):
            plans.append(plan_of(df))
            return super().store(df.limit(0))

    def capture_plans(build_fn) -> list[str]:
        with DryRunWorkspace(spark) as workspace:
            plans.append(plan_of(build_fn(workspace)))
        return plans

    return capture_plans


@pytest.fixture(scope="module")
def mart(spark, awkward):
    return line_mart_rebuild(spark, awkward)


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and f"/{table_name}" in node
    ]


def test_line_mart_prunes_scans_and_broadcasts_only_mapping_sheets(
    spark, awkward, plans_of
):
    plans = plans_of(
        lambda workspace: line_mart(Extract(spark, awkward), DEFAULT_AS_OF, workspace)
    )
    plan = "\n".join(plans)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    broadcast_inputs = re.findall(
        r"\+- BroadcastExchange.*\n(?:.* Project .*\n)*(.*)", plan
    )
    assert broadcast_inputs and all(
        "Aggregate(keys=[key1" in node for node in broadcast_inputs
    )
    assert (
        max(len(find_file_scans(query_plan, "mapping_sheets")) for query_plan in plans)
        == 2
    )

    [line_scan] = find_file_scans(plan, "order_lines")
    assert "EqualTo(current_active,1)" in line_scan
    assert (
        len(find_file_scans(plan, "shipment_groups")),
        len(find_file_scans(plan, "state_transitions")),
    ) == (1, 2)
    assert "tax_line_id" not in plan and "invoice_lines" not in plan


def test_sheets_are_not_broadcast_when_size_is_unknown_or_over_limit(
    spark, awkward, plan_of
):
    sheets_df = Extract(spark, awkward).table("mapping_sheets")
    orders_df = Extract(spark, awkward).table("seller_orders")
    for size_bytes in (None, BROADCAST_LIMIT_BYTES + 1):
        assert "Broadcast" not in plan_of(
            Sheets(sheets_df, size_bytes).attach(orders_df, "order_id", ["dts"])
        )
