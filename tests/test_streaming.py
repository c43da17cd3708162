"""Tests for streaming correctness with out-of-order data and mid-batch crashes."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.files import Folder
from martwright.sources.tables import Table
from martwright.states import OrderState, ShipmentState
from martwright.streaming import (
    demand,
    dispatch,
    ledger,
    line_amounts,
    runner,
    sessions,
    shipments,
    state_counts,
)
from martwright.streaming.change_log import ChangeLog
from tests.builders import (
    at,
    collect_by_key,
    line,
    order,
    transition,
    collect_sorted,
    write_table,
)

HOUR = timedelta(hours=1)
MONTH_END = at("2020-01-31 23:50")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a helper that writes one landing file per table, runs a job and returns its output path.

    With `inject_crashes`, the job crashes and restarts after its first commit to each table.
    """
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "output")
    original_publish = Folder.publish_text
    crashed_paths = set()

    def publish_and_crash(folder, name, text):
        original_publish(folder, name, text)
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise InterruptedError("power cut")

    def try_await_termination(query) -> bool:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "InterruptedError: power cut" in str(error)
            return False
        return True

    def run_job(start_query, inject_crashes=False, **tables):
        for name, rows in tables.items():
            write_table(
                landing_dir / name / f"{len(list(landing_dir.rglob('*')))}.parquet",
                name,
                rows,
            )
        streams = [
            runner.read_landing_stream(spark, str(landing_dir), name) for name in tables
        ]
        monkeypatch.setattr(
            Folder,
            "publish_text",
            publish_and_crash if inject_crashes else original_publish,
        )
        while not try_await_termination(start_query(*streams, output)):
            pass
        assert crashed_paths or not inject_crashes
        return output

    return run_job


def test_priced_lines_handle_late_orders_and_updates(spark, deliver):
    updated_at = at("2020-09-01")
    deliver(
        line_amounts.price_lines,
        seller_orders=[order("withdrawn"), order("stays")],
        order_lines=[
            line("early", "late", 100, taxes=[1]),
            line("gone", "withdrawn"),
            line("corrected", "stays", 300, updated_at=updated_at),
            line("moved", "stays"),
        ],
    )
    output = deliver(
        line_amounts.price_lines,
        inject_crashes=True,
        seller_orders=[
            order("late"),
            order("withdrawn", "DRAFT", updated_at=updated_at),
            order("stays", "DRAFT", updated_at=updated_at, current_active=0),
        ],
        order_lines=[
            line("corrected", "stays", 999),
            line("moved", "unknown", updated_at=updated_at, created_at=updated_at),
        ],
    )
    priced_df = line_amounts.priced_lines(spark, output)
    assert collect_by_key(priced_df, "order_line_id", "total_line_amount") == {
        "early": 1.01,
        "corrected": 3,
    }


def test_milestones_ignore_duplicates_and_arrival_order(spark, deliver):
    attempt = transition("s", ShipmentState.ATTEMPTED, MONTH_END)
    first_batch = [
        attempt,
        attempt,
        transition("o", OrderState.READY),
        transition("t", None),
    ]
    deliver(
        partial(shipments.track_shipments, state_partitions=2),
        state_transitions=first_batch,
    )
    output = deliver(
        shipments.track_shipments,
        inject_crashes=True,
        state_transitions=[
            attempt,
            transition("s", ShipmentState.ATTEMPTED, MONTH_END + HOUR),
            transition("s", ShipmentState.DELIVERED, MONTH_END + HOUR),
            transition("s", ShipmentState.IN_TRANSIT, MONTH_END - HOUR),
        ],
    )
    assert collect_sorted(shipments.read_shipment_milestones(spark, output)) == [
        (
            "s",
            ShipmentState.DELIVERED,
            MONTH_END + HOUR,
            MONTH_END - HOUR,
            MONTH_END + HOUR,
            2,
        )
    ]
    assert len(list(Path(output).glob("progress/*/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_counts_deduplicate_events_but_not_late_rows(spark, deliver):
    on_time = transition("a", "X", MONTH_END, loaded_at=MONTH_END + 48 * HOUR)
    late = on_time | {"loaded_at": MONTH_END + 49 * HOUR}
    deliver(
        state_counts.count_state_changes, state_transitions=[on_time, on_time, late]
    )
    output = deliver(
        state_counts.count_state_changes,
        inject_crashes=True,
        state_transitions=[
            on_time,
            late,
            on_time | {"entity_id": "b"},
            late | {"new_state": None},
        ],
    )
    counts_df = state_counts.hourly_state_counts(spark, output)
    assert collect_sorted(counts_df) == [(at("2020-02-01 05:00"), "X", 2, 2)]
    assert state_counts.late_row_table(spark, output).read().count() == 2


def test_late_arriving_earlier_version_replaces_counted_version(spark, deliver):
    listings_df = spark.sql("SELECT 'rice' AS listing_id, 'Staples' AS category")

    def start_query(lines, output):
        return demand.count_demand(lines, listings_df, output)

    deliver(
        start_query,
        order_lines=[line("a", "o", 500), line("b", "o", None, listing_id="unknown")],
    )
    first_version = line(
        "a", "o", -70, created_at=MONTH_END, updated_at=MONTH_END, current_active=0
    )
    output = deliver(
        start_query,
        inject_crashes=True,
        order_lines=[
            first_version,
            first_version,
            line("b", "o", 9, updated_at=at("2021-01-01")),
        ],
    )
    assert collect_sorted(demand.category_demand(spark, output)) == [
        (date(2020, 2, 1), "Staples", 1, 1, -70),
        (date(2020, 6, 10), None, 1, 1, 0),
    ]


def test_orders_join_ready_events_regardless_of_arrival_order(spark, deliver):
    def make_ready_event(order_id, hours):
        return transition(order_id, OrderState.READY, MONTH_END + hours * HOUR)

    deliver(
        dispatch.watch_dispatch,
        seller_orders=[
            order("order first", time=MONTH_END),
            order("slow", time=MONTH_END),
        ],
        state_transitions=[
            make_ready_event("event first", 48),
            make_ready_event("order first", 30),
        ],
    )
    output = deliver(
        dispatch.watch_dispatch,
        inject_crashes=True,
        seller_orders=[
            order("event first", time=MONTH_END),
            order("new", time=at("2021-01-30")),
        ],
        state_transitions=[
            make_ready_event("order first", 0),
            make_ready_event("slow", -1),
            make_ready_event("slow", 48.01),
        ],
    )
    assert collect_by_key(
        dispatch.dispatch_outcomes(spark, output), "order_id", "ready_at", "outcome"
    ) == {
        "order first": (MONTH_END, "met"),
        "event first": (MONTH_END + 48 * HOUR, "met"),
        "slow": (None, "missed"),
        "new": (None, "open"),
    }
    next_day_df = dispatch.dispatch_outcomes(spark, output, date(2021, 2, 2))
    assert collect_by_key(next_day_df, "order_id", "outcome")["new"] == "missed"


def test_late_order_merges_two_sessions(spark, deliver):
    def make_order(order_id, minutes, seller="seller"):
        return order(
            order_id, time=MONTH_END + timedelta(minutes=minutes), seller=seller
        )

    first_batch = [
        make_order("a", 0),
        make_order("c", 60, "other"),
        make_order("d", 85),
        make_order("alone", 116),
    ]
    deliver(sessions.group_visits, seller_orders=first_batch)
    output = deliver(
        sessions.group_visits,
        inject_crashes=True,
        seller_orders=[make_order("b", 30), make_order("a", 0)],
    )
    minute = timedelta(minutes=1)
    assert collect_sorted(sessions.buyer_sessions(spark, output)) == [
        ("buyer", MONTH_END, MONTH_END + 85 * minute, 4, 2),
        ("buyer", MONTH_END + 116 * minute, MONTH_END + 116 * minute, 1, 1),
    ]


def test_ledger_posts_each_line_once_across_trigger_modes(spark, deliver):
    def make_commission(epoch_ms, *amounts):
        lines = [{"total_commission_paise": amount} for amount in amounts]
        return {
            "commission_id": str(epoch_ms),
            "created_at": epoch_ms,
            "order_commission_lines": lines,
        }

    def run_with_interval_trigger(commissions_df, output):
        query = ledger.post_commissions(
            commissions_df, output, every=timedelta(milliseconds=200)
        )
        query.processAllAvailable()
        query.stop()
        return query

    local_february_start_ms = (31 * 24 - 5.5) * 3_600_000
    deliver(
        ledger.post_commissions,
        order_commissions=[make_commission(int(local_february_start_ms), 5, -2)],
    )
    output = deliver(
        run_with_interval_trigger,
        order_commissions=[make_commission(0, 10, None), make_commission(1)],
    )
    assert collect_sorted(ledger.seller_balances(spark, output)) == [
        (None, "1970-01", 2, 10, 0, 10),
        (None, "1970-02", 2, 5, -2, 13),
    ]


def make_sample_tables(index: int) -> dict[str, list[dict]]:
    key = f"n{index}"
    return {
        "seller_orders": [order(key, buyer=key)],
        "order_lines": [line(key, key)],
        "state_transitions": [
            transition(key, OrderState.READY),
            transition(key, ShipmentState.IN_TRANSIT),
        ],
    }


def count_uncategorised(lines, output):
    listings_df = lines.sparkSession.sql("SELECT '' AS listing_id, '' AS category")
    return demand.count_demand(lines, listings_df, output, state_partitions=2)


@pytest.mark.parametrize(
    "start, tables",
    [
        (line_amounts.price_lines, ["seller_orders", "order_lines"]),
        (partial(shipments.track_shipments, state_partitions=2), ["state_transitions"]),
        (count_uncategorised, ["order_lines"]),
        (dispatch.watch_dispatch, ["seller_orders", "state_transitions"]),
        (sessions.group_visits, ["seller_orders"]),
    ],
)
def test_small_incremental_batch_does_not_rewrite_history(deliver, start, tables):
    history = {
        name: [row for i in range(2000) for row in make_sample_tables(i)[name]]
        for name in tables
    }
    output = Path(deliver(start, **history))
    existing_files = set(output.rglob("*.parquet"))
    deliver(
        start,
        **{
            name: make_sample_tables(7)[name] + make_sample_tables(-1)[name]
            for name in tables
        },
    )
    new_files = set(output.rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 4


def test_compaction_deduplicates_recent_changes_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER_WRITES", 3)
    change_log = ChangeLog(Table(spark, str(tmp_path)), ["id"])
    for batch_id, batch_size in enumerate([100_000, 3, 2, 1]):
        batch_df = spark.range(batch_size, numPartitions=1).selectExpr(
            "id", f"{batch_id} AS value"
        )
        change_log.apply(batch_id, batch_df, removed=spark.range(3, 4, numPartitions=1))
    assert collect_sorted(change_log.read().filter("id < 5")) == [
        (0, 3),
        (1, 2),
        (2, 1),
        (4, 0),
    ]
    assert (len(change_log.table.writes), change_log.table.read().count()) == (
        3,
        100_001 + 4 + 2,
    )


def test_journal_compaction_does_not_lose_or_duplicate_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER_WRITES", 2)
    journal = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2):
        appended_df = runner.append_idempotent(
            journal, spark.range(batch_id, batch_id + 1), batch_id
        )
        assert collect_sorted(appended_df) == [(batch_id,)]
    assert (collect_sorted(journal.read()), len(journal.writes)) == (
        [(0,), (1,), (2,)],
        2,
    )
