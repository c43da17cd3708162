"""Report and audit tests on small datasets, with hand-computed results for ties, nulls and boundaries.

The malformed documents are synthetic test data.
"""

from datetime import timedelta

import pytest

from martwright.ingest.commissions import compute_control_totals
from martwright.jobs import discover_batch_jobs
from martwright.sources.extract import Extract
from martwright.states import OrderState, ShipmentState
from tests.builders import (
    DEFAULT_TIME,
    at,
    invoice,
    invoice_line,
    line,
    listing,
    order,
    org,
    plan,
    sheets,
    shipment,
    transition,
    collect_sorted,
    unit,
)

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# Midnight on July 1 in local time.
JULY_START = at("2020-06-30 18:30")


@pytest.fixture
def result(spark, extract_of):
    """Return a helper that runs a job on the given tables and collects selected columns as sorted rows."""

    def run_job(job_name: str, columns: str, **tables) -> list[tuple]:
        return collect_sorted(
            discover_batch_jobs()[job_name](spark, extract_of(**tables)).select(
                *columns.split()
            )
        )

    return run_job


def order_value_fields(paise):
    return {"total_order_sp_paise": paise}


def commission(commission_id, *lines, **fields):
    return {
        "commission_id": commission_id,
        "created_at": 0,
        "order_commission_lines": list(lines),
    } | fields


BUYER_ORDERS = [
    order("1", time=JULY_START - TICK, buyer="a"),
    order("2", time=JULY_START, buyer="a", **order_value_fields(None)),
    order("3", buyer="b"),
    order("4", time=at("2020-09-09"), buyer="b"),
    order("5", "DRAFT", time=at("2020-01-01"), buyer="b"),
]


def test_cohorts_use_local_time_months(result):
    columns = "cohort_month months_since cohort_size retention amount_paise"
    assert result("buyer_cohort_retention", columns, seller_orders=BUYER_ORDERS) == [
        ("2020-06", 0, 2, 1, 2000),
        ("2020-06", 1, 2, 0.5, 0),
        ("2020-06", 3, 2, 0.5, 1000),
    ]


def test_growth_accounting_includes_empty_month(result):
    columns = "order_month new_buyers retained_buyers returning_buyers lost_buyers"
    assert result("buyer_growth_accounting", columns, seller_orders=BUYER_ORDERS) == [
        ("2020-06", 2, 0, 0, 0),
        ("2020-07", 0, 1, 0, 1),
        ("2020-08", 0, 0, 0, 1),
        ("2020-09", 0, 0, 1, 0),
    ]


def test_buyer_history_excludes_tied_orders_and_30_day_boundary(result):
    assert result(
        "order_buyer_history",
        "order_id prior_orders prior_sellers previous_order_at orders_30d amount_30d_paise",
        seller_orders=[
            order("a", time=JULY_START),
            order("b", time=JULY_START, seller="other", **order_value_fields(None)),
            order("c", time=JULY_START + 30 * DAY - TICK, **order_value_fields(5)),
            order("d", time=JULY_START + 30 * DAY),
        ],
    ) == [
        ("a", 0, 0, None, 0, 0),
        ("b", 0, 0, None, 0, 0),
        ("c", 2, 2, JULY_START, 2, 1000),
        ("d", 3, 2, JULY_START + 30 * DAY - TICK, 1, 5),
    ]


def make_listing_lines(**amounts):
    return [
        line(listing_id, "o", paise, listing_id=listing_id)
        for listing_id, paise in amounts.items()
    ]


def test_abc_classes_change_at_exact_share_thresholds(result):
    assert result(
        "listing_abc_classes",
        "place listing_id cumulative_paise abc_class",
        seller_orders=[order("o")],
        order_lines=make_listing_lines(b=40, a=40, c=15, d=5, free=None, refunded=-9),
    ) == [(1, "a", 40, "A"), (2, "b", 80, "A"), (3, "c", 95, "B"), (4, "d", 100, "C")]


def test_top_listings_caps_ties_at_ten_and_share_is_null_for_zero_total(result):
    amounts = dict.fromkeys("abcdefghijk", 1) | {"z": None}
    assert result(
        "top_listings_by_category",
        "category place listing_id category_share",
        seller_orders=[order("o")],
        order_lines=make_listing_lines(**amounts, unknown=9),
        listings=[
            listing(listing_id, "Free" if listing_id == "z" else "Toys")
            for listing_id in amounts
        ],
    ) == [("Free", 1, "z", None)] + [
        ("Toys", rank, x, 1 / 11) for rank, x in enumerate("abcdefghij", 1)
    ]


def test_listing_pair_requires_three_baskets_and_counts_once_per_basket(result):
    baskets = {"1": "aab", "2": "abc", "3": "abc", "4": "a", "5": [None], "6": "d"}
    assert result(
        "listings_bought_together",
        "listing_a listing_b together baskets_a baskets_b lift",
        seller_orders=[order(order_id) for order_id in baskets],
        order_lines=[
            line(f"{order_id}{i}", order_id, listing_id=listing_id)
            for order_id, listing_ids in baskets.items()
            for i, listing_id in enumerate(listing_ids)
        ],
    ) == [("a", "b", 3, 4, 3, 1.25)]


def test_take_rate_counts_each_order_once_and_includes_reversals(result):
    charge = {"commission_paise": 80}
    reversal = {"commission_paise": -30}
    assert result(
        "monthly_take_rate",
        "order_month order_count uncharged_orders amount_paise commission_paise take_rate",
        seller_orders=[
            order("a"),
            order("b"),
            order("c", time=JULY_START, **order_value_fields(None)),
        ],
        order_commissions=[
            commission("1", charge, reversal, order_id="a"),
            commission("2", order_id="b"),
            commission("3", None, order_id="c"),
        ],
    ) == [("2020-06", 2, 1, 2000, 50, 0.025), ("2020-07", 1, 0, 0, 0, None)]


SHIPPED = {
    "seller_orders": [order("o")],
    "order_lines": [line("1", "o", 100), line("2", "o", None), line("3", "o", 700)],
    "fulfillments": [plan("o", {"1": "free", "2": "paid", "3": None})],
    "shipment_groups": [shipment("free", "a", "c"), shipment("paid", "b")],
    "invoices": [
        invoice("a", "LOGISTIC_SERVICE", 300, buyer_org_id="seller"),
        invoice("b", "LOGISTIC_SERVICE", 100, buyer_org_id="buyer"),
        invoice("c", "LOGISTIC_SERVICE", 1, invoice_lines=[{"order_id": "o"}] * 2),
    ],
}


def test_subsidy_equals_freight_not_paid_by_buyer(result):
    columns = (
        "category shipments free_shipments logistics_cost subsidy gmv subsidy_share"
    )
    assert result("free_shipping_subsidy", columns, **SHIPPED) == [
        (None, 2, 1, 4, 3, 1, 0.75)
    ]


def test_fanout_audit_detects_line_with_two_freight_charges(result):
    columns = (
        "mart_rows finance_rows invoice_line_count multiplied_rows mart_gmv finance_gmv"
    )
    assert result("monetization_fanout_audit", columns, **SHIPPED) == [
        (3, 4, 2, 8, 8, 9)
    ]


UNITS = [
    unit("N", state="North"),
    unit("n", state="north"),
    unit("x") | {"unit_address": "{"},
]


def test_tax_summary_matches_states_exactly_and_sums_identical_taxes(result):
    assert result(
        "interstate_tax_summary",
        "to_state supply_type taxable_paise tax_paise",
        seller_orders=[order(dest) for dest in "Nnx"],
        order_lines=[
            line("1", "N", 9, taxes=[2, 2]),
            line("2", "n", None),
            line("3", "x", 1),
        ],
        fulfillments=[
            plan(dest, {}, shipfrom_address_id="N", shipto_address_id=dest)
            for dest in "Nnx"
        ],
        org_units=UNITS,
    ) == [
        (None, "unknown", 1, 0),
        ("North", "intrastate", 9, 4),
        ("north", "interstate", 0, 0),
    ]


def test_reconciliation_detects_one_paisa_difference(result):
    invoiced_paise = {"matched": 1002, "over_invoiced": 1003, "under_invoiced": None}
    verdicts = ["header_mismatch", "not_invoiced", *invoiced_paise]
    assert result(
        "order_invoice_reconciliation",
        "order_id verdict",
        seller_orders=[
            order(verdicts[0], **order_value_fields(None)),
            *map(order, verdicts[1:]),
        ],
        order_lines=[line(verdict, verdict, taxes=[1, 1]) for verdict in verdicts],
        invoices=[
            invoice(
                verdict,
                "GOODS",
                0,
                invoice_lines=[invoice_line(verdict, verdict, paise, 1)],
            )
            for verdict, paise in invoiced_paise.items()
        ],
    ) == sorted(zip(verdicts, verdicts))


def test_statement_counts_each_entry_once_for_correct_party(result):
    charge = {"total_commission_paise": 7}
    assert result(
        "seller_monthly_statement",
        "statement_month entries goods_paise credit_paise freight_paise commission_paise net_paise",
        seller_orders=[order("o", "DRAFT", current_active=0)],
        invoices=[
            *[invoice("a", "GOODS", 900, seller_org_id="seller")] * 2,
            invoice("b", "CREDIT_NOTE", -50, seller_org_id="seller"),
            invoice("c", "LOGISTIC_SERVICE", 200, buyer_org_id="seller"),
            invoice("d", "LOGISTIC_SERVICE", 1, seller_org_id="seller"),
            invoice("e", "GOODS", None, seller_org_id="seller", created_at=JULY_START),
            invoice("f", "GOODS", 1, seller_org_id="no seller"),
        ],
        order_commissions=[
            commission("1", charge, charge, None, seller_org_id="seller")
        ],
    ) == [
        ("1970-01", 3, 0, 0, 0, 14, -14),
        ("2020-06", 3, 900, -50, 200, 0, 750),
        ("2020-07", 1, 0, 0, 0, 0, 0),
    ]


def test_ready_in_24h_includes_boundary_and_excludes_negative_delays(result):
    delays = {"a": DAY, "b": DAY + 2 * HOUR, "c": -TICK}
    assert result(
        "seller_scorecard",
        "order_count delivered returned ready_orders ready_in_24h mean_ready_hours",
        seller_orders=[order("a"), order("b", "RTO"), order("c"), order("d", None)],
        state_transitions=[
            transition(key, OrderState.READY, DEFAULT_TIME + delay)
            for key, delay in delays.items()
        ],
    ) == [(3, 2, 1, 2, 1, 25)]


def test_later_funnel_stage_implies_earlier_stages(result):
    def make_order_with_payment(order_id, status, json_suffix):
        return order(
            order_id, status, extra_data='{"selected_payment_method":' + json_suffix
        )

    assert result(
        "order_funnel",
        "payment_mode order_count placed ready shipped delivered",
        seller_orders=[
            make_order_with_payment("a", "DRAFT", '"cod"}'),
            make_order_with_payment("b", "DELIVERED", '"COD"}}x'),
        ],
        state_transitions=[transition("a", "SELLER_ORDER_SHIPPED")] * 2,
    ) == [(None, 1, 0, 0, 0, 0), ("COD", 1, 1, 1, 1, 0)]


def test_lane_percentiles_are_not_interpolated(result):
    transit_hours = {"a": 2, "b": 6, "wrong clock": -1}
    assert result(
        "lane_delivery_performance",
        "from_state shipments delivered p50_hours p90_hours",
        state_transitions=[
            transition(key, ShipmentState.IN_TRANSIT)
            for key in [*transit_hours, "unplanned"]
        ]
        + [
            transition(key, ShipmentState.DELIVERED, DEFAULT_TIME + h * HOUR)
            for key, h in transit_hours.items()
        ],
        fulfillments=[
            plan("o", dict(zip("123", transit_hours)), shipfrom_address_id="N")
        ],
        org_units=UNITS,
    ) == [(None, 1, 0, None, None), ("North", 3, 3, 2, 6)]


def test_dwell_times_break_ties_by_state_and_ignore_duplicates(result):
    events = [("B", 0), ("A", 0), ("A", 0), (None, 0.5), ("B", 1), ("B", 5)]
    assert result(
        "state_dwell_times",
        "from_state to_state moves entities median_hours max_hours",
        state_transitions=[
            transition("e", state, JULY_START + h * HOUR) for state, h in events
        ],
    ) == [("A", "B", 1, 1, 0, 0), ("B", "B", 2, 1, 2.5, 4)]


def test_shipment_is_overdue_from_eighth_day(result):
    shipped_at = at("2021-01-22 18:30")
    rows = result(
        "daily_shipments_in_transit",
        "report_date started ended in_transit overdue",
        state_transitions=[
            *(
                transition(shipment_id, ShipmentState.IN_TRANSIT, shipped_at)
                for shipment_id in ("lost", "quick")
            ),
            transition("lost", ShipmentState.DELIVERED, shipped_at - TICK),
            transition("quick", ShipmentState.RETURNING, shipped_at),
        ],
    )
    assert [row[1:] for row in rows] == [(2, 1, 1, 0)] + [(0, 0, 1, 0)] * 7 + [
        (0, 0, 1, 1)
    ]


def test_key_audit_distinguishes_duplicates_from_versions(result):
    rows = result(
        "source_key_audit",
        "row_count repeated_rows id_count deleted_ids multi_active_ids stale_active_ids",
        seller_orders=[
            *[order("copied")] * 2,
            order("deleted", current_active=0),
            order("stale"),
            order("stale", updated_at=JULY_START),
            order("stale", updated_at=JULY_START + DAY, current_active=0),
        ],
    )
    assert rows == [(0,) * 6] * 4 + [(6, 1, 3, 1, 1, 1)]


def test_orphan_audit_includes_inactive_rows_on_both_sides(result):
    lines = [
        line("1", "o", listing_id=None),
        line("2", "x", current_active=0),
        line("3", "x"),
    ]
    rows = result(
        "lookup_orphan_audit",
        "link checked null_keys orphans orphan_keys",
        seller_orders=[order("o", current_active=0)],
        order_lines=lines,
        orgs=[org("buyer")],
    )
    assert len(rows) == 8 and [row for row in rows if row[1]] == [
        ("head_office", 1, 1, 0, 0),
        ("line_listing", 3, 1, 2, 1),
        ("line_order", 3, 0, 2, 1),
        ("order_buyer", 1, 0, 0, 0),
        ("order_seller", 1, 0, 1, 1),
    ]


def test_freshness_uses_load_time_and_is_null_for_empty_table(result):
    transitions = [transition("e", None, loaded_at=at("2021-01-31 22:30"))]
    rows = result(
        "source_freshness", "row_count hours_behind", state_transitions=transitions
    )
    assert rows == [(0, None)] * 11 + [(1, 1.5)]


def test_reverted_value_starts_new_validity_period(result):
    totals = [None, None, 5, None]
    versions = [
        order("o", updated_at=JULY_START + i * DAY, **order_value_fields(x))
        for i, x in enumerate(totals)
    ]
    columns = "period_no total_order_sp_paise valid_from valid_to versions"
    assert result("order_version_history", columns, seller_orders=versions * 2) == [
        (1, None, JULY_START, JULY_START + 2 * DAY, 2),
        (2, 5, JULY_START + 2 * DAY, JULY_START + 3 * DAY, 1),
        (3, None, JULY_START + 3 * DAY, None, 1),
    ]


def test_corrections_cause_drift_only_for_orders_before_refresh_window(result):
    window_start = at("2020-08-04 18:30")
    correction = {"updated_at": at("2020-12-01")}
    assert result(
        "refresh_drift_audit",
        "order_month same_orders changed_orders extra_orders missing_orders drift_paise",
        seller_orders=[
            order("before", time=window_start - TICK),
            order(
                "before",
                time=window_start - TICK,
                **correction,
                **order_value_fields(None),
            ),
            order("inside", time=window_start),
            order("inside", time=window_start, **correction, **order_value_fields(1)),
            order("withdrawn"),
            order("withdrawn", "DRAFT", **correction),
            order("entered late", **correction, **order_value_fields(1)),
        ],
    ) == [("2020-06", 0, 0, 1, 1, 999), ("2020-08", 1, 1, 0, 0, 1000)]


def test_distribution_tiers_select_nearest_distributor_then_lowest_id(result):
    edges = ["Bx", "Ax", "xy", "By", "yz", "zA"]
    assert result(
        "distribution_tiers",
        "org_id tier distributor_id",
        seller_orders=[order(edge, seller=edge[0], buyer=edge[1]) for edge in edges]
        + [order("on its way", "SHIPPED", seller="A", buyer="w")],
        mapping_sheets=sheets(
            *(("seller_tag", org_id, None, "Distribution") for org_id in "ABC")
        ),
    ) == [("A", 0, "A"), ("B", 0, "B"), ("x", 1, "A"), ("y", 1, "B"), ("z", 2, "B")]


def test_sku_weight_selects_latest_measurement_then_highest_weight(result):
    measurements = [
        ("a", 1.0, JULY_START),
        ("a", 2.0, JULY_START),
        ("a", 9.0, None),
        ("", None, JULY_START),
    ]
    items = [
        {
            "item_id": "-" * 32 + sku,
            "unit_weight_in_gm": grams,
            "updated_at": updated_at,
        }
        for sku, grams, updated_at in [*measurements, ("", 3.0, DEFAULT_TIME)]
    ]
    listings = [listing("rice", catalogue_items=[*items, None])]
    rows = result("sku_latest_weight", "sku_id unit_weight_gms", listings=listings)
    assert rows == [("", None), ("a", 2)]


def test_earliest_selling_preferences_are_not_backfilled_from_later_records(result):
    preferences = [
        ("a", None, '{"isSellingEnabled":true}'),
        ("a", JULY_START, '{"sellingCategories":["fmcg"]}'),
        ("b", JULY_START, '{"sellingCategories":["fmcg","mobiles"]}'),
        ("b", JULY_START, '{"sellingCategories":["footwear"]}'),
        ("c", JULY_START, "{'isSellingEnabled':true}"),
    ]
    assert result(
        "org_selling_preferences",
        "org_id is_selling_enabled selling_category",
        org_prefs=[
            dict(zip(("org_id", "created_at", "data"), row)) for row in preferences
        ],
    ) == [("a", "true", None), ("b", None, "Phones"), ("c", None, None)]


def test_inferred_category_is_minimum_of_top_predictions(result):
    def make_prediction(org_id, category, status="ENABLED", json_suffix=""):
        payload = '{"categories":[{"categoryName":"%s"},{"categoryName":"A"}]}%s' % (
            category,
            json_suffix,
        )
        section_fields = {"section": "insights", "sub_section": "categories"}
        return {"org_id": org_id, "status": status, "data": payload} | section_fields

    predictions = [
        make_prediction("a", "b"),
        make_prediction("a", "Z"),
        make_prediction("a", "B", None),
        make_prediction("b", "C", json_suffix="x"),
    ]
    rows = result(
        "org_inferred_category",
        "org_id inferred_product_category",
        org_prefs=predictions,
    )
    assert rows == [("a", "Z"), ("b", None)]


def test_control_totals_distinguish_null_from_empty_array(spark, extract_of):
    lines = [
        {"order_line_id": "1", "total_commission_paise": 5},
        {"total_commission_paise": -2},
    ]
    documents = [
        commission("a", *lines, None),
        commission("b"),
        commission("c", order_commission_lines=None),
    ]
    commissions_df = Extract(spark, extract_of(order_commissions=documents)).table(
        "order_commissions"
    )
    assert [
        row[-3:] for row in collect_sorted(compute_control_totals(commissions_df))
    ] == [
        (3, 2, 3),
        (0, 0, 0),
        (None, 0, 0),
    ]
