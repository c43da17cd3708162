"""Test each exclusion rule, including edge cases and precedence, on handwritten orders."""

import pytest

from martwright.plans.exclusions import line_include_flag
from martwright.states import OrderState
from tests.builders import (
    at,
    collect_by_key,
    line,
    listing,
    order,
    org,
    sheets,
    transition,
)

EXPECTED_RULES = [
    (order("plain"), None),
    (order("exchange", order_type="EXCHANGE", seller="kept"), 1),
    (order("parent buys", buyer="parent"), 2),
    (order("parent sells", seller="parent"), None),
    (order("brand buys", buyer="brand"), 3),
    (order("brand sells", seller="brand"), 4),
    (order("tester buys", buyer="tester"), 5),
    (order("tester sells", seller="tester"), 6),
    (order("other case", buyer="lower"), None),
    (order("dummy"), 7),
    (order("no longer dummy"), None),
    (order("kept seller", "PAYMENT_OPEN", seller="kept"), 8),
    (order("dropped seller", seller="dropped"), 9),
    (order("dropped buyer", buyer="dropped"), 10),
    (order("dropped"), 11),
    (order("terminated", "TERMINATED", at("2019-01-31 18:30")), 12),
    (order("terminated early", "TERMINATED", at("2019-01-31 18:29:59")), None),
    (order("prepaid", "BUYER_CANCEL"), 13),
    (order("first party", buyer="own"), 14),
    (order("first party early", time=at("2019-04-30 18:00"), buyer="own"), None),
    (order("exempt", buyer="own"), None),
    (order("unpaid packaging", "PAYMENT_OPEN"), 15),
    (order("huge packaging", "BUYER_CANCEL", total_order_sp_paise=10**9), 16),
    (order("sent twice", "BUYER_CANCEL", total_order_sp_paise=50_000_001), 17),
    (order("at the limit", "BUYER_CANCEL", total_order_sp_paise=100_000_000), None),
]


@pytest.fixture(scope="module")
def verdicts(spark, extract_of):
    orders = [row for row, _ in EXPECTED_RULES]
    order_ids = [row["order_id"] for row in orders]
    source = extract_of(
        seller_orders=[*orders, orders[order_ids.index("sent twice")]],
        order_lines=[
            line(i, i, listing_id="box" if "packaging" in i else "rice")
            for i in order_ids
        ],
        state_transitions=[transition("prepaid", OrderState.PAYMENT_OPEN)],
        listings=[listing("box", "Fullfilment Material")],
        orgs=[
            org("parent", "The HOUSE PARENT Co"),
            org("brand", "House\nbrand Foods"),
            org("tester", "Test-Org 7"),
            org("lower", "test-org"),
        ],
        mapping_sheets=sheets(
            ("order_tag", "dummy", "A Dummy run"),
            ("order_tag", "no longer dummy", "Dummy"),
            ("order_tag", "no longer dummy", None),
            ("keep_seller", "kept"),
            ("drop_seller", "kept"),
            ("drop_seller", "dropped"),
            ("drop_buyer", "dropped"),
            ("drop_order", "dropped"),
            ("first_party", "own"),
            ("exempt_order", "exempt"),
            ("exempt_order", None),
            ("seller_category", "seller", "Fullfilment Material"),
        ),
    )
    return collect_by_key(
        line_include_flag(spark, source), "order_line_id", "rule_no", "include"
    )


@pytest.mark.parametrize(
    ("case", "rule"), [(row["order_id"], n) for row, n in EXPECTED_RULES]
)
def test_first_matching_rule_takes_precedence(verdicts, case, rule):
    assert verdicts[case] == (rule, None if rule in (None, 8) else "NO")
