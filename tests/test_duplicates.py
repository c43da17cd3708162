"""Tests for duplicate account matching, using fictional businesses."""

import json

import pytest

from martwright.network.duplicates import duplicate_org_matching
from martwright.session import overridden
from martwright.staging import Workspace
from tests.builders import collect_by_key, org, unit
from tests.shuffles import get_shuffle_columns

DEFAULT_ADDRESS = {
    "address_line1": "Shop 4",
    "address_line2": "Mill Lane",
    "city": "Alpha",
    "state": "North",
}


def make_account_tables(
    *accounts: tuple[str, str | None, dict, dict]
) -> dict[str, list[dict]]:
    """Build org tables from (id, name, address, extra fields) tuples, oldest account first."""
    return {
        "orgs": [
            org(org_id, name, created_at=index, **fields)
            for index, (org_id, name, _, fields) in enumerate(accounts)
        ],
        "org_units": [
            unit(org_id, org_id, **address) for org_id, _, address, _ in accounts
        ],
    }


@pytest.mark.parametrize("floor, also", [({}, []), ({"min_score": 0.47}, ["moved"])])
def test_matches_business_variants_but_not_other_businesses(
    spark, extract_of, floor, also
):
    tables = make_account_tables(
        (
            "original",
            "Velomar Grain Traders",
            DEFAULT_ADDRESS,
            {"mobile_primary": "1-2"},
        ),
        ("copy", " GRAIN VELOMAR traders\n", DEFAULT_ADDRESS | {"city": " ALPHA"}, {}),
        (
            "typo",
            "Velmar Grain & Sons",
            DEFAULT_ADDRESS | {"address_line1": "Shop 9"},
            {},
        ),
        (
            "moved",
            "Velomar Grain Ltd",
            DEFAULT_ADDRESS | {"address_line2": "Ring Road"},
            {},
        ),
        (
            "same phone",
            "Velomar Grain Traders",
            DEFAULT_ADDRESS,
            {"mobile_primary": "12"},
        ),
        ("other city", "Velomar Grain Traders", DEFAULT_ADDRESS | {"city": "Beta"}, {}),
        ("neighbour", "Quorvin Grain Traders", DEFAULT_ADDRESS, {}),
        ("generic", "Traders Ltd", DEFAULT_ADDRESS, {}),
        ("generic too", "Traders", DEFAULT_ADDRESS, {}),
        ("nameless", None, DEFAULT_ADDRESS, {}),
        ("nowhere", "Velomar Grain Traders", {}, {}),
    )
    matches_df = duplicate_org_matching(spark, extract_of(**tables), **floor)
    assert collect_by_key(matches_df, "org_id", "group_id") == dict.fromkeys(
        ["original", "copy", "typo", "same phone", *also], "copy"
    )
    scores = collect_by_key(matches_df, "org_id", "score")
    assert scores["copy"] == 1 and all(
        0 < scores[org_id] < 1 for org_id in ["typo", *also]
    )


def test_fuzzy_matches_are_grouped_before_checking_shared_identifiers(
    spark, extract_of
):
    phone_fields = {"mobile_primary": "12"}
    tax_fields = {"data": json.dumps({"identity": [{"type": "GSTIN", "value": "T1"}]})}
    names = {
        "generic": ["Wholesale Mart", "Wholesale Mart"],
        "swapped": ["Kalvor Jute Traders", "Kalvor Jute Tradres"],
        "split": ["Sunrise Agro", "Sun Rise Agro"],
        "short": ["Omni", "Omny"],
    }
    tables = make_account_tables(
        ("A", "Velomar", DEFAULT_ADDRESS, phone_fields | tax_fields),
        ("B", "Velomar", DEFAULT_ADDRESS, phone_fields),
        ("C", "Velomar", DEFAULT_ADDRESS, tax_fields),
        *(
            (f"known{n}", "Quorvin", DEFAULT_ADDRESS, {"mobile_primary": "34"})
            for n in range(2)
        ),
        *(
            (f"{case}{n}", names[case][n], DEFAULT_ADDRESS, {})
            for case in names
            for n in range(2)
        ),
    )
    matches_df = duplicate_org_matching(spark, extract_of(**tables))
    assert collect_by_key(matches_df, "org_id", "group_id", "unlinked_lookalikes") == {
        "A": ("A", 0),
        "B": ("A", 1),
        "C": ("A", 1),
        **{f"{case}{n}": (f"{case}0", 1) for case in names for n in range(2)},
    }


def test_large_match_group_returns_one_row_per_account(spark, extract_of):
    accounts = [
        (f"a{n}", "Velomar Mart", DEFAULT_ADDRESS | {"address_line1": str(n)}, {})
        for n in range(500)
    ]
    matches_df = duplicate_org_matching(
        spark, extract_of(**make_account_tables(*accounts))
    )
    assert collect_by_key(matches_df, "org_id", "group_id") == {
        f"a{n}": "a0" for n in range(500)
    }


def test_addresses_are_not_shuffled_with_every_match_key(
    spark, extract_of, monkeypatch
):
    original_store, shuffles = Workspace.store, []

    def record_shuffles_and_store(workspace, df):
        shuffles.extend(get_shuffle_columns(df))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", record_shuffles_and_store)
    tables = make_account_tables(
        ("a", "Velomar Grain", DEFAULT_ADDRESS, {}),
        ("b", "Velmar Grain", DEFAULT_ADDRESS, {}),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = duplicate_org_matching(spark, extract_of(**tables))
    assert collect_by_key(matches_df, "org_id", "group_id") == {"a": "a", "b": "a"}
    match_key_shuffles = [columns for columns in shuffles if "key" in columns]
    assert match_key_shuffles and not any(
        "address" in columns for columns in match_key_shuffles
    )
