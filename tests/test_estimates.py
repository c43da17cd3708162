"""Compare approximate and exact aggregates on tables that exceed every sketch's capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martwright.estimates.audiences import approx_active_buyers, approx_category_overlap
from martwright.estimates.lines import (
    PERCENTILES,
    approx_heavy_listings,
    approx_line_value_quantiles,
)
from tests.builders import at, line, listing, order

CATEGORIES = {"big": "Big", "half": "Half", "near": "", "rare": "Rare", "blank": None}
LOCAL_MONTHS = {at("2019-12-31 18:29"): "2019-12", at("2019-12-31 18:30"): "2020-01"}


@pytest.fixture(scope="module")
def purchases():
    """Generate (buyer, listing, time, paise) rows, about half with a unique listing ID."""
    rng = random.Random(7)
    weights = {
        "big": 330,
        "half": 160,
        "near": 2.3,
        "rare": 0.04,
        "blank": 0.8,
        None: 9,
        "*": 500,
    }
    rows = [("", "rare", at("2019-12-31 18:30"), None)]
    for index, listing_id in enumerate(
        rng.choices(list(weights), list(weights.values()), k=90_000)
    ):
        time = rng.choice(list(LOCAL_MONTHS))
        paise = int(rng.lognormvariate(7, 2)) - 50
        buyer = str(rng.randrange(40_000))
        rows.append(
            (buyer, str(index) if listing_id == "*" else listing_id, time, paise)
        )
    return rows


@pytest.fixture(scope="module")
def source(extract_of, purchases):
    indexed_rows = [(str(index), *purchase) for index, purchase in enumerate(purchases)]
    return extract_of(
        listings=[
            listing(listing_id, category) for listing_id, category in CATEGORIES.items()
        ],
        seller_orders=[
            order(id_, time=time, buyer=buyer)
            for id_, buyer, _, time, _ in indexed_rows
        ],
        order_lines=[
            line(id_, id_, paise, listing_id=listing_id, created_at=time)
            for id_, _, listing_id, time, paise in indexed_rows
        ],
    )


def test_buyer_counts_per_period_are_within_five_percent(spark, source, purchases):
    exact_buyers = defaultdict(list)
    for buyer, listing_id, time, _ in purchases:
        if CATEGORIES.get(listing_id) is not None:
            for period in (LOCAL_MONTHS[time], LOCAL_MONTHS[time][:4], "all"):
                exact_buyers[CATEGORIES[listing_id], period].append(buyer)
    rows = approx_active_buyers(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_buyers)
    for row in rows:
        assert row.line_count == len(exact_buyers[row[:2]])
        assert row.buyers == pytest.approx(len(set(exact_buyers[row[:2]])), rel=0.05)


def test_overlap_error_is_within_eight_percent_of_union_size(spark, source, purchases):
    audiences = defaultdict(set)
    for buyer, listing_id, _, _ in purchases:
        audiences[CATEGORIES.get(listing_id)].add(buyer)
    rows = approx_category_overlap(spark, source).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(set(audiences) - {None}), 2)
    )
    for a, b, approx_union, approx_overlap in rows:
        union = len(audiences[a] | audiences[b])
        overlap = len(audiences[a] & audiences[b])
        assert (approx_union, approx_overlap) == pytest.approx(
            (union, overlap), abs=0.08 * union
        )
        assert 0 <= approx_overlap <= approx_union


def test_quantiles_are_input_values_within_half_percent_rank_error(
    spark, source, purchases
):
    values_by_category = defaultdict(list)
    for _, listing_id, _, paise in purchases:
        if paise is not None:
            values_by_category[CATEGORIES.get(listing_id)].append(paise)
    rows = approx_line_value_quantiles(spark, source).collect()
    assert len(rows) == len(values_by_category) * len(PERCENTILES)
    for category, percentile, count, value in rows:
        values = sorted(values_by_category[category])
        assert count == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (percentile + 0.5) * count
        assert 100 * bisect_right(values, value) >= (percentile - 0.5) * count


def test_finds_all_heavy_hitters_and_excludes_infrequent_listings(
    spark, source, purchases
):
    counts_by_year = defaultdict(Counter)
    for _, listing_id, time, _ in purchases:
        if listing_id is not None:
            counts_by_year[int(LOCAL_MONTHS[time][:4])][listing_id] += 1
    rows = approx_heavy_listings(spark, source).collect()
    for year, counts in counts_by_year.items():
        heavy_hitters = {row.listing_id: row for row in rows if row.line_year == year}
        total = counts.total()
        assert {
            listing_id for listing_id, n in counts.items() if n >= 0.002 * total
        } <= set(heavy_hitters)
        for listing_id, row in heavy_hitters.items():
            assert counts[listing_id] >= 0.001 * total and row.year_rows == total
            assert abs(row.estimated_rows - counts[listing_id]) <= 0.001 * total
