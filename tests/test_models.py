"""Test model accuracy on holdout data and behaviour on adversarial inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from martwright.definitions import definition
from martwright.models.anomalies import fake_order_anomalies
from martwright.models.buyers import buyer_churn_model, buyer_segments
from martwright.models.categories import (
    category_demand_forecast,
    listing_category_model,
)
from martwright.models.delivery import return_risk_model, transit_time_model
from martwright.models.recommendations import MARKET_WEIGHT, seller_recommendations
from martwright.sources.tables import Table
from tests.builders import DEFAULT_TIME, at, collect_by_key, line, listing, order, org
from tests.comparison import run_sql

CUTOFF = at("2020-08-01")


def run_reference_query(name: str, source: str) -> pd.DataFrame:
    return run_sql(definition(name), source).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def test_return_risk_meets_auc_and_calibration_thresholds(
    spark, large_tables, tmp_path
):
    scored = return_risk_model(spark, large_tables, str(tmp_path)).toPandas()
    orders = run_reference_query("booked_orders", large_tables)
    completed = orders[orders.order_status.str.endswith(("_RTO", "_DELIVERED"))]
    assert sorted(scored.order_id) == sorted(
        completed[completed.ordered_at >= CUTOFF].order_id
    )
    assert area_under_roc(scored.returned, scored.risk) >= 0.63
    assert abs(scored.risk.mean() - scored.returned.mean()) <= 0.04
    assert list(tmp_path.glob("models/return_risk/*/stages"))


def test_transit_time_model_outperforms_median_baseline(spark, large_tables):
    scored = transit_time_model(spark, large_tables).toPandas()
    journeys = run_reference_query("shipment_journeys", large_tables).query(
        "transit_hours > 0"
    )
    median = journeys[journeys.started_at < CUTOFF].transit_hours.median()
    assert len(scored) == (journeys.started_at >= CUTOFF).sum()
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae <= 0.85 * (scored.actual_hours - median).abs().mean()


def test_churn_risk_meets_auc_and_calibration_thresholds(spark, large_tables):
    scored = buyer_churn_model(spark, large_tables).toPandas()
    assert area_under_roc(scored.churned, scored.churn_risk) >= 0.8
    assert abs(scored.churn_risk.mean() - scored.churned.mean()) <= 0.1


def test_orders_after_cutoff_affect_labels_but_not_churn_risk(spark, extract_of):
    cutoff = at("2020-11-01")

    def make_order(buyer, days):
        return order(f"{buyer} {days}", time=cutoff + timedelta(days=days), buyer=buyer)

    past = [
        make_order("a", -100),
        make_order("a", -90),
        make_order("b", -300),
        make_order("c", -1),
    ]
    future = [
        make_order("a", 90),
        make_order("b", 0),
        make_order("c", 89.99),
        make_order("new", 1),
    ]
    past_only_df, with_future_df = (
        buyer_churn_model(spark, extract_of(seller_orders=rows))
        for rows in (past, past + future)
    )
    assert collect_by_key(with_future_df, "buyer_id", "churned") == {
        "a": True,
        "b": False,
        "c": False,
    }
    risks = collect_by_key(past_only_df, "buyer_id", "churn_risk")
    assert collect_by_key(with_future_df, "buyer_id", "churn_risk") == pytest.approx(
        risks
    )


def test_category_model_meets_accuracy_threshold(spark, large_tables):
    scored = (
        listing_category_model(spark, large_tables).toPandas().dropna(subset="category")
    )
    assert (scored.category == scored.predicted_category).mean() >= 0.85


def test_category_model_classifies_any_title_case_insensitively(spark, extract_of):
    labelled = [
        listing("1", "Staples", title="MASS rice"),
        listing("2", "Shoes", title="Éco Fuß"),
    ]
    unlabelled = [
        listing(title, title=title)
        for title in ("RICE", "éCO", "maß", "FUSS", "", "unheard of")
    ]
    scored_df = listing_category_model(
        spark, extract_of(listings=[*labelled, *unlabelled, listing("untitled")])
    )
    predicted = collect_by_key(scored_df, "listing_id", "predicted_category")
    assert (predicted.pop("RICE"), predicted.pop("éCO")) == ("Staples", "Shoes")
    assert (predicted.pop("maß"), predicted.pop("FUSS")) == ("Staples", "Shoes")
    assert set(predicted) == {"", "unheard of"} and set(predicted.values()) <= {
        "Staples",
        "Shoes",
    }


def test_segments_have_low_inertia_and_centroids_are_saved(
    spark, large_tables, tmp_path
):
    buyers = buyer_segments(spark, large_tables, str(tmp_path)).toPandas()
    raw_features = buyers[
        ["recency_days", "order_count", "amount_paise"]
    ].to_numpy() / [1, 1, 100]
    log_features = np.log1p(raw_features.clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == buyers.segment).mean() >= 0.95
    assert ((points - centroids[buyers.segment]) ** 2).sum() <= 0.4 * (points**2).sum()
    saved_centroids = collect_by_key(
        Table(spark, f"{tmp_path}/segment_centres").read(), "segment", "point"
    )
    assert np.allclose(
        [saved_centroids[segment] for segment in range(5)], centroids, atol=0.05
    )


def test_segmentation_handles_fewer_buyers_than_segments(spark, extract_of):
    source = extract_of(seller_orders=[order("a", buyer="a"), order("b", buyer="b")])
    assert collect_by_key(buyer_segments(spark, source), "buyer_id", "segment") == {
        "a": 0,
        "b": 0,
    }


def test_recommendations_match_exact_top_k_and_meet_hit_rate_threshold(
    spark, large_tables
):
    orders = run_reference_query("booked_orders", large_tables).query(
        "buyer_id != seller_id"
    )
    train_orders = orders[orders.ordered_at < CUTOFF]
    sellers_by_buyer = train_orders.groupby("buyer_id").seller_id.agg(set).to_dict()
    pair_stats = (
        train_orders.groupby(["buyer_id", "seller_id"])
        .ordered_at.agg(["count", "max"])
        .reset_index()
    )
    main_seller = (
        pair_stats.sort_values(["count", "max", "seller_id"])
        .groupby("buyer_id")
        .seller_id.last()
    )
    popularity = Counter()
    peer_counts_by_seller = defaultdict(Counter)
    for buyer, sellers in sellers_by_buyer.items():
        popularity.update(sellers)
        peer_counts_by_seller[main_seller[buyer]].update(sellers)

    def get_top_sellers(buyer, peer_counts):
        def sort_key(seller):
            return (
                -(
                    peer_counts[seller]
                    + popularity[seller] * (MARKET_WEIGHT / len(sellers_by_buyer))
                ),
                seller,
            )

        return sorted(
            set(popularity) - sellers_by_buyer[buyer] - {buyer}, key=sort_key
        )[:10]

    result = seller_recommendations(spark, large_tables).toPandas().sort_values("place")
    recommendations = result.groupby("buyer_id").seller_id.agg(list).to_dict()
    assert recommendations == {
        buyer: get_top_sellers(buyer, peer_counts_by_seller[main_seller[buyer]])
        for buyer in sellers_by_buyer
    }

    holdout = (
        orders[orders.ordered_at >= CUTOFF]
        .groupby("buyer_id")
        .seller_id.agg(set)
        .to_dict()
    )
    returning_buyers = holdout.keys() & sellers_by_buyer.keys()
    hits = sum(
        not holdout[buyer].isdisjoint(recommendations[buyer])
        for buyer in returning_buyers
    )
    baseline_hits = sum(
        not holdout[buyer].isdisjoint(get_top_sellers(buyer, Counter()))
        for buyer in returning_buyers
    )
    assert hits >= 0.8 * baseline_hits


def test_forecast_error_is_within_tolerance_of_moving_average_baseline(
    spark, large_tables
):
    forecast = category_demand_forecast(spark, large_tables).toPandas()
    baseline = run_sql(
        f"""SELECT category, count(DISTINCT order_id) / 8 AS weekly
        FROM ({definition("booked_lines")}) JOIN listings USING (listing_id)
        WHERE local_at >= '2020-10-12' AND local_at < '2020-12-07' GROUP BY ALL""",
        large_tables,
    ).to_pandas()
    joined = forecast.merge(baseline, on="category")
    error = (joined.forecast_orders - joined.actual_orders).abs().sum()
    assert error <= 1.25 * (joined.weekly - joined.actual_orders).abs().sum()


def test_forecast_does_not_leak_future_data(spark, extract_of):
    forecast_start = at("2020-12-06 18:30")
    order_times = {
        f"{n} before": forecast_start - timedelta(weeks=n) for n in range(1, 11)
    }
    order_times |= {f"rush {n}": forecast_start for n in range(5)}
    source = extract_of(
        listings=[listing("rice", "Staples"), listing("new", "Only later")],
        seller_orders=[
            order(order_id, time=time) for order_id, time in order_times.items()
        ],
        order_lines=[
            line(order_id + suffix, order_id)
            for order_id in order_times
            for suffix in "ab"
        ]
        + [line("novelty", "rush 0", listing_id="new")],
    )
    forecast_df = category_demand_forecast(spark, source)
    assert collect_by_key(
        forecast_df, "week_start", "actual_orders", "forecast_orders"
    ) == {
        date(2020, 12, 7) + timedelta(weeks=n): (0 if n else 5, 1.0) for n in range(8)
    }


def test_injected_anomalies_rank_highest_with_expected_signals(spark, extract_of):
    orders, lines = [], []

    def add_order(order_id, day, units=10, price=1000, **fields):
        fields = {
            "buyer": f"b{day % 5}",
            "total_order_sp_paise": units * price,
        } | fields
        orders.append(
            order(order_id, time=DEFAULT_TIME + timedelta(days=day), **fields)
        )
        lines.append(line(order_id, order_id, units * price, per_unit_sp_paise=price))

    for day in range(100):
        add_order(f"usual {day}", day, units=5 + day % 11)
    add_order("huge", 200, units=100_000)
    add_order("overpriced", 201, units=1, price=10_000)
    add_order("padded", 202, total_order_sp_paise=500)
    add_order("own phone", 203, buyer="twin")
    add_order("excluded", 204, units=100_000, order_type="EXCHANGE")
    for index in range(4):
        add_order(f"burst {index}", 205)
    source = extract_of(
        seller_orders=orders,
        order_lines=lines,
        listings=[listing("rice", unit_price=10.0)],
        orgs=[org("twin", mobile_primary="1-2"), org("seller", mobile_primary="12")],
    )
    ranked = fake_order_anomalies(spark, source).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, len(orders)))
    top_signals = {row.order_id: row.main_signal for row in ranked[:8]}
    assert top_signals.pop("huge").startswith("large_for")
    assert top_signals == {
        "overpriced": "off_list_price",
        "padded": "header_mismatch",
        "own phone": "related_parties",
        **{f"burst {index}": "same_day_burst" for index in range(4)},
    }


@pytest.mark.parametrize(
    ("job", "column", "low", "high"),
    [
        (return_risk_model, "risk", 0, 1),
        (transit_time_model, "predicted_hours", 1e-12, 1e9),
        (buyer_segments, "segment", 0, 4),
        (seller_recommendations, "score", 0, 1),
        (fake_order_anomalies, "score", 0, 1e9),
    ],
)
def test_predictions_are_in_range_for_edge_case_rows(
    spark, awkward, job, column, low, high
):
    values = job(spark, awkward).toPandas()[column]
    assert len(values) > 0 and values.between(low, high).all()
