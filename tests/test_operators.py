"""Compare the operators with brute-force results and check their physical plans."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, zeroifnull

from martwright.operators.baskets import frequent_pairs
from martwright.operators.dedupe import get_current_rows
from martwright.operators.joins import lookup, with_membership_flag
from martwright.operators.nested import explode_fields
from martwright.operators.periods import fill_gaps
from martwright.operators.quantiles import (
    lower_quantile,
    exact_quantiles,
    upper_quantile,
)
from martwright.operators.running import with_row_number, with_preceding_aggregates
from tests.builders import collect_by_key, collect_sorted

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_get_current_rows_returns_latest_active_version(spark, capsys):
    versions_df = spark.createDataFrame(
        [
            ("stale", 1, 1, "kept"),
            ("stale", 2, 0, "inactive"),
            ("twice", 1, 1, "older"),
            ("twice", 2, 1, "kept"),
            ("twice", 2, 1, "kept"),
            ("deleted", 1, 0, "inactive"),
        ],
        "id string, updated_at int, current_active int, value string",
    )
    current_df = get_current_rows(versions_df, "id")
    assert collect_sorted(current_df) == [("stale", "kept"), ("twice", "kept")]
    assert "1, Partial" in final_plan(current_df, capsys)


def test_null_join_keys_match_only_when_enabled(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, key string")
    lookup_df = spark.createDataFrame(
        [("a", "A"), (None, "none")], "key string, value string"
    )
    assert collect_by_key(lookup(df, lookup_df, "key"), "id", "value") == {
        1: "A",
        2: None,
        3: None,
    }
    null_safe_df = lookup(df, lookup_df, "key", match_nulls=True)
    assert collect_by_key(null_safe_df, "id", "value") == {1: "A", 2: "none", 3: None}
    flagged_df = with_membership_flag(df, lookup_df.union(lookup_df), "key", "listed")
    assert collect_by_key(flagged_df, "id", "listed") == {1: True, 2: False, 3: False}


def test_lookup_splits_skewed_partition_unlike_plain_join(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in final_plan(
        skewed_df.join(counts_df, "key", "left"), capsys
    )
    assert "skew=true" in final_plan(lookup(skewed_df, counts_df, "key"), capsys)


@pytest.mark.parametrize("join", [lookup])
def test_null_join_keys_are_distributed_across_partitions_without_aqe(
    spark, settings, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(4000).selectExpr(
        "string(id)", "if(id < 40, string(id), NULL) AS key"
    )
    lookup_df = spark.range(80).selectExpr("string(id) AS key", "id AS value")
    joined_df = join(df, lookup_df, "key", spread_nulls_by="id")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1000
    assert collect_by_key(joined_df, "id", "value") == {
        str(n): n if n < 40 else None for n in range(4000)
    }


def test_explode_fields_keeps_null_elements_and_prunes_unused_fields(
    spark, tmp_path, capsys
):
    spark.createDataFrame(
        [(1, [(1, 2, 3), None]), (2, []), (3, None)],
        "id int, items array<struct<a int, b int, unused int>>",
    ).write.parquet(str(tmp_path / "lists"))
    exploded_df = explode_fields(
        spark.read.parquet(str(tmp_path / "lists")), "items", ["a", "b"], ["id"]
    )
    assert collect_sorted(exploded_df) == [(1, None, None), (1, 1, 2)]
    assert "unused" not in final_plan(exploded_df, capsys)


@pytest.mark.parametrize("split", [True, False])
def test_running_aggregates_accumulate_across_range_partitions(spark, settings, split):
    settings(NO_COALESCE_SETTINGS)
    rng = random.Random(3)
    group_sizes = {None: 150, "": 1, "a": 3, "hot": 600, "y": 90, "z": 2}
    values = {
        key: [rng.choice([None, -5, 1, 7]) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    df = spark.createDataFrame(
        [
            (key, step, value)
            for key in values
            for step, value in enumerate(values[key])
        ],
        "key string, step int, value int",
    )
    measures = {"sum": (F.sum, zeroifnull("value")), "last": (F.max, col("step"))}
    result_df = with_preceding_aggregates(df, "key", ["step"], measures, split).drop(
        "value"
    )
    expected = [
        (key, step, prefix_sum if step else None, step - 1 if step else None)
        for key in values
        for step, prefix_sum in enumerate(
            accumulate((v or 0 for v in values[key][:-1]), initial=0)
        )
    ]
    assert collect_sorted(result_df) == expected


def test_row_number_is_global_without_partition_keys(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    ranked_df = with_row_number(spark.range(500), [], [desc("id")])
    assert collect_by_key(ranked_df, "id", "place") == {
        row_id: 500 - row_id for row_id in range(500)
    }
    assert with_row_number(spark.range(0), [], ["id"]).count() == 0


def test_exact_quantiles_match_sorted_reference(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    rng = random.Random(4)
    group_sizes = {None: 10, "one": 1, "two": 2, "hot": 700}
    population = [*range(-150, 150), *range(10**6, 10**6 + 200)]
    groups = {
        key: sorted(rng.choices(population, k=n)) for key, n in group_sizes.items()
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in [*groups[key], None]]
        + [("nulls", None)],
        "key string, value int",
    )
    result_df = exact_quantiles(
        df,
        "key",
        "value",
        a=lower_quantile(50),
        b=upper_quantile(50),
        c=lower_quantile(90),
    )
    assert collect_by_key(result_df, "key", "a", "b", "c") == {
        key: (v[(len(v) - 1) // 2], v[len(v) // 2], v[(9 * len(v) - 1) // 10])
        for key, v in groups.items()
    }


def test_missing_periods_are_filled_with_zeros(spark):
    rows = [(date(2020, 1, 1), 4), (date(2020, 3, 1), 5)]
    totals_df = spark.createDataFrame(rows, "day date, n int")
    assert [n for _, n in collect_sorted(fill_gaps(totals_df, "day", "month"))] == [
        4,
        0,
        5,
    ]
    assert [
        n
        for _, n in collect_sorted(fill_gaps(totals_df, "day", "day", date(2020, 1, 3)))
    ] == [4, 0, 0]


@pytest.mark.parametrize(
    ("min_together", "tile_items"), [(3, 500), (3, 4), (2, 1), (1, 4)]
)
def test_frequent_pairs_match_brute_force_with_oversized_baskets(
    spark, min_together, tile_items
):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in [40, 35, 20, 9, 9, *[3] * 25, 1]
    ]
    basket_items_df = spark.createDataFrame(
        [(basket, item) for basket, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert collect_sorted(
        frequent_pairs(basket_items_df, min_together, tile_items)
    ) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_together
    )
