"""Tests comparing per-slice joins with full shuffle joins."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from martwright.operators.joins import lookup
from martwright.operators.slices import SLICE_COLUMN, Slices
from tests.builders import collect_sorted


@pytest.fixture
def lines(spark, monkeypatch):
    """Set the slice size to 50 rows and return two months of skewed lines, half in one order."""
    monkeypatch.setattr("martwright.operators.slices.SLICE_ROWS", 50)
    return spark.range(600).selectExpr(
        "string(id) AS order_line_id",
        "if(id < 300, 'huge', string(id DIV 3)) AS order_id",
        "if(id < 450, DATE '2020-01-31', DATE '2020-02-01') AS day",
        "nullif(id % 5, 0) AS kind",
        "id % 2 AS side",
    )


def test_partitions_have_bounded_size_and_single_month_despite_skew(lines):
    by_partition = (
        Slices(lines, "day").arrange(lines).groupBy(spark_partition_id().alias("task"))
    )
    _, row_counts, month_counts = zip(
        *collect_sorted(by_partition.agg(count("*"), count_distinct("day")))
    )
    assert sum(row_counts) == 600 and max(row_counts) <= 75 and set(month_counts) == {1}


@pytest.mark.parametrize("how, match_nulls", [("left", False), ("inner", True)])
def test_sliced_lookup_matches_unsliced_lookup(spark, lines, how, match_nulls):
    lookup_rows = [
        (1, 0, "a"),
        (1, 0, "again"),
        (None, 1, "null"),
        (2, 1, "b"),
        (9, 0, "unused"),
    ]
    lookup_df = spark.createDataFrame(
        lookup_rows, "kind bigint, side bigint, label string"
    )
    slices = Slices(lines, "day")
    join_keys = ["kind", "side"]
    joined_df = slices.lookup(
        slices.arrange(lines), lookup_df, join_keys, how, match_nulls
    )
    assert collect_sorted(joined_df.drop(SLICE_COLUMN)) == collect_sorted(
        lookup(lines, lookup_df, join_keys, how, match_nulls)
    )
