"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's distinct values in one buffer. This module first uses a
histogram to find the narrow bin that contains each quantile, then ranks only the values in those
bins, in parallel.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when, zeroifnull

from martwright.operators import Keys, as_key_list
from martwright.operators.joins import lookup
from martwright.operators.running import with_preceding_aggregates
from martwright.staging import materialize

# Predicate on (inclusive cumulative count, group size) that is true once the quantile is reached.
QuantilePosition = Callable[[Column, Column], Column]

# Each bin is about 1% wider than the previous one, so a few thousand cover the bigint range.
BIN_WIDTH = 0.01


def lower_quantile(percent: int) -> QuantilePosition:
    """Select the smallest value whose cumulative percentage is at least `percent`."""
    return lambda cum_count, size: (cum_count > 0) & (cum_count * 100 >= size * percent)


def upper_quantile(percent: int) -> QuantilePosition:
    """Select the smallest value whose cumulative percentage exceeds `percent`."""
    return lambda cum_count, size: cum_count * 100 > size * percent


def _find_quantile_bins(
    binned: DataFrame, keys: list[str], positions: Iterable[QuantilePosition]
) -> DataFrame:
    """Return the bins containing a quantile, with the group `size` and the count `below` each."""
    group_window = Window.partitionBy(*keys)
    cum_count = F.sum("count").over(group_window.orderBy("bin"))
    bins = binned.groupBy(*keys, "bin").count()
    bins = bins.withColumns(
        {"below": cum_count - col("count"), "size": F.sum("count").over(group_window)}
    )
    count_below, size = col("below"), col("size")
    conditions = (
        is_reached(count_below + col("count"), size) & ~is_reached(count_below, size)
        for is_reached in positions
    )
    return bins.filter(reduce(or_, conditions)).drop("count")


def exact_quantiles(
    df: DataFrame, keys: Keys, value_col: str, **positions: QuantilePosition
) -> DataFrame:
    """Compute quantiles of `value_col`, with one row per group and one column per position.

    Nulls are ignored, and groups with only nulls are omitted. Reads `df` twice.
    """
    keys, value = as_key_list(keys), col(value_col)
    binned = df.filter(value.isNotNull()).withColumn(
        "bin", floor(signum(value) * log1p(F.abs(value)) / BIN_WIDTH)
    )
    quantile_bins = materialize(_find_quantile_bins(binned, keys, positions.values()))
    candidates = lookup(
        binned, quantile_bins, [*keys, "bin"], "inner", match_nulls=True
    )
    ranked = with_preceding_aggregates(
        candidates.groupBy(*quantile_bins.columns, value_col).count(),
        [*keys, "bin"],
        [value_col],
        {"smaller": (F.sum, col("count"))},
    )
    cum_count = col("below") + zeroifnull("smaller") + col("count")
    quantiles = [
        F.min(when(is_reached(cum_count, col("size")), value)).alias(name)
        for name, is_reached in positions.items()
    ]
    return ranked.groupBy(*keys).agg(*quantiles)
