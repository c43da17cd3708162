"""Running aggregates over groups that may be too large for one task.

A window sends all rows of a key to one task. This module range-partitions the rows evenly instead.
Only a partition's last key can continue into the next one, so a single carry row per partition is
all that has to cross the boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    spark_partition_id,
    zeroifnull,
)

from martwright.functions import ColumnOrName
from martwright.operators import Keys, as_key_list
from martwright.operators.dedupe import top_row
from martwright.staging import materialize_with_metric

# An aggregate that can merge its own partial results (F.sum, F.min, F.max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def deduplicate_for_window(df: DataFrame, keys: Keys, split: bool) -> DataFrame:
    """Deduplicate `df` for `with_preceding_aggregates`, sharing its shuffle unless `split`."""
    return (df if split else df.repartition(*as_key_list(keys))).distinct()


def _with_window_aggregates(
    df: DataFrame, measures: Mapping[str, RunningAggregate], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in measures.items()}
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Keys,
    order: Sequence[ColumnOrName],
    measures: Mapping[str, RunningAggregate],
    split: bool = True,
) -> DataFrame:
    """Add each measure aggregated over the key's preceding rows; it is null on the first row.

    `order` must be unique within a key, so aggregate ties first. With no keys, all rows form one
    group. Pass `split=False` to use a plain window when `skew.has_hot_key` finds no hot key.
    """
    keys = as_key_list(keys)
    df = df.withColumns({name: value for name, (_, value) in measures.items()})
    if not split:
        return _with_window_aggregates(
            df, measures, _preceding_rows_window(keys, order)
        )

    # Range boundaries are nondeterministic, so materialize the partitions before relying on them.
    partitioned, max_partition_id = materialize_with_metric(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id()),
        F.max("_range"),
    )
    partial_aggs = partitioned.groupBy("_range", *keys).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items())
    )
    boundary_aggs = (
        top_row(partial_aggs, "_range", *map(desc, keys)) if keys else partial_aggs
    )
    carry_rows = _with_window_aggregates(
        boundary_aggs, measures, Window.partitionBy(*keys).orderBy("_range")
    ).withColumns({"_range": col("_range") + 1, "_carry": lit(True)})
    with_carry = partitioned.unionByName(carry_rows, allowMissingColumns=True)
    window = _preceding_rows_window(
        ["_range", *keys], [asc_nulls_last("_carry"), *order]
    )
    return (
        _with_window_aggregates(
            with_carry.repartitionById(max_partition_id + 1, "_range"), measures, window
        )
        .filter(col("_carry").isNull())
        .drop("_range", "_carry")
    )


def with_row_number(
    df: DataFrame, keys: Keys, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number per key as `place`, for groups of any size."""
    ranked = with_preceding_aggregates(df, keys, order, {"place": (F.sum, lit(1))})
    return ranked.withColumn("place", zeroifnull("place") + 1)
