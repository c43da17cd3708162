"""Co-partitioned joins that assemble wide rows in the task that writes them.

Chained joins shuffle ever wider rows once per join key, and writing by month adds another shuffle.
Here the order lines are partitioned once into slices, each within one month, and every other table
is co-partitioned by copying only matching rows to each slice. The joins and the write then need no
further shuffle.

Shuffle data takes several times the space of stored data, so a large table can be written in a few
batches of slices. Only one batch's shuffle files are then on disk at a time.
"""

from copy import copy
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from martwright.functions.dates import format_month
from martwright.operators import Keys, as_key_list
from martwright.operators.skew import crowded_keys, fan_out
from martwright.staging import Workspace

SLICE_COLUMN = "_slice"
# Each task holds one slice and its lookup data in memory, and writes one file.
SLICE_ROWS = 100_000
# Inputs up to this row count are too small to justify a second batch.
BATCH_ROWS = 400_000
# Each batch may scan all inputs, so the batch count must not grow with the table. A quarter of
# the shuffle data takes about as much disk space as the stored table.
MAX_BATCHES = 4


def _assign_slices(
    lines: DataFrame, group: Column, hash_column: str, over: int, first: int
) -> tuple[Column, int, int]:
    """Hash-partition each `group` with more than `over` lines into slices numbered from `first`.

    Returns the slice ID expression (null for other groups), the next unused slice ID and the
    number of lines assigned.
    """
    group_counts = (
        lines.groupBy(group.alias("group")).count().filter(col("count") > over)
    )
    map_entries, assigned_count = [], 0
    for group_id, row_count in sorted(group_counts.collect()):
        num_slices = ceil(row_count / SLICE_ROWS)
        map_entries.append(f"{group_id}, array({first}, {num_slices})")
        first += num_slices
        assigned_count += row_count
    id_range = try_element_at(
        expr(f"map({', '.join(map_entries)})").cast("map<int, array<int>>"), group
    )
    return (
        (id_range[0] + pmod(xxhash64(hash_column), id_range[1])).cast("int"),
        first,
        assigned_count,
    )


def _key(on: Keys, match_nulls: bool) -> Column:
    """Combine the join keys into one expression. Struct fields are compared null-safely."""
    keys = as_key_list(on)
    if match_nulls:
        return struct(*keys)
    if len(keys) == 1:
        return col(keys[0])
    return when(least(*map(isnotnull, keys)), struct(*keys))


def rebalance_by_month(df: DataFrame, time: str) -> DataFrame:
    """Shuffle full rows so that a small month has one partition and a large month has several."""
    return (
        df.withColumn("_month", format_month(time))
        .hint("rebalance", "_month")
        .drop("_month")
    )


class Slices:
    """A partitioning of materialized `lines`, which need order_id, order_line_id and all join keys.

    If `time` is given, each slice lies within one month of that column. An order's lines share a
    slice unless it is oversized, so neither a huge order nor a hot join key overloads a task.
    """

    def __init__(self, lines: DataFrame, time: str | None = None):
        month = zeroifnull(year(time) * 12 + F.month(time)) if time else lit(0)
        order_slice, num_slices, self._size = _assign_slices(
            lines, month, "order_id", over=0, first=0
        )
        line_slice, num_slices, _ = _assign_slices(
            lines, order_slice, "order_line_id", SLICE_ROWS * 3 // 2, num_slices
        )
        self.intact = True
        self._lines = lines
        self._number = coalesce(line_slice, order_slice, lit(0))
        # Spark doesn't treat two single-partition join inputs as co-partitioned.
        self._count = max(num_slices, 2)
        self._batches: list[Column] = []
        self._work: Workspace | None = None

    def in_batches(
        self,
        workspace: Workspace,
        max_batches: int = MAX_BATCHES,
        month: str | None = None,
    ) -> "Slices":
        """Return a copy with the slices grouped into several `batches` if the input is large.

        Parquet scans can't skip files on a timestamp without time zone. If the lines also have a
        string `month` column, each batch reads only the files for its own months.
        """
        batched = copy(self)
        num_batches = min(max_batches, ceil(self._size / BATCH_ROWS))
        if num_batches > 1:
            batched._work, batched._batches = workspace, self._ranges(
                num_batches, month
            )
        return batched

    def _ranges(self, num_batches: int, month: str | None) -> list[Column]:
        """Build filters for up to `num_batches` contiguous slice ranges with similar row counts."""
        label = col(month) if month else lit("")
        slice_counts = self._lines.groupBy(
            self._number.alias(SLICE_COLUMN), label.alias("label")
        ).count()
        cumulative_fraction = (
            F.sum("count").over(Window.orderBy(SLICE_COLUMN)) / self._size
        )
        ranges = (
            slice_counts.withColumn("batch", F.ceil(cumulative_fraction * num_batches))
            .groupBy("batch")
            .agg(
                F.min(SLICE_COLUMN), F.max(SLICE_COLUMN), F.min("label"), F.max("label")
            )
        )
        return [
            col(SLICE_COLUMN).between(first, last)
            & (label.between(start, end) | label.isNull())
            for _, first, last, start, end in sorted(ranges.collect())
        ]

    def shared(self, df: DataFrame) -> DataFrame:
        """Return `df`, materialized if each batch would otherwise recompute it."""
        return self._work.store(df) if self._batches else df

    def release(self, *fetched_tables: DataFrame) -> None:
        """Delete the staged `fetched_tables` if the batches read materialized copies instead."""
        if self._batches:
            self._work.release(*fetched_tables)

    def batches(self, df: DataFrame) -> list[DataFrame]:
        """Split slice-partitioned `df` into batches of whole slices, to be written sequentially.

        Spark pushes each batch's filter below the shuffles, on both sides of the slice joins.
        """
        return [
            df.filter(predicate).drop(SLICE_COLUMN) for predicate in self._batches
        ] or [df.drop(SLICE_COLUMN)]

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by its existing slice ID column."""
        return df.repartitionById(self._count, col(SLICE_COLUMN))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs and partition by them. Accepts any subset of lines and extra columns."""
        return self.send(df.withColumn(SLICE_COLUMN, self._number))

    def fetch(
        self, lookup_df: DataFrame, on: Keys, match_nulls: bool = False
    ) -> DataFrame:
        """Replicate each row of `lookup_df` once to every slice that contains its join key."""
        join_key = _key(on, match_nulls)
        slices_by_key = (
            self._lines.filter(join_key.isNotNull())
            .select(join_key.alias("_wanted"), self._number.alias(SLICE_COLUMN))
            .groupBy("_wanted")
            .agg(collect_set(SLICE_COLUMN).alias("_slices"))
        )
        replicated = lookup_df.join(slices_by_key, join_key == col("_wanted")).select(
            *lookup_df.columns, explode("_slices").alias(SLICE_COLUMN)
        )
        return self.send(self.shared(replicated))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Keys,
        how: str = "left",
        match_nulls: bool = False,
        many: bool = False,
    ) -> DataFrame:
        """Join two co-partitioned DataFrames within each slice.

        Uses an in-memory hash join, or a sort-merge join if `lookup_df` may have `many` rows per key.
        """
        right_df = lookup_df.withColumn("_key", _key(on, match_nulls)).drop(
            *as_key_list(on)
        )
        right_df = right_df.withColumnRenamed(SLICE_COLUMN, "_sent_to").hint(
            "merge" if many else "shuffle_hash"
        )
        condition = (col(SLICE_COLUMN) == col("_sent_to")) & (
            _key(on, match_nulls) == col("_key")
        )
        return df.join(right_df, condition, how).drop("_sent_to", "_key")

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Keys,
        how: str = "left",
        match_nulls: bool = False,
        many: bool = False,
    ) -> DataFrame:
        """Join like `joins.lookup`, without reshuffling the slice-partitioned `df`.

        `lookup_df` is co-partitioned with `fetch` unless it is already partitioned by slice.
        """
        if SLICE_COLUMN not in lookup_df.columns:
            lookup_df = self.fetch(lookup_df, on, match_nulls)
        return self.join(df, lookup_df, on, how, match_nulls, many)

    def fan_out(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "left",
        null_salt_column: str | None = None,
    ) -> DataFrame:
        """Run a one-to-many join like `skew.fan_out` on the slice-partitioned `df`.

        A hot key could grow its slice without bound. In that case, fall back to the skew join,
        which redistributes rows across all tasks, and set `intact` to False.
        """
        if self.intact and not crowded_keys(lookup_df, key).count():
            return self.lookup(df, lookup_df, key, how, many=True)
        self.intact = False
        return fan_out(df, lookup_df, key, how, null_salt_column)
