"""Utilities for routing packed rows to numbered shards and processing each shard in a task."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from martwright.llm.arrays import group_indices, pack, iter_rows, unpack_batched

PARTS_SCHEMA = "shard long, packed binary"
# Maximum parts per table of about a million entries, so parts stay large enough to be worth packing.
FAN_OUT = 4096
RELAY_BATCH_SIZE = 1 << 20

ShardFunction = Callable[[int, Iterator[dict]], Iterator[pa.RecordBatch]]


def map_shards(
    df: DataFrame,
    count: int,
    func: ShardFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each shard's rows through `func`, sorted by the `order` columns.

    The `shard` column holds ids from 0 to `count` - 1. Each shard gets its own partition, because
    hash partitioning would assign several shards to some tasks and none to others.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in groupby(iter_rows(batches), itemgetter("shard")):
            yield from func(shard_id, rows)

    partitioned_df = df.repartitionById(count, col("shard").cast("int"))
    return partitioned_df.sortWithinPartitions("shard", *order).mapInArrow(
        process_partition, schema
    )


class ShardRouter:
    """Routes the entries (columns) of integer tables with `height` rows to shards as packed parts.

    Partitioning a table directly into millions of shards would produce single-entry parts. When
    `num_shards` exceeds `FAN_OUT`, entries are first routed to a shard range, where parts from many
    tasks are merged and repartitioned. Each relay stage costs a shuffle, and one stage supports up
    to `FAN_OUT` squared shards.
    """

    def __init__(self, num_shards: int, height: int):
        self._shards, self._height = num_shards, height
        num_stages = 1
        while FAN_OUT**num_stages < num_shards:
            num_stages += 1
        fan_out = min(ceil(num_shards ** (1 / num_stages)), FAN_OUT)
        self._range_widths = [fan_out**stage for stage in reversed(range(num_stages))]

    def send(self, targets: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        """Pack the columns of `table` into `PARTS_SCHEMA` rows for the first stage. Runs in a task."""
        return self._parts(targets, table, self._range_widths[0])

    def deliver(self, parts_df: DataFrame) -> DataFrame:
        """Route the output of `send` until each `PARTS_SCHEMA` row holds only its `shard`'s entries."""
        for width, next_width in pairwise(self._range_widths):
            # A retried task may split its parts differently, but its partition id selects the same relay.
            relay_id = col("shard") * width + spark_partition_id() % width
            num_relays = ceil(self._shards / width) * width
            relay_func = partial(self._relay, next_width)
            parts_df = map_shards(
                parts_df.withColumn("shard", relay_id),
                num_relays,
                relay_func,
                PARTS_SCHEMA,
            )
        return parts_df

    def _relay(
        self, width: int, _: int, rows: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        packed = map(itemgetter("packed"), rows)
        for table in unpack_batched(packed, self._height + 1, RELAY_BATCH_SIZE):
            yield self._parts(table[-1], table[:-1], width)

    @staticmethod
    def _parts(targets: np.ndarray, table: np.ndarray, width: int) -> pa.RecordBatch:
        """Pack one part per range of `width` shards, including target ids in all but the last stage."""
        if width > 1:
            table, targets = (
                np.vstack([table, targets.astype(np.int64)]),
                targets // width,
            )
        return pa.RecordBatch.from_pylist(
            [
                {"shard": shard, "packed": pack(table.take(indices, axis=1))}
                for shard, indices in group_indices(targets)
            ]
        )
