"""Bin-pack documents into training sequences without splitting those that fit in one sequence.

A sequence holds at most two pieces longer than a third of its capacity, so packing those large
pieces is a matching problem, solved in a greedy pass. The small pieces then fill the remaining
space using best-fit decreasing.

Pieces are hash-partitioned into groups of bounded size, each packed by one task. Every group thus
follows the corpus's length distribution, and partitioning adds few extra sequences per group.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_chunks
from martwright.llm.corpus import read_table, get_texts_by_id
from martwright.llm.tokenizing import BroadcastTokenizer, load_word_bpe
from martwright.staging import materialize_with_metric

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 50_000
PIECE_KEY = ["doc_id", "piece"]


class _SizeIndex:
    """Items indexed for removal by size. Items of equal size are removed in LIFO order."""

    def __init__(self):
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(item)

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._things[self._sizes[index]]
        if len(items) == 1:
            del self._sizes[index]
        return items.pop()

    def take_largest_within(self, max_size: int) -> int | None:
        return self._take(bisect_right(self._sizes, max_size) - 1)

    def take_smallest_from(self, min_size: int) -> int | None:
        return self._take(bisect_left(self._sizes, min_size))


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack `lengths` and return each item's zero-based bin id and offset within that bin."""
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    large_items = _SizeIndex()
    small_items = []
    bins_by_free_space = _SizeIndex()
    for item, length in enumerate(lengths):
        if length > capacity:
            raise ValueError(f"a piece of {length} tokens doesn't fit into {capacity}")
        if 3 * length > capacity:
            large_items.add(length, item)
        else:
            small_items.append(item)

    while (item := large_items.take_largest_within(capacity)) is not None:
        bin_id = assign_to_bin(item, None)
        if (
            second_item := large_items.take_largest_within(capacity - bin_loads[bin_id])
        ) is not None:
            assign_to_bin(second_item, bin_id)
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)

    for item in sorted(small_items, key=lengths.__getitem__, reverse=True):
        bin_id = assign_to_bin(
            item, bins_by_free_space.take_smallest_from(lengths[item])
        )
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    return bin_ids, offsets


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result every `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `ids` is binary, encoded as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`. Null
    and duplicate document ids are handled as in `deduplicate_by_id`, and other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            token_ids, doc_lengths = tokenizer.encode(chunk["text"], end_id)
            piece_counts = -(-doc_lengths // capacity)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - piece_indices * capacity,
                capacity,
            )
            pieces = np.split(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)[1:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return get_texts_by_id(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a sequence_id and an offset, leaving no gaps.

    Only keys and lengths are sent to the packing tasks. Ties in length are broken by key, so the
    result doesn't depend on partitioning. Empty input returns no rows.
    """
    pieces, num_pieces = materialize_with_metric(
        pieces.drop("sequence_id", "offset"), count("*")
    )
    num_groups = max(1, -(-num_pieces // group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in PIECE_KEY])
        bin_ids, offsets = pack_lengths(group["length"].to_pylist(), capacity)
        sequence_ids = (
            np.array(bin_ids, np.int64) * num_groups + group["group"][0].as_py()
        )
        columns = [
            *group.select(PIECE_KEY).columns,
            sequence_ids,
            np.array(offsets, np.int64),
        ]
        return pa.table(columns, [*PIECE_KEY, "sequence_id", "offset"])

    assignments = (
        pieces.select(
            *PIECE_KEY, "length", pmod(xxhash64(*PIECE_KEY), num_groups).alias("group")
        )
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(
            pack_group, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return pieces.join(assignments, PIECE_KEY)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated `ids`, doc_ids and piece lengths of each `pack_pieces` sequence."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packing_plan(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign the corpus's pieces to 2,048-token sequences, with a checksum of each piece's ids."""
    docs = read_table(spark, corpus_dir, "documents")
    pieces = split_into_pieces(docs, load_word_bpe(spark, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
