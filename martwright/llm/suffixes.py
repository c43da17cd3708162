"""Executor-side suffix selection and sorting for `suffix_dedup`.

A window is a substring of the minimum match length. Its anchor is the start of its minimizer, the
16-byte substring with the smallest hash. Equal windows therefore have anchors at the same offset,
and adjacent windows usually share one. Only suffixes that start at an anchor are sorted: about one
in 43 for 100-byte windows. Each suffix is truncated to the range its windows cover, and is stored
with the bytes they cover before the anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    mix64,
)

ANCHOR_BYTES = 16
WINDOWS_PER_BATCH = 1 << 16
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def record_dtype(length: int) -> np.dtype:
    """Return the dtype of a suffix record for windows of `length` bytes.

    A suffix's windows start between `nearest` and `farthest` bytes before it. Compared as bytes,
    records sort by suffix, then doc_id and position. `before` is stored in reverse order.
    """
    return np.dtype(
        [
            ("suffix", "u1", (-(-length // 8) * 8,)),
            ("doc_id", ">i8"),
            ("position", ">u4"),
            ("nearest", "u2"),
            ("farthest", "u2"),
            ("before", "u1", ((length - ANCHOR_BYTES) // 8 * 8 + 8,)),
        ]
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Anchors(NamedTuple):
    """Anchors at the byte offsets `places` in `data`, with the fields of their suffix records."""

    data: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def records(self, length: int, is_selected: np.ndarray) -> np.ndarray:
        records = np.empty(np.count_nonzero(is_selected), record_dtype(length))
        for name in ("doc_id", "position", "nearest", "farthest"):
            records[name] = getattr(self, name)[is_selected]
        anchor_offsets = self.places[is_selected]
        for name, data, starts, sizes in (
            ("suffix", self.data, anchor_offsets, length - self.nearest[is_selected]),
            (
                "before",
                self.data[::-1],
                len(self.data) - anchor_offsets,
                self.farthest[is_selected],
            ),
        ):
            width = records[name].shape[1]
            masks = np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)
            strings = sliding_window_view(np.pad(data, (0, width)), width)
            records[name] = strings[starts] & masks[sizes]
        return records


def find_anchors(chunk: pa.RecordBatch, length: int) -> Iterator[Anchors]:
    """Yield the anchors of all `length`-byte windows that lie within a single text of the chunk."""
    texts = chunk["text"].cast(pa.large_binary())
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    first_factor, second_factor = mix64(np.arange(1, 3)) | np.uint64(1)
    for batch_start in range(
        text_offsets[0], text_offsets[-1] - length + 1, WINDOWS_PER_BATCH
    ):
        size = min(WINDOWS_PER_BATCH + length - 1, text_offsets[-1] - batch_start)
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, batch_start)
        words = np.ndarray(size - 7, "<u8", data, strides=(1,)).copy()
        hashes = (words[:-8] * first_factor ^ words[8:]) * second_factor
        indexed_hashes = hashes & ~LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minima(indexed_hashes, length - ANCHOR_BYTES + 1)

        run_starts = np.flatnonzero(mark_run_starts(minimizers))
        anchor_offsets = (minimizers[run_starts] & LOW_32_MASK).astype(np.int64)
        rows = np.searchsorted(text_offsets, batch_start + anchor_offsets, "right") - 1
        first = np.maximum(run_starts, text_offsets[rows] - batch_start)
        last = np.minimum(
            np.append(run_starts[1:], len(minimizers)) - 1,
            text_offsets[rows + 1] - batch_start - length,
        )
        fields = (
            anchor_offsets,
            minimizers[run_starts] >> np.uint64(32),
            chunk["doc_id"].to_numpy()[rows],
            batch_start + anchor_offsets - text_offsets[rows],
            anchor_offsets - last,
            anchor_offsets - first,
        )
        yield Anchors(data, *(field[first <= last] for field in fields))


def multikey_argsort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix whose width is a multiple of eight.

    Uses multikey quicksort (Bentley and Sedgewick, 1997) on eight-byte keys: each partition is
    split three ways around a pivot, and the rows equal to it advance to the next key. All unsorted
    partitions are split together in each iteration.
    """
    keys = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    num_rows, width = keys.shape
    order = np.arange(num_rows)
    rows = np.arange(num_rows)
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [num_rows], [0]])
    while len(rows) > 1:
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys.ravel()[rows * width + depths[partition_ids]]
        samples = values[
            lengths_to_offsets(sizes)[:-1] + rng.integers(sizes, size=(3, len(sizes)))
        ]
        pivots = np.clip(samples[0], samples[1:].min(axis=0), samples[1:].max(axis=0))[
            partition_ids
        ]
        sides = (values >= pivots).view(np.uint8) + (values > pivots)
        rows = rows[np.argsort(sides, kind="stable")]
        split_sizes = (
            np.bincount(3 * partition_ids + sides, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        starts = (starts + np.cumsum(split_sizes, axis=0) - split_sizes).ravel()
        sizes = split_sizes.ravel()
        depths = np.concatenate([depths, depths + 1, depths])
        is_unsorted = (sizes > 1) & (depths < width)
        is_pending_row = np.repeat(is_unsorted, sizes)
        order[concat_ranges(starts[~is_unsorted], sizes[~is_unsorted])] = rows[
            ~is_pending_row
        ]
        rows = rows[is_pending_row]
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length for each pair of rows in two byte matrices."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


class SortedStrings(NamedTuple):
    """The sort rank of each string and the longest common prefix (LCP) array.

    `shared[rank]` is the length of the prefix shared with the previous string in sort order.
    """

    ranks: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> "SortedStrings":
        order = multikey_argsort(strings)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        strings = strings[order]
        return cls(
            ranks, np.append(0, common_prefix_lengths(strings[1:], strings[:-1]))
        )

    def longest_match(self) -> np.ndarray:
        return np.maximum(self.shared, np.append(self.shared[1:], 0))[self.ranks]

    def among(self, indices: np.ndarray) -> "SortedStrings":
        """Return the ranks and LCP array for the strings at `indices`, which must be non-empty."""
        selected_ranks, ranks = np.unique(self.ranks[indices], return_inverse=True)
        lcp = np.minimum.reduceat(
            self.shared[: selected_ranks[-1] + 1], np.append(0, selected_ranks[:-1] + 1)
        )
        return SortedStrings(ranks, lcp)

    def classes(self, depth: int) -> np.ndarray:
        """Return equivalence class ids that group strings by their first `depth` bytes."""
        return np.cumsum(self.shared < depth)[self.ranks]
