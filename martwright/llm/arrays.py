"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Target amount of text a task processes at a time. Larger documents are not split.
CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer `values` within each consecutive segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    if len(keys):
        sort_indices = np.argsort(
            keys.astype(np.min_scalar_type(keys.max())), kind="stable"
        )
        run_starts = np.flatnonzero(mark_run_starts(keys[sort_indices]))
        yield from zip(
            keys[sort_indices[run_starts]].tolist(),
            np.split(sort_indices, run_starts[1:]),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def compress(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def decompress(payload: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(payload), np.uint8)


def pack(columns: Iterable[np.ndarray]) -> bytes:
    """Serialize equal-length integer columns to a payload several times smaller than shuffled rows.

    Bytes are grouped by significance, so unused high-order bytes compress to almost nothing.
    """
    table = np.array(list(columns), "<i8")
    byte_planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return compress(np.ascontiguousarray(byte_planes))


def unpack(payload: bytes, columns: int) -> np.ndarray:
    byte_planes = decompress(payload)
    byte_planes = byte_planes.reshape(columns, 8, len(byte_planes) // (8 * columns))
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def unpack_batched(
    payloads: Iterable[bytes], columns: int, enough: int
) -> Iterator[np.ndarray]:
    """Unpack `payloads` into batches of at least `enough` entries. The last may be smaller."""
    buffer, size = [], 0
    for payload in payloads:
        buffer.append(unpack(payload, columns))
        size += buffer[-1].shape[1]
        if size >= enough:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because they may hold large payloads."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def chunk_bounds(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, row_bytes: int = 64
) -> list[slice]:
    """Return slices covering about `max_bytes` of `texts` each, adding `row_bytes` per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks based on the size of their `text` column."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], max_bytes):
            yield batch[bounds]


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index into `distinct`; `counts` holds words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize `texts` on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    counts = sum_segments(is_non_empty, token_lists.value_lengths().to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in a large `vocabulary`, or -1. `words` must be distinct."""
    word_indices = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    matched = np.flatnonzero(word_indices >= 0)
    vocab_indices = np.full(len(words), -1)
    vocab_indices[word_indices[matched]] = matched
    return vocab_indices
