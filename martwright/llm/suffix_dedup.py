"""Exact substring deduplication with a distributed suffix array, keeping first occurrences.

1. Splitters are selected from a sample of the anchored suffixes (see `suffixes`) to range-partition
   them into equal-sized buckets by their leading bytes. Ties are broken by document and position,
   so even a very common passage cannot skew a bucket.
2. Each bucket is sorted with multikey quicksort. Equal windows are identified from the longest
   common prefixes (LCP) of adjacent entries, both forwards and backwards from the anchors.
3. A window's first occurrence in a bucket may have an earlier duplicate in another bucket if its
   suffix shares a prefix with a splitter. Such windows are compared across buckets.

All comparisons use the actual bytes; hashes only select anchors and can't cause false positives.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from martwright.llm.arrays import (
    compress,
    group_indices,
    decompress,
    mark_run_starts,
    mix64,
    iter_text_chunks,
)
from martwright.llm.corpus import read_table, get_texts_by_id
from martwright.llm.shards import map_shards
from martwright.llm.suffixes import (
    ANCHOR_BYTES,
    SortedStrings,
    find_anchors,
    common_prefix_lengths,
    record_dtype,
)
from martwright.operators.joins import lookup
from martwright.operators.running import with_row_number
from martwright.staging import Workspace, materialize

MIN_LENGTH = 100
BUCKET_SUFFIXES = 160_000
SAMPLES_PER_BUCKET = 64
# Limits the size of the splitter broadcast. More buckets take multiple passes, split by anchor hash.
BUCKETS_PER_PASS = 1 << 18
SUFFIXES_PER_BATCH = 100_000
MATCH_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int64", "end": "int64", "window": "binary"}
)


def _as_strings(records: np.ndarray) -> np.ndarray:
    return records.view(f"S{records.itemsize}")


def _sample_suffixes(
    texts_df: DataFrame, length: int, sample_interval: int
) -> DataFrame:
    """Return (hash, record) for about one in every `sample_interval` anchored suffixes."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, records = [], []
            for anchors in find_anchors(chunk, length):
                sample_keys = mix64(
                    mix64(anchors.doc_id) + anchors.position.astype(np.uint64)
                )
                is_sampled = sample_keys % np.uint64(sample_interval) == 0
                hashes += anchors.hashes[is_sampled].tolist()
                records += [
                    record.tobytes() for record in anchors.records(length, is_sampled)
                ]
            if records:
                yield pa.record_batch({"hash": hashes, "record": records})

    return texts_df.mapInArrow(sample_partition, "hash long, record binary")


def _select_splitters(sample_df: DataFrame, length: int, step: int) -> np.ndarray:
    splitters_df = with_row_number(sample_df.select("record"), [], ["record"]).filter(
        col("place") % step == 0
    )
    records = sorted(splitters_df.toArrow()["record"].to_pylist())
    return np.frombuffer(b"".join(records), record_dtype(length))


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans per document, returning doc ids, starts and ends."""
    order = np.lexsort([starts, doc_ids])
    doc_ids = doc_ids[order]
    doc_offsets = np.cumsum(mark_run_starts(doc_ids)) << 32
    starts = starts[order] + doc_offsets
    max_ends = np.maximum.accumulate(ends[order] + doc_offsets)
    first_indices = np.flatnonzero(np.append(True, starts[1:] > max_ends[:-1]))
    last_indices = np.append(first_indices[1:], len(order)) - 1
    return [
        doc_ids[first_indices],
        (starts - doc_offsets)[first_indices],
        (max_ends - doc_offsets)[last_indices],
    ]


def _extract_windows(records: np.ndarray, offset: int, length: int) -> pa.RecordBatch:
    """Return the span and bytes of the window starting `offset` bytes before each record's anchor."""
    before = records["before"][:, :offset][:, ::-1]
    after = records["suffix"][:, : length - offset]
    window_bytes = [window.tobytes() for window in np.hstack([before, after])]
    starts = records["position"].astype(np.int64) - offset
    columns = [
        records["doc_id"].astype(np.int64),
        starts,
        starts + length,
        window_bytes,
    ]
    return pa.record_batch(columns, MATCH_SCHEMA)


def _search_bucket(
    records: np.ndarray, boundaries: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket's duplicate spans, plus `window` rows to compare across its `boundaries`."""
    forward_index = SortedStrings.of(records["suffix"])
    boundary_lcp = np.zeros(len(records), np.int64)
    for boundary in boundaries["suffix"]:
        boundary_lcp = np.maximum(
            boundary_lcp, common_prefix_lengths(records["suffix"], boundary)
        )
    max_lcp = np.maximum(forward_index.longest_match(), boundary_lcp)
    candidates = np.flatnonzero(max_lcp + records["farthest"] >= length)
    if not len(candidates):
        return
    candidates = candidates[
        np.lexsort([records["position"][candidates], records["doc_id"][candidates]])
    ]
    records, forward_index, boundary_lcp = (
        records[candidates],
        forward_index.among(candidates),
        boundary_lcp[candidates],
    )
    backward_index = SortedStrings.of(records["before"])

    nearest = records["nearest"].copy()
    farthest = records["farthest"].copy()
    min_offset = np.full(len(records), length)
    max_offset = np.full(len(records), -1)
    for offset in range(length - ANCHOR_BYTES + 1):
        active = np.flatnonzero((nearest <= offset) & (offset <= farthest))
        window_keys = (
            forward_index.classes(length - offset)[active] << 32
            | backward_index.classes(offset)[active]
        )
        first_indices = np.unique(window_keys, return_index=True)[1]
        duplicates = np.delete(active, first_indices)
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )
        unresolved = active[first_indices][
            boundary_lcp[active[first_indices]] >= length - offset
        ]
        if len(unresolved):
            yield _extract_windows(records[unresolved], offset, length)

    # All windows of a suffix contain its anchor, so its duplicate windows form one contiguous span.
    if (is_duplicate := max_offset >= 0).any():
        doc_ids, positions = (
            records[name][is_duplicate].astype(np.int64)
            for name in ("doc_id", "position")
        )
        spans = _merge_spans(
            doc_ids,
            positions - max_offset[is_duplicate],
            positions - min_offset[is_duplicate] + length,
        )
        yield pa.record_batch(
            [*spans, pa.nulls(len(spans[0]), pa.binary())], MATCH_SCHEMA
        )


def _search_pass(
    texts_df: DataFrame,
    splitters: np.ndarray,
    length: int,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    broadcast_splitters = texts_df.sparkSession.sparkContext.broadcast(
        splitters.tobytes()
    )
    dtype = record_dtype(length)

    def pack_by_bucket(parts: list[np.ndarray]) -> pa.RecordBatch:
        strings = np.concatenate([_as_strings(part) for part in parts])
        buckets = np.searchsorted(
            _as_strings(np.frombuffer(broadcast_splitters.value, dtype)), strings
        )
        rows = [
            {"shard": bucket, "packed": compress(strings[indices])}
            for bucket, indices in group_indices(buckets)
        ]
        return pa.RecordBatch.from_pylist(rows)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts, num_buffered = [], 0
        for chunk in iter_text_chunks(batches):
            for anchors in find_anchors(chunk, length):
                parts.append(
                    anchors.records(length, anchors.hashes % num_passes == pass_index)
                )
                num_buffered += len(parts[-1])
                if num_buffered >= SUFFIXES_PER_BATCH:
                    yield pack_by_bucket(parts)
                    parts, num_buffered = [], 0
        if num_buffered:
            yield pack_by_bucket(parts)

    def process_bucket(bucket: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        boundaries = np.frombuffer(broadcast_splitters.value, dtype)[
            max(bucket - 1, 0) : bucket + 1
        ]
        records = np.concatenate([decompress(row["packed"]) for row in rows]).view(
            dtype
        )
        return _search_bucket(records, boundaries, length)

    suffixes_df = texts_df.mapInArrow(partition_suffixes, "shard long, packed binary")
    schema = "doc_id long, start long, end long, window binary"
    return map_shards(suffixes_df, len(splitters) + 1, process_bucket, schema)


def _find_repeated_spans(
    texts_df: DataFrame, length: int, bucket_suffixes: int, buckets_per_pass: int
) -> DataFrame:
    """Return span `starts` and `ends` for each document with duplicates. Spans may still overlap."""
    spark = texts_df.sparkSession
    sample_interval = max(1, bucket_suffixes // SAMPLES_PER_BUCKET)
    with Workspace(spark) as workspace:
        sample_df, sample_size = workspace.store_counted(
            _sample_suffixes(texts_df, length, sample_interval)
        )
        step = min(
            bucket_suffixes // sample_interval,
            sample_size // spark.sparkContext.defaultParallelism + 1,
        )
        num_passes = sample_size // (step * buckets_per_pass) + 1
        results = []
        for pass_index in range(num_passes):
            splitters = _select_splitters(
                sample_df.filter(col("hash") % num_passes == pass_index), length, step
            )
            results.append(
                workspace.store(
                    _search_pass(texts_df, splitters, length, pass_index, num_passes)
                )
            )
        matches_df = reduce(DataFrame.union, results)

        location = struct("doc_id", "start")
        unresolved_df = matches_df.filter(col("window").isNotNull())
        earliest_df = unresolved_df.groupBy("window").agg(
            F.min(location).alias("earliest")
        )
        duplicates_df = lookup(unresolved_df, earliest_df, "window", "inner").filter(
            location != col("earliest")
        )
        columns = "doc_id", "start", "end"
        spans_df = (
            matches_df.filter("window IS NULL")
            .select(*columns)
            .union(duplicates_df.select(*columns))
        )
        doc_spans_df = spans_df.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("span")
        )
        return materialize(
            doc_spans_df.selectExpr(
                "doc_id", "span.start AS starts", "span.end AS ends"
            )
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in iter_text_chunks(batches):
        removed_spans, texts = [], chunk["text"].cast(pa.binary()).to_pylist()
        for row, (starts, ends) in enumerate(zip(chunk["starts"], chunk["ends"])):
            if not starts.is_valid:
                removed_spans.append([])
                continue
            spans = starts.values.to_numpy(), ends.values.to_numpy()
            _, starts, ends = _merge_spans(np.zeros(len(starts)), *spans)
            removed_spans.append(list(zip(starts.tolist(), ends.tolist())))
            retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), None])
            texts[row] = b"".join(
                [texts[row][start:end] for start, end in retained_spans]
            )
        columns = [
            chunk["doc_id"],
            pa.array(removed_spans, span_list_type),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "removed", "kept"])


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    buckets_per_pass: int = BUCKETS_PER_PASS,
) -> DataFrame:
    """Return each document's doc_id, merged `removed` byte spans (start, end) and `kept` bytes.

    A byte of the UTF-8 text is removed if it is part of a `min_length`-byte substring that also
    starts earlier, in the same document or one with a smaller id. Substrings are matched against
    the original input, may overlap, and never cross documents; a span boundary may split a
    multi-byte character. The two bucket settings limit task memory and broadcast size, and don't
    affect the result.

    Null text is treated as empty, and text shorter than `min_length` is unchanged even if it has
    duplicates. Null and duplicate ids are handled as in `deduplicate_by_id`, other columns are
    ignored, and empty input returns no rows.
    """
    if not ANCHOR_BYTES <= min_length < 1 << 16:
        raise ValueError(f"min_length must be from {ANCHOR_BYTES} to 65535")
    texts_df = get_texts_by_id(docs)
    spans_df = _find_repeated_spans(
        texts_df, min_length, bucket_suffixes, buckets_per_pass
    )
    schema = "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
    return texts_df.join(spans_df, "doc_id", "left").mapInArrow(_remove_spans, schema)


def repeated_passage_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeats of 100 or more bytes; return per-document counts and a hash of the kept bytes."""
    deduplicated_df = remove_repeats(read_table(spark, corpus_dir, "documents"))
    num_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated_df.select(
        "doc_id",
        (octet_length("kept") + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
