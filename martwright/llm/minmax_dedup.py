"""Near-duplicate detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Each permutation of the shingles yields two signature values, the minimum and the maximum. Each
matches between two documents with probability equal to their Jaccard similarity, so a signature
needs half the hashing of standard MinHash and gives an estimate with slightly lower variance.

1. Deduplicate documents with identical shingle sets.
2. Split signatures into LSH bands. Documents that match in a band share a bucket.
3. Compare each bucket member's full shingle set with that of the bucket's most central member.
   This is linear in the bucket size and connects nearly every group of duplicates.
4. Resolve buckets that still span several components exactly, using prefix filtering: pair their
   documents on rare shingles, only across components and only if they can still meet the threshold.

No bucket is capped or expanded into all its pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from martwright.llm.arrays import (
    list_array,
    lengths_to_offsets,
    sum_segments,
    concat_ranges,
    mark_run_starts,
    mix64,
    split_words,
    iter_text_chunks,
    hash_words,
)
from martwright.llm.corpus import deduplicate_by_id, read_table, get_texts_by_id
from martwright.operators.graph import (
    EDGE_COLUMNS,
    connected_components,
    join_node_attributes,
)
from martwright.operators.joins import prefix_columns, lookup, semi_join, anti_join
from martwright.staging import Workspace, materialize


class MinMaxSettings(NamedTuple):
    """LSH settings. Defaults miss a pair at the threshold with probability (1 - 0.75^4)^32 = 5e-6."""

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    band_rows: int = 4


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, sorted ascending, and their count."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words still forms a single shingle.
    text_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.counts)] = hash_words(words.distinct)[
        words.codes
    ]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    positions = concat_ranges(text_offsets[:-1], counts)
    multipliers = mix64(np.arange(1, width + 1)) | np.uint64(1)
    shingles = mix64(sum(padded[positions + i] * multipliers[i] for i in range(width)))
    set_starts = lengths_to_offsets(counts)[:-1][counts > 0]
    for text_shingles in np.split(shingles, set_starts[1:]):
        text_shingles.sort()
    distinct_mask = mark_run_starts(shingles)
    distinct_mask[set_starts] = True
    return shingles[distinct_mask], sum_segments(distinct_mask, counts)


def min_max_signatures(
    shingles: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return a signature column of `length` values for each non-empty set: minima, then maxima.

    This puts a permutation's two values in different bands, so values in a band are independent.
    """
    num_permutations = -(-length // 2)
    set_starts = lengths_to_offsets(sizes)[:-1]
    signatures = np.empty((2, num_permutations, len(sizes)), np.uint64)
    permuted = np.empty_like(shingles)
    for i, multiplier in enumerate(
        mix64(np.arange(1, num_permutations + 1)) | np.uint64(1)
    ):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[0, i] = np.minimum.reduceat(permuted, set_starts)
        signatures[1, i] = np.maximum.reduceat(permuted, set_starts)
    return signatures.reshape(2 * num_permutations, len(sizes))[:length]


def _build_sketches(texts: DataFrame, settings: MinMaxSettings) -> DataFrame:
    """Return (doc_id, n_shingles, digest, buckets) for each document with at least one word."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 20):
            shingles, sizes = _hash_shingles(chunk["text"], settings.shingle_words)
            if not len(shingles):
                continue
            doc_ids = chunk["doc_id"].filter(sizes > 0)
            sizes = sizes[sizes > 0]
            signatures = min_max_signatures(
                shingles, sizes, settings.bands * settings.band_rows
            )
            buckets = np.arange(settings.bands, dtype=np.uint64)[:, None]
            for row in range(settings.band_rows):
                buckets = mix64(buckets + signatures[row :: settings.band_rows])
            shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            buckets_by_doc = buckets.T.ravel().view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in shingle_sets
                    ],
                    "buckets": list_array(
                        buckets_by_doc, np.full(len(sizes), settings.bands)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(compute_sketches, schema)


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = _hash_shingles(chunk["text"], width)
            shingle_sets = list_array(shingles.view(np.int64), sizes)
            yield pa.record_batch([chunk["doc_id"], shingle_sets], ["node", "set"])

    return texts.mapInArrow(compute_shingles, "node long, set array<long>")


def _find_shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return (bucket, node, members) for buckets with more than one member."""
    entries = distinct_sketches.select(explode("buckets").alias("bucket"), "node")
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("members"))
    return lookup(entries, bucket_sizes.filter("members > 1"), "bucket", "inner")


def _canonicalize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    endpoints = least(left_col, right_col), greatest(left_col, right_col)
    return (
        pairs.filter(col(left_col) != col(right_col))
        .select(*endpoints)
        .toDF(*EDGE_COLUMNS)
        .distinct()
    )


def _generate_star_pairs(members: DataFrame) -> DataFrame:
    """Pair each member of a bucket with the member that has the most collisions over all bands."""
    collision_counts = members.groupBy("node").agg(F.sum("members").alias("met"))
    centres = (
        lookup(members, collision_counts, "node")
        .groupBy("bucket")
        .agg(F.max(struct("met", "node"))["node"].alias("centre"))
    )
    return _canonicalize_pairs(lookup(members, centres, "bucket"), "node", "centre")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    overlap = size(array_intersect("source_set", "target_set")).cast("long")
    total_size = size("source_set").cast("long") + size("target_set")
    is_similar = (100 + threshold_pct) * overlap >= threshold_pct * total_size
    return (
        join_node_attributes(pairs, shingle_sets)
        .filter(is_similar)
        .select(*EDGE_COLUMNS)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(df, components.select("node", "component"), "node")
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, component) for members of buckets that span several components.

    Buckets of two are skipped because their only pair has already been compared.
    """
    labelled = _with_component(members.filter("members > 2"), components)
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(spans_components)
        .filter("mixed")
        .select("bucket")
    )
    return (
        semi_join(labelled, unresolved_buckets).select("node", "component").distinct()
    )


def _build_prefix_index(
    nodes: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Index each node's prefix: shingles that could be the rarest it shares with a similar node.

    Given the rarest shared shingle, the overlap is at most `rest`, the number of shingles from that
    one onwards in rarest-first order. A matching node can then have at most `reach` shingles.
    """
    postings = nodes.join(shingle_sets, "node").select(
        "node", "component", size("set").cast("long").alias("size"), explode("set")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    doc_frequencies = postings.groupBy("shingle").count().filter("count > 1")
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    return (
        lookup(postings, doc_frequencies, "shingle", "inner")
        .withColumn("rest", max_overlap.cast("long"))
        .filter(100 * col("rest") >= threshold_pct * col("size"))
        .withColumn(
            "reach", expr(f"{100 + threshold_pct} * rest DIV {threshold_pct} - size")
        )
        .drop("count", "rest")
    )


def _prune_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep prefixes that may match across components, adding each shingle's `largest` component.

    The smaller of two similar sets has a `reach` of at least its own size, which allows pruning a
    shingle's postings before they are paired.
    """
    can_be_smaller = col("reach") >= col("size")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("holders"),
        F.min(when(can_be_smaller, col("size"))).alias("least_size"),
        F.max(when(can_be_smaller, col("reach"))).alias("most_reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.max(struct("holders", "component"))["component"].alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    return lookup(
        prefixes, shingle_stats.filter("components > 1"), "shingle", "inner"
    ).filter("reach >= least_size AND size <= most_reach")


def _generate_cross_component_pairs(candidates: DataFrame) -> DataFrame:
    """Return all remaining candidate pairs without self-joining a shingle's largest component."""
    outside_largest = prefix_columns(
        candidates.filter("component <> largest"), "other", shingle="shingle"
    )
    pairs = lookup(candidates, outside_largest, "shingle", "inner").filter(
        "component <> other_component AND size <= other_reach AND other_size <= reach"
    )
    return _canonicalize_pairs(pairs, "node", "other_node")


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinMaxSettings = MinMaxSettings()
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (smallest connected id) and kept.

    Documents are compared on their distinct ASCII-lowercased word shingles; a text shorter than a
    shingle forms a single one. A null text, or one without words, has an empty set and forms its
    own group. The similarity threshold is inclusive. Null and duplicate ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = get_texts_by_id(docs)
    threshold_pct = settings.threshold_percent
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(_build_sketches(texts, settings))
        distinct_sketches = workspace.store(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("node"), first("buckets").alias("buckets")
            )
        )
        members = workspace.store(_find_shared_buckets(distinct_sketches))
        candidate_texts = semi_join(texts, members.select(col("node").alias("doc_id")))
        shingle_sets = workspace.store(
            _build_shingle_sets(candidate_texts, settings.shingle_words)
        )

        edges = workspace.store(
            _verify_pairs(_generate_star_pairs(members), shingle_sets, threshold_pct)
        )
        components = workspace.store(connected_components(edges))
        doc_digests = sketches.select("doc_id", "n_shingles", "digest")
        groups = _with_component(
            lookup(doc_digests, distinct_sketches.drop("buckets"), "digest"), components
        )

        prefixes = workspace.store(
            _build_prefix_index(
                _find_unresolved_nodes(members, components), shingle_sets, threshold_pct
            )
        )
        candidates = workspace.store(_prune_prefixes(prefixes))
        new_edges, num_new_edges = workspace.store_counted(
            _verify_pairs(
                _generate_cross_component_pairs(candidates), shingle_sets, threshold_pct
            )
        )
        if num_new_edges:
            node_components = candidates.select("node", "component").distinct()
            labelled_edges = join_node_attributes(new_edges, node_components)
            component_edges = workspace.store(
                _canonicalize_pairs(
                    labelled_edges, "source_component", "target_component"
                )
            )
            groups = groups.drop("node").withColumnRenamed("component", "node")
            groups = _with_component(groups, connected_components(component_edges))

        component = coalesce("component", "doc_id")
        return materialize(
            texts.join(groups, "doc_id", "left").select(
                "doc_id",
                zeroifnull("n_shingles").alias("n_shingles"),
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinMaxSettings = MinMaxSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, settings).filter("NOT kept")
    return anti_join(docs, duplicates.select("doc_id"))


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group corpus documents connected by a 5-word shingle Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
