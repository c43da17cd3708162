"""Train a Katz backoff language model on a full corpus and score documents with it.

Rare words and n-grams are not pruned. A model is stored as a directory containing

- `vocabulary`: each word with its id and count
- `tables`: partitioned by order, one row per shard with its packed n-gram counts, and its contexts
  with their denominators and backoff weights
- `model.json`: the discounts and sharding configuration

N-grams are sharded by their second-to-last word. For scoring, each token's n-gram is shuffled to
its shard and evaluated there at all orders, so only per-document sums are shuffled afterwards. To
handle skew, a frequent word is split across several shards, and a shard that is still oversized
because of a single word pair is replicated for scoring.
"""

import json
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from martwright.files import Folder
from martwright.llm.arrays import (
    group_indices,
    list_array,
    lengths_to_offsets,
    pack,
    iter_rows,
    mark_run_starts,
    mix64,
    unpack,
    unpack_batched,
)
from martwright.llm.backoff import (
    MAX_DISCOUNTED_COUNT,
    NgramLevel,
    ModelSpec,
    compute_backoff_weights,
    compute_context_sums,
    lookup_sorted,
    good_turing_discounts,
)
from martwright.llm.corpus import is_held_out, read_table, get_texts_by_id
from martwright.llm.shards import PARTS_SCHEMA, ShardRouter, map_shards
from martwright.llm.vocabulary import (
    HEAD_WORDS,
    iter_blocks,
    count_words,
    encode_blocks,
    collect_count_histogram,
)
from martwright.session import overridden
from martwright.staging import (
    SHUFFLE_CLEANUP_SETTINGS,
    Workspace,
    materialize,
    resolve_output_dir,
)

ORDER = 2
SHARD_TOKENS = 1_500_000
# Additive smoothing for the unigram baseline that model scores are compared with.
BASE_SMOOTHING = 0.1
HELD_OUT_ONE_IN = 10
MAX_REPLICATED_SHARDS = 10_000
# Scores are summed as integer multiples of this unit, so sums don't depend on summation order.
SCORE_UNIT = 2.0**-32
PARTS_PER_BATCH = 1024
# A block's per-shard parts shrink as the shard count grows, so parts are scored in batches.
TOKENS_PER_BATCH = 1 << 17
TABLES_PER_OUTPUT_BATCH = 24
# Several copies of an Arrow batch are held off-heap, so limit it to two blocks of text.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7800k"}
SUM_COLUMNS = ("total", "freed", "lower")


def _count_ngrams(blocks: DataFrame, spec: ModelSpec, order: int) -> DataFrame:
    """Return each shard's `tokens` count, and packed `ngrams` and `frequencies` for orders >= 2."""
    router = ShardRouter(spec.shards, order + 1)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            if block.training.any():
                ngrams = block.ngrams(order).compress(
                    block.training.repeat(block.lengths), axis=1
                )
                ngrams, counts = spec.summed(ngrams, np.ones(ngrams.shape[1], np.int64))
                yield router.send(spec.shard_of(ngrams), np.vstack([ngrams, counts]))

    def merge_counts(shard: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        table = np.empty((order + 1, 0), np.int64)
        while parts := [
            unpack(row["packed"], order + 1) for row in islice(rows, PARTS_PER_BATCH)
        ]:
            table = np.hstack([table, *parts])
            table = np.vstack(spec.summed(table[:-1], table[-1]))
        tables = [table]
        while len(tables) < order - 1:
            tables.insert(0, np.vstack(spec.summed(tables[0][1:-1], tables[0][-1])))
        merged = {
            "shard": shard,
            "tokens": int(table[-1].sum()),
            "ngrams": [pack(table) for table in tables],
            "frequencies": [_count_frequencies(table[-1]) for table in tables],
        }
        yield pa.RecordBatch.from_pylist([merged])

    schema = (
        "shard long, tokens long, ngrams array<binary>, frequencies array<array<long>>"
    )
    partial_counts = router.deliver(blocks.mapInArrow(count_per_block, PARTS_SCHEMA))
    return map_shards(partial_counts, spec.shards, merge_counts, schema)


def _count_frequencies(counts: np.ndarray, weights: np.ndarray | int = 1) -> list[int]:
    return [
        int(np.sum((counts == count) * weights))
        for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]


def _compute_discounts(
    counts: DataFrame, spec: ModelSpec, order: int
) -> list[list[float]]:
    totals = [
        array(
            *(
                F.sum(col("frequencies")[level][r])
                for r in range(MAX_DISCOUNTED_COUNT + 2)
            )
        )
        for level in range(order - 1)
    ]
    unigram_frequencies = _count_frequencies(spec.words.counts, spec.words.words)
    frequencies = [unigram_frequencies, *counts.agg(*totals).first()]
    return [good_turing_discounts([n or 0 for n in level]) for level in frequencies]


def _unpack_ngram_tables(row: dict) -> dict[int, np.ndarray]:
    return {
        order: unpack(packed, order + 1)
        for order, packed in enumerate(row["ngrams"], 2)
    }


def _aggregate_shared_contexts(counts: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return each shard's `spread` list: the global sums of contexts shared with other shards."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            tables = {
                n: t[:, spec.spread(t[-3]) > 1]
                for n, t in _unpack_ngram_tables(row).items()
            }
            for order in tables:
                contexts, sums = compute_context_sums(spec, tables, order)
                ids = list_array(
                    contexts.T.ravel(), np.full(contexts.shape[1], order - 1)
                )
                shard_ranges = spec.first_shard(contexts[-1]), spec.spread(contexts[-1])
                yield pa.record_batch(
                    [ids, *shard_ranges, *sums], ["ids", "first", "width", *SUM_COLUMNS]
                )

    schema = "ids array<long>, first long, width long, total double, freed double, lower double"
    shards = sequence("first", col("first") + col("width") - 1)
    return (
        counts.mapInArrow(compute_partial_sums, schema)
        .groupBy("ids", "first", "width")
        .agg(array(*map(F.sum, SUM_COLUMNS)).alias("sums"))
        .withColumn("shard", explode(shards))
        .groupBy((col("shard") % spec.shards).alias("shard"))
        .agg(collect_list(struct("ids", "sums")).alias("spread"))
    )


def _build_weighted_tables(counts: DataFrame, spec: ModelSpec, order: int) -> DataFrame:
    """Return (shard, order, packed, contexts): n-gram counts and contexts with backoff weights."""
    empty_tables = [pack(np.empty((n + 1, 0))) for n in range(2, order + 1)]

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            row["ngrams"] = row["ngrams"] or empty_tables
            tables = _unpack_ngram_tables(row)
            keys = np.zeros(1, np.uint64)
            denominators = np.array(spec.unigram_mass()[:1])
            for n, packed in enumerate(row["ngrams"], 2):
                contexts, sums = compute_context_sums(spec, tables, n)
                is_local = spec.spread(contexts[-1]) == 1
                shared = [
                    entry for entry in row["spread"] or [] if len(entry["ids"]) == n - 1
                ]
                contexts, sums = spec.summed(
                    np.column_stack(
                        [contexts[:, is_local], *(entry["ids"] for entry in shared)]
                    ),
                    np.column_stack(
                        [sums[:, is_local], *(entry["sums"] for entry in shared)]
                    ),
                )
                lower_denominators = lookup_sorted(
                    keys, denominators, spec.keys(contexts[1:]), 1
                )
                keys, (denominators, weights) = spec.keys(
                    contexts
                ), compute_backoff_weights(sums, lower_denominators)
                packed_contexts = pack(
                    [*contexts, denominators.astype(np.int64), weights.view(np.int64)]
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": row["shard"],
                            "order": n,
                            "packed": packed,
                            "contexts": packed_contexts,
                        }
                    ]
                )

    shards = counts.select("shard", "ngrams")
    with_shared = shards.join(_aggregate_shared_contexts(shards, spec), "shard", "full")
    return with_shared.mapInArrow(compute_weights, KatzModel.TABLES)


def _unpack_level(spec: ModelSpec, row: dict) -> NgramLevel:
    table = unpack(row["packed"], row["order"] + 1)
    *contexts, denominators, weights = unpack(row["contexts"], row["order"] + 1)
    keys = spec.keys(table[:-1])
    context_keys = spec.keys(np.array(contexts))
    return NgramLevel(
        keys, table[-1].copy(), context_keys, denominators, weights.view(np.float64)
    )


def _sum_by_document(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate (doc_id, score) tables and sum the scores by doc_id."""
    doc_ids, scores = np.hstack(parts)
    sort_indices = np.argsort(doc_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(doc_ids[sort_indices]))
    return np.array(
        [doc_ids[sort_indices[starts]], np.add.reduceat(scores[sort_indices], starts)]
    )


def _reduce_scores(_: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    sums = np.empty((2, 0), np.int64)
    while parts := [unpack(row["packed"], 2) for row in islice(rows, PARTS_PER_BATCH)]:
        sums = _sum_by_document([sums, *parts])
    yield pa.record_batch({"doc_id": sums[0], "score": sums[1] * SCORE_UNIT})


def _compute_model_scores(
    blocks: DataFrame,
    tables: DataFrame,
    spec: ModelSpec,
    replica_counts: list[list[int]],
) -> DataFrame:
    """Return (doc_id, score). `replica_counts` pairs each oversized shard with its task count."""
    order = len(spec.discounts)
    shard_tasks, task_count = {}, spec.shards
    for shard, count in replica_counts:
        shard_tasks[shard] = [shard, *range(task_count, task_count + count - 1)]
        task_count += count - 1
    query_router = ShardRouter(task_count, order + 1)
    score_router = ShardRouter(spec.shards, 2)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            ngrams = block.ngrams(order)
            doc_ids = np.repeat(block.doc_ids, block.lengths)
            shards = spec.shard_of(ngrams)
            for shard, indices in group_indices(shards) if shard_tasks else ():
                shards[indices] = np.sort(
                    np.resize(shard_tasks.get(shard, shard), len(indices))
                )
            yield query_router.send(shards, np.vstack([ngrams, doc_ids]))

    def score_batch(levels: dict[int, NgramLevel], batch: np.ndarray) -> np.ndarray:
        # Look up n-grams in key order for CPU cache locality.
        sort_indices = np.argsort(spec.keys(batch[:-1]))
        log_probs = spec.log_probabilities(
            levels, batch[:-1].take(sort_indices, axis=1)
        )
        scaled_scores = np.empty(len(sort_indices), np.int64)
        scaled_scores[sort_indices] = np.rint(log_probs / SCORE_UNIT)
        return _sum_by_document([np.array([batch[-1], scaled_scores])])

    def score_shard(_: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        empty_level = NgramLevel(
            *(np.empty(0, dtype) for dtype in ("u8", "i8", "u8", "i8", "f8"))
        )
        levels = dict.fromkeys(range(2, order + 1), empty_level)
        for is_query, group in groupby(rows, itemgetter("is_question")):
            if not is_query:
                levels |= {row["order"]: _unpack_level(spec, row) for row in group}
                continue
            batches = unpack_batched(
                map(itemgetter("packed"), group), order + 1, TOKENS_PER_BATCH
            )
            while parts := [
                score_batch(levels, batch)
                for batch in islice(batches, TABLES_PER_OUTPUT_BATCH)
            ]:
                sums = _sum_by_document(parts)
                yield score_router.send(mix64(sums[0]) % np.uint64(spec.shards), sums)

    if shard_tasks:
        tasks_df = blocks.sparkSession.createDataFrame(
            shard_tasks.items(), "shard long, tasks array<long>"
        )
        tables = tables.join(broadcast(tasks_df), "shard", "left")
        tables = tables.withColumn("shard", explode(coalesce("tasks", array("shard"))))
    queries = query_router.deliver(blocks.mapInArrow(route_queries, PARTS_SCHEMA))
    rows = tables.drop("tasks").unionByName(queries, allowMissingColumns=True)
    rows = rows.withColumn("is_question", col("order").isNull())
    parts = score_router.deliver(
        map_shards(rows, task_count, score_shard, PARTS_SCHEMA, ["is_question"])
    )
    return map_shards(parts, spec.shards, _reduce_scores, "doc_id long, score double")


def _compute_base_scores(blocks: DataFrame, spec: ModelSpec) -> DataFrame:
    denominator = spec.words.total + BASE_SMOOTHING * (spec.words.distinct + 1)

    def score_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            counts = spec.words.of(block.ids)
            doc_starts = lengths_to_offsets(block.lengths)[:-1]
            log_probs = np.log10((counts + BASE_SMOOTHING) / denominator)
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                    "base_score": np.add.reduceat(log_probs, doc_starts),
                }
            )

    return blocks.mapInArrow(
        score_unigrams, "doc_id long, n_tokens long, n_known long, base_score double"
    )


class KatzModel:
    """A Katz backoff language model loaded from `model_dir`."""

    TABLES = "shard long, order long, packed binary, contexts binary"

    def __init__(self, spark: SparkSession, model_dir: str):
        settings = json.loads(Folder(spark, model_dir).read_text("model.json"))
        self.vocabulary = spark.read.parquet(f"{model_dir}/vocabulary")
        self.tables = spark.read.schema(self.TABLES).parquet(f"{model_dir}/tables")
        self.copies = settings.pop("copies")
        self.scheme = ModelSpec(
            **settings, words=collect_count_histogram(self.vocabulary)
        )

    def score_blocks(self, blocks: DataFrame) -> DataFrame:
        scores = _compute_model_scores(blocks, self.tables, self.scheme, self.copies)
        scored = _compute_base_scores(blocks, self.scheme).join(scores, "doc_id")
        return materialize(scored).select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(self.scheme.words.total).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's log10 probability `score`, perplexity and unigram `base_score`.

        Tokens are the ASCII-lowercased words plus an end token, so a null or empty text has one
        token. `n_known` counts how many of the `n_tokens` occur in training. Out-of-vocabulary
        words all map to a single unknown word. Null and duplicate ids are handled as in
        `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
        """
        texts = get_texts_by_id(docs).withColumn("training", lit(False))
        with overridden(docs.sparkSession, SMALL_BATCH_CONF), Workspace(
            docs.sparkSession
        ) as workspace:
            return self.score_blocks(encode_blocks(texts, self.vocabulary, workspace))


def _fit(
    texts: DataFrame,
    model_dir: str,
    workspace: Workspace,
    order: int,
    shard_tokens: int,
    head_words: int,
) -> tuple[KatzModel, DataFrame]:
    """Fit and save a model on the training rows; return it with all `texts` as encoded blocks."""
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    spark = texts.sparkSession
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        count_words(texts.filter("training")).write.parquet(f"{model_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{model_dir}/vocabulary")
    blocks = encode_blocks(texts, vocabulary, workspace, head_words)
    histogram = collect_count_histogram(vocabulary)
    num_shards = max(
        -(-histogram.total // shard_tokens), spark.sparkContext.defaultParallelism
    )
    spec = ModelSpec(num_shards, histogram.total // num_shards + 1, [], histogram)

    counts = workspace.store(_count_ngrams(blocks, spec, order))
    spec = spec._replace(discounts=_compute_discounts(counts, spec, order))
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        tables = _build_weighted_tables(counts, spec, order)
        tables.write.partitionBy("order").parquet(f"{model_dir}/tables")
    shard_loads = counts.select(
        "shard", floor(col("tokens") / spec.shard_tokens).alias("load")
    )
    replica_counts = (
        shard_loads.filter("load > 1")
        .orderBy(desc("load"), "shard")
        .take(MAX_REPLICATED_SHARDS)
    )
    workspace.release(counts)

    settings = {
        name: getattr(spec, name) for name in ("shards", "shard_tokens", "discounts")
    }
    Folder(spark, model_dir).publish_text(
        "model.json", json.dumps(settings | {"copies": replica_counts})
    )
    return KatzModel(spark, model_dir), blocks


def fit_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    head_words: int = HEAD_WORDS,
) -> KatzModel:
    """Fit a model on all of `docs` and save it to the new directory `model_dir`.

    `shard_tokens` limits the shard size and `head_words` limits how much of the vocabulary is
    broadcast; neither affects scores. A model fit on no documents gives every text probability 1.
    """
    texts = get_texts_by_id(docs).withColumn("training", lit(True))
    with overridden(docs.sparkSession, SMALL_BATCH_CONF), Workspace(
        docs.sparkSession
    ) as workspace:
        return _fit(texts, model_dir, workspace, order, shard_tokens, head_words)[0]


def fit_and_score(
    docs: DataFrame, is_training: Column, model_dir: str, order: int = ORDER
) -> DataFrame:
    """Fit on `docs` matching the doc_id predicate `is_training` and score all, encoding once."""
    texts = get_texts_by_id(docs).withColumn("training", is_training.eqNullSafe(True))
    with overridden(docs.sparkSession, SMALL_BATCH_CONF), Workspace(
        docs.sparkSession
    ) as workspace:
        model, blocks = _fit(
            texts, model_dir, workspace, order, SHARD_TOKENS, HEAD_WORDS
        )
        return model.score_blocks(blocks)


def katz_scores(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the corpus with 10% held out, then score every document."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = is_held_out(HELD_OUT_ONE_IN)
    scored = fit_and_score(docs, ~held_out, resolve_output_dir(spark, output_dir))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
