"""Document quality scoring with a k-nearest-neighbour (kNN) classifier.

Texts are converted to TF-IDF vectors with feature hashing, then reduced to a few dimensions by
latent semantic analysis fitted on the labelled documents. The labelled vectors are broadcast, and
every document is compared with all of them exactly, one block at a time. No text is shuffled.

Each word yields a term for itself, one for its shape (case and trailing non-letter), one for its
length, and one if it repeats the previous word. The last three detect low-quality text in any
language.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from martwright.llm.arrays import (
    chunk_bounds,
    mark_run_starts,
    mix64,
    split_words,
    hash_words,
)
from martwright.llm.corpus import is_held_out, read_table, text_or_empty
from martwright.operators.dedupe import top_row
from martwright.staging import staged

WORD_TERMS = 768
SHAPE_TERMS = 239
LENGTH_TERMS = 16
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + 1
MAX_EXAMPLES = 8192
BLOCK_DOCUMENTS = 256
MIN_QUALITY_SCORE = 0.3
HELD_OUT_ONE_IN = 5


def _extract_word_terms(words: pa.Array) -> list[np.ndarray]:
    """Return the word, shape and length term indices for each of `words`."""
    last_chars = pc.utf8_slice_codeunits(words, -1)
    suffixes = pc.if_else(
        pc.utf8_is_alpha(last_chars), "", last_chars
    ).dictionary_encode()
    case_codes = np.array(pc.utf8_is_upper(words)) + 2 * np.array(
        pc.utf8_is_lower(words)
    )
    shapes = mix64(
        hash_words(suffixes.dictionary)[suffixes.indices] + case_codes.astype(np.uint64)
    )
    lengths = np.minimum(pc.utf8_length(words).to_numpy(), LENGTH_TERMS) - 1
    return [
        (hash_words(pc.utf8_lower(words)) % WORD_TERMS).astype(np.int64),
        (shapes % SHAPE_TERMS).astype(np.int64) + WORD_TERMS,
        lengths + WORD_TERMS + SHAPE_TERMS,
    ]


def term_frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield square-root-scaled term counts in chunks of bounded size, one row per text."""
    for bounds in chunk_bounds(texts, row_bytes=NUM_TERMS):
        words = split_words(texts[bounds].fill_null(""))
        num_cells = len(words.counts) * NUM_TERMS
        row_offsets = np.repeat(np.arange(0, num_cells, NUM_TERMS), words.counts)
        is_repeat = ~(mark_run_starts(words.codes) | mark_run_starts(row_offsets))
        counts = np.bincount(
            row_offsets[is_repeat] + NUM_TERMS - 1, minlength=num_cells
        )
        for terms in _extract_word_terms(words.distinct):
            counts += np.bincount(row_offsets + terms[words.codes], minlength=num_cells)
        yield np.sqrt(counts.reshape(-1, NUM_TERMS), dtype=np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's `k` nearest examples, plus ties."""
    weights = vectors @ examples.T
    kth_similarity = (
        np.partition(weights, -k, axis=1)[:, [-k]] if len(labels) > k else 0
    )
    weights *= weights >= np.maximum(kth_similarity, 0)
    weight_sums = weights.sum(axis=1)
    default_scores = np.where(vectors.any(axis=1), 0.5, 0.0)
    return np.divide(
        weights @ labels, weight_sums, out=default_scores, where=weight_sums > 0
    ).clip(0, 1)


class NeighbourClassifier:
    """A kNN classifier backed by a broadcast of (term projection, example unit vectors, labels)."""

    def __init__(self, model: Broadcast):
        self.model = model

    def score(self, text: Column, num_neighbours: int = 15) -> Column:
        """Return the estimated probability, from 0 to 1, that the full `text` has label 1.

        All examples tied with the k-th nearest neighbour are included. A null text, or one without
        words, scores 0. A text with no similar examples, e.g. with an empty model, scores 0.5.
        """
        model = self.model

        @arrow_udf("double")
        def predict(texts: pa.Array) -> pa.Array:
            projection, examples, labels = model.value
            scores = [np.empty(0)]
            for frequencies in term_frequencies(texts):
                vectors = _l2_normalize(frequencies @ projection)
                for start in range(0, len(vectors), BLOCK_DOCUMENTS):
                    block = vectors[start : start + BLOCK_DOCUMENTS]
                    scores.append(_predict_knn(block, examples, labels, num_neighbours))
            return pa.array(np.concatenate(scores))

        return predict(text)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `limit` labelled documents by id hash; return term frequencies and labels."""

    @arrow_udf("binary")
    def encode_frequencies(texts: pa.Array) -> pa.Array:
        rows = [
            row.tobytes()
            for chunk in term_frequencies(texts)
            for row in chunk.astype("f2")
        ]
        return pa.array(rows, pa.binary())

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    with staged(sampled_labels) as staged_labels:
        texts = docs.select("doc_id", text_or_empty()).join(
            broadcast(staged_labels), "doc_id"
        )
        features = texts.select(
            "doc_id", "label", encode_frequencies("text").alias("terms")
        )
        examples = top_row(features, "doc_id", "terms").toArrow().sort_by("doc_id")
    frequencies = np.frombuffer(b"".join(examples["terms"].to_pylist()), "f2").reshape(
        -1, NUM_TERMS
    )
    return frequencies.astype(np.float32), examples["label"].to_numpy().astype(
        np.float32
    )


def fit_neighbour_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 64,
) -> NeighbourClassifier:
    """Fit a classifier on the subset of `docs` that has `labels` (doc_id, quality).

    `max_examples` limits the number of training documents, and so the fitting cost and broadcast
    size. Labels other than 0 and 1, and labels with null or unknown ids, are ignored. A duplicated
    document counts once, with the mean of its labels. Features come from the text only.
    """
    frequencies, targets = _sample_examples(docs, labels, max_examples)
    doc_frequencies = np.count_nonzero(frequencies, axis=0)
    idf = (1 + np.log((1 + len(targets)) / (1 + doc_frequencies))).astype(np.float32)
    tfidf = _l2_normalize(frequencies * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    components = (
        eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
        if len(targets)
        else eigenvectors
    )
    projection = (idf[:, None] * components).astype(np.float32)
    model = projection, _l2_normalize(frequencies @ projection), targets
    return NeighbourClassifier(docs.sparkSession.sparkContext.broadcast(model))


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out(HELD_OUT_ONE_IN))


def filter_by_quality_score(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Score each row of `docs` independently; return those at or above `min_score`, unchanged."""
    return docs.filter(
        fit_neighbour_classifier(docs, labels).score(col("text")) >= min_score
    )


def neighbour_quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training with 20% of labels held out."""
    docs = read_table(spark, corpus_dir, "documents")
    classifier = fit_neighbour_classifier(docs, read_training_labels(spark, corpus_dir))
    scored = docs.select(
        "doc_id",
        is_held_out(HELD_OUT_ONE_IN).alias("held_out"),
        classifier.score(col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
