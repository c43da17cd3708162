"""Test the sharded Katz backoff model against a reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import shards
from martwright.llm.arrays import pack, unpack_batched
from martwright.llm.backoff import good_turing_discounts
from martwright.llm.katz import KatzModel, fit_and_score, fit_katz, katz_scores
from martwright.llm.vocabulary import LISTED_IDS, WordCountHistogram
from tests.builders import collect_by_key
from tests.llm.samples import (
    LEXICON,
    EDGE_CASE_TEXTS,
    corpus,
    rows_with_edge_case_ids,
    split_words,
)

START, END, UNKNOWN = " start", " end", " unknown"


def zipf_text(seed: int, num_words: int) -> str:
    weights = [1 / rank**1.2 for rank in range(1, len(LEXICON) + 1)]
    return " ".join(random.Random(seed).choices(LEXICON, weights, k=num_words))


TRAINING_TEXTS = (
    {n: zipf_text(n, 120) for n in range(40)}
    | {50: "Hot pair " * 1500}
    | EDGE_CASE_TEXTS
)
EVALUATION_TEXTS = {
    100: zipf_text(100, 30_000),
    101: "never met " + "x" * 99,
    102: TRAINING_TEXTS[0],
}


class ReferenceKatzModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram in self.ngrams(text):
                for start in range(order):
                    self.followers[ngram[start:-1]][ngram[-1]] += 1
        self.frequencies = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.seen_after, self.weight = cache(self.seen_after), cache(self.weight)

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def discount(self, context_length: int, count: int) -> float:
        n = [self.frequencies[context_length, r] for r in range(7)]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        adjusted_count = (count + 1) * n[count + 1] / n[count]
        factor = (adjusted_count / count - 6 * n[6] / n[1]) / (1 - 6 * n[6] / n[1])
        return factor if 0 < factor < 1 else 1

    def seen_after(self, context) -> dict:
        counts = self.followers[context]
        discounted_counts = {
            word: n * self.discount(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: mass / total for word, mass in discounted_counts.items()}

    def weight(self, context) -> float:
        seen_probs = self.seen_after(context)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word) -> float:
        if word in self.seen_after(context):
            return self.seen_after(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def figures(self, text) -> tuple:
        ngrams = self.ngrams(text)
        counts = self.followers[()]
        denominator = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[g[-1]] + 0.1) / denominator) for g in ngrams)
            ),
            pytest.approx(
                sum(math.log10(self.probability(g[:-1], g[-1])) for g in ngrams)
            ),
        )


def figures(scored_df) -> dict:
    return collect_by_key(
        scored_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def test_discounted_mass_equals_singleton_mass():
    frequencies = [0, 1000, 300, 130, 70, 42, 28]
    discounts = good_turing_discounts(frequencies)
    discounted_mass = sum(
        (1 - discounts[count]) * count * frequencies[count] for count in range(7)
    )
    assert discounted_mass == pytest.approx(1000)
    assert good_turing_discounts([0] * 7) == [1] * 7


def test_histogram_returns_counts_below_and_above_listed_ids_limit():
    counts = np.array([90, 7, 2, 1])
    words_per_count = np.array([1, LISTED_IDS - 9, 12, 40])
    expected = np.append([0, 0], np.repeat(counts, words_per_count))
    assert np.array_equal(
        WordCountHistogram(counts, words_per_count).of(np.arange(len(expected))),
        expected,
    )


def test_unpack_batched_merges_small_parts_losslessly():
    table = np.arange(-20, 20).reshape(2, 20) << 40
    batches = list(
        unpack_batched(map(pack, np.split(table, [1, 3, 9, 18], axis=1)), 2, enough=5)
    )
    assert [batch.shape[1] for batch in batches] == [9, 9, 2]
    assert np.array_equal(np.hstack(batches), table)


def test_reference_probabilities_sum_to_one_for_each_context_type():
    reference = ReferenceKatzModel(TRAINING_TEXTS.values(), 3)
    vocabulary = [*reference.followers[()], UNKNOWN]
    for context in [
        (START, START),
        ("hot", "pair"),
        tuple(LEXICON[:2]),
        (UNKNOWN, LEXICON[0]),
    ]:
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_saved_trigram_model_with_hot_shards_and_vocabulary_join(spark, tmp_path):
    train_df = corpus(spark, rows_with_edge_case_ids(TRAINING_TEXTS))
    fit_katz(train_df, str(tmp_path), order=3, shard_tokens=500, head_words=20)
    model = KatzModel(spark, str(tmp_path))
    reference = ReferenceKatzModel(TRAINING_TEXTS.values(), 3)
    assert model.copies
    texts = EVALUATION_TEXTS | TRAINING_TEXTS
    expected = {doc_id: reference.figures(text) for doc_id, text in texts.items()}
    assert (
        figures(model.score(corpus(spark, rows_with_edge_case_ids(texts)))) == expected
    )
    assert model.score(corpus(spark, [])).count() == 0


def test_scores_match_reference_when_shard_count_exceeds_fan_out(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    model = fit_katz(corpus(spark, TRAINING_TEXTS), str(tmp_path), shard_tokens=1000)
    assert model.scheme.shards > shards.FAN_OUT
    texts = EVALUATION_TEXTS | TRAINING_TEXTS
    reference = ReferenceKatzModel(TRAINING_TEXTS.values(), 2)
    expected = {doc_id: reference.figures(text) for doc_id, text in texts.items()}
    assert figures(model.score(corpus(spark, texts))) == expected


def test_empty_training_set_gives_every_text_probability_one(spark, tmp_path):
    scored_df = fit_and_score(
        corpus(spark, {1: "a b", 2: None}), lit(False), str(tmp_path)
    )
    assert figures(scored_df) == {1: (3, 0, 0, 0, 0), 2: (1, 0, 0, 0, 0)}


def test_corpus_job_fits_only_on_training_fold(spark, small_tables):
    scored_df = katz_scores(spark, small_tables)
    texts = collect_by_key(
        spark.read.parquet(f"{small_tables}/documents.parquet"), "doc_id", "text"
    )
    held_out = collect_by_key(scored_df, "doc_id", "held_out")
    assert 0.05 < sum(held_out.values()) / len(texts) < 0.15
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 2
    )
    assert figures(scored_df) == {
        doc_id: reference.figures(text) for doc_id, text in texts.items()
    }
