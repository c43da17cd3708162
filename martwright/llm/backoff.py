"""Katz backoff computations within a single shard of the n-gram tables.

    P(w | h) = discounted count(h, w) / denominator(h)        if (h, w) was seen,
               weight(h) * P(w | h without its first word)    otherwise.

The backoff weight redistributes exactly the probability mass removed by discounting to the words
not seen after h (Katz, "Estimation of probabilities from sparse data", 1987). N-grams are stored as
integer matrices with one row per word position and one column per n-gram.
"""

from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import mark_run_starts, mix64
from martwright.llm.vocabulary import FIRST_WORD, START, WordCountHistogram

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(frequencies: list[int]) -> list[float]:
    """Return discount factors indexed by count. The last also applies to all higher counts.

    `frequencies[r]` is the number of n-grams seen r times, for r up to MAX_DISCOUNTED_COUNT + 1. A
    count is not discounted if the frequencies are too irregular to give a factor between 0 and 1.
    """
    count_of_counts = np.array(frequencies, float)
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = (
            (MAX_DISCOUNTED_COUNT + 1) * count_of_counts[-1] / count_of_counts[1]
        )
        turing_ratios = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
        )
        factors = (turing_ratios - cutoff_correction) / (1 - cutoff_correction)
    return [1.0, *np.where((factors > 0) & (factors < 1), factors, 1.0).tolist(), 1.0]


class NgramLevel(NamedTuple):
    """A shard's n-grams of one order and their contexts, both sorted by `ModelSpec.keys`."""

    keys: np.ndarray
    counts: np.ndarray
    context_keys: np.ndarray
    denominators: np.ndarray
    weights: np.ndarray


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or `default`. `keys` must be sorted ascending."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


class ModelSpec(NamedTuple):
    """Model metadata shared by all tasks: sharding, discounts per order, and word counts."""

    shards: int
    shard_tokens: int
    discounts: list[list[float]]
    words: WordCountHistogram

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode n-grams as integers with word ids as digits. Past 64 bits, keys wrap to hashes."""
        keys = np.zeros(ngrams.shape[1], np.uint64)
        for ids in ngrams:
            keys = keys * np.uint64(FIRST_WORD + self.words.distinct | 1) + ids.astype(
                np.uint64
            )
        return keys

    def summed(
        self, ngrams: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct `ngrams` in key order, with their `values` summed along the last axis."""
        keys = self.keys(ngrams)
        sort_indices = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(keys[sort_indices]))
        sums = np.add.reduceat(values.take(sort_indices, axis=-1), run_starts, axis=-1)
        return ngrams.take(sort_indices[run_starts], axis=1), sums

    def first_shard(self, previous_ids: np.ndarray) -> np.ndarray:
        return (mix64(previous_ids) % np.uint64(self.shards)).astype(np.int64)

    def spread(self, previous_ids: np.ndarray) -> np.ndarray:
        """Return the number of consecutive shards that each preceding word's n-grams span."""
        counts = self.words.of(
            np.where(previous_ids == START, FIRST_WORD, previous_ids)
        )
        return np.minimum(1 + 16 * counts // self.shard_tokens, self.shards)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Assign shards by the last two words only, so an n-gram backs off within its shard."""
        return (
            self.first_shard(ngrams[-2]) + ngrams[-1] % self.spread(ngrams[-2])
        ) % self.shards

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def unigram_mass(self) -> tuple[float, float]:
        """Return the unigram denominator and the mass reserved for out-of-vocabulary words."""
        counts = self.words.counts
        num_words = self.words.words
        return reserve_backoff_mass(
            self.words.total, (counts - self.discounted(1, counts)) @ num_words
        )

    def log_probabilities(
        self, levels: dict[int, NgramLevel], ngrams: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(last word | context) for each n-gram."""
        order = len(ngrams)
        if order == 1:
            denominator, oov_mass = self.unigram_mass()
            mass = self.discounted(1, self.words.of(ngrams[0]))
            return np.log10(np.where(mass > 0, mass, oov_mass) / denominator)
        level = levels[order]
        context_keys = self.keys(ngrams[:-1])
        counts = lookup_sorted(level.keys, level.counts, self.keys(ngrams), 0)
        seen = counts > 0
        denominators = lookup_sorted(
            level.context_keys, level.denominators, context_keys[seen], 1
        )
        weights = lookup_sorted(
            level.context_keys, level.weights, context_keys[~seen], 1
        )
        log_probs = np.empty(len(counts))
        log_probs[seen] = np.log10(self.discounted(order, counts[seen]) / denominators)
        log_probs[~seen] = np.log10(weights) + self.log_probabilities(
            levels, ngrams[1:, ~seen]
        )
        return log_probs


def reserve_backoff_mass(
    total: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's denominator and backoff mass, adding a pseudocount if the mass is zero."""
    pseudocount = backoff_mass == 0
    return total + pseudocount, backoff_mass + pseudocount


def compute_context_sums(
    spec: ModelSpec, tables: dict[int, np.ndarray], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contexts in a shard's `tables[order]` (ids and count), with three sums for each.

    The sums are the context's total count, the mass removed by discounting, and the discounted
    counts of its continuations at the next lower order. All three are additive across shards.
    """
    ngrams = tables[order][:-1]
    counts = tables[order][-1]
    if order == 2:
        lower_counts = spec.words.of(ngrams[-1])
    else:
        lower_table = tables[order - 1]
        lower_counts = lookup_sorted(
            spec.keys(lower_table[:-1]), lower_table[-1], spec.keys(ngrams[1:]), 0
        )
    backoff_mass = counts - spec.discounted(order, counts)
    terms = np.array([counts, backoff_mass, spec.discounted(order - 1, lower_counts)])
    return spec.summed(ngrams[:-1], terms)


def compute_backoff_weights(
    sums: np.ndarray, lower_denominators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return context denominators and weights from `compute_context_sums` summed over shards."""
    denominators, backoff_mass = reserve_backoff_mass(sums[0], sums[1])
    return denominators, backoff_mass / denominators / (
        1 - sums[2] / lower_denominators
    )
