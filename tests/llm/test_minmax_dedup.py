"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from martwright.llm.arrays import mix64
from martwright.llm.minmax_dedup import min_max_signatures, find_near_duplicate_groups
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    rows_with_edge_case_ids,
    split_words,
)


def reference_groups(texts: dict) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {n: (len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts}


def actual_groups(docs_df) -> dict:
    return collect_by_key(
        find_near_duplicate_groups(docs_df),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes_a = mix64(np.arange(1, 701))
    hashes_b = mix64(np.arange(101, 801))
    signatures = min_max_signatures(
        np.concatenate([hashes_a, hashes_b]), np.array([700, 700]), 4000
    )
    match_rates = (signatures[:, 0] == signatures[:, 1]).reshape(2, -1).mean(axis=1)
    assert match_rates == pytest.approx([0.75, 0.75], abs=0.04)


def test_handles_thresholds_transitive_matches_short_texts_and_large_buckets(spark):
    words = random_text(0, 400).split()
    long_doc_words = random_text(1, 30_000).split()
    texts = {
        1: " ".join(words[:44]),
        2: " ".join(words[:34]),
        3: " ".join(words[:26]),
        4: "Few Words",
        5: " few\twORDS\n",
        6: "few words more",
        7: "É",
        8: "é",
        9: " ".join(long_doc_words),
        10: " ".join(long_doc_words[900:]),
        **{20 + n: " ".join(words[100 + 12 * n : 200 + 12 * n]) for n in range(12)},
        **EDGE_CASE_TEXTS,
    }
    # Variants above and below the threshold share LSH buckets; many don't match the bucket centre.
    rng = random.Random(2)
    shared_prefix = random_text(3, 60)
    for doc_id in range(100, 400):
        tail = random_text(rng.randrange(60), 30).split()[: rng.randint(5, 30)]
        texts[doc_id] = " ".join(
            [shared_prefix, *tail, random_text(doc_id, rng.randint(8, 14))]
        )
    expected = reference_groups(texts)
    assert [expected[doc_id][1] for doc_id in (2, 3, 5, 8, 10, 31)] == [
        1,
        3,
        4,
        8,
        9,
        20,
    ]
    assert actual_groups(corpus(spark, rows_with_edge_case_ids(texts))) == expected


def test_empty_input_returns_no_rows(spark):
    assert actual_groups(corpus(spark, [])) == {}
