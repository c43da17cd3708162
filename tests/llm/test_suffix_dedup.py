"""Test substring deduplication against a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.suffix_dedup import remove_repeats, repeated_passage_removal
from martwright.llm.suffixes import multikey_argsort
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    rows_with_edge_case_ids,
)


def reference_suffix_dedup(texts: dict, length: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
    return results


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_argsort_sorts_lexicographically(rows):
    strings = np.repeat(np.array(rows, np.uint8).reshape(-1, 3), 8, axis=1)
    order = multikey_argsort(strings)
    assert sorted(order) == list(range(len(rows)))
    assert strings[order].tolist() == sorted(strings.tolist())


def test_handles_duplicates_overlaps_and_minimum_length_boundary(spark):
    passage = random_text(0, 60)
    letters = "".join(random.Random(1).choices("abcdefgh", k=200))
    texts = {
        -5: f"{random_text(1, 30)} {passage}",
        2: f"{passage} {random_text(2, 20_000)} {passage}",
        3: letters,
        4: f"<{letters[:100]}>{letters[101:]}",
        5: "z" * 5000,
        6: "too short to count",
        7: "too short to count",
        8: letters[:60],
        9: letters[60:120],
        **EDGE_CASE_TEXTS,
    }
    actual = collect_by_key(
        remove_repeats(corpus(spark, rows_with_edge_case_ids(texts))),
        "doc_id",
        "removed",
        "kept",
    )
    assert actual == reference_suffix_dedup(texts, 100)
    assert (actual[4][0], actual[5], actual[9][0]) == (
        [(1, 101)],
        ([(1, 5000)], b"z"),
        [],
    )


@pytest.mark.parametrize("length, buckets_per_pass", [(24, 1000), (40, 12)])
def test_removes_duplicate_windows_across_buckets_and_passes(
    spark, length, buckets_per_pass
):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("ab\0", k=rng.randint(3, 30))) for _ in range(7)]
    texts = {n: "".join(rng.choices(phrases, k=rng.randint(0, 14))) for n in range(90)}
    deduped_df = remove_repeats(corpus(spark, texts), length, 48, buckets_per_pass)
    assert collect_by_key(
        deduped_df, "doc_id", "removed", "kept"
    ) == reference_suffix_dedup(texts, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).count() == 0


def test_corpus_job_reports_byte_and_span_counts(spark, small_tables):
    texts = collect_by_key(
        spark.read.parquet(f"{small_tables}/documents.parquet"), "doc_id", "text"
    )
    report_df = repeated_passage_removal(spark, small_tables)
    assert collect_by_key(
        report_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in reference_suffix_dedup(texts, 100).items()
        for size in [len(texts[doc_id].encode())]
    }
