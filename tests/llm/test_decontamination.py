"""Tests for benchmark contamination detection. The questions are synthetic."""

import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    rows_with_edge_case_ids,
)

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the old market and {b} walks 7 {unit} to the river, so how much "
    "farther does {a} walk than {b} if both then add {n} more?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Mara", b="Tobin", n="12", unit="miles")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "why is the sky blue"),
    (3, "2 + 2"),
    (4, None),
    (5, ""),
]


@pytest.fixture
def items(spark):
    rows = [(*item, "extra") for item in [*BENCHMARK_ITEMS, (None, random_text(9, 20))]]
    return spark.createDataFrame(rows, "item_id long, text string, tokens string")


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_detects_copies_and_consistent_variants(
    spark, items, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    texts = {
        1: f"{random_text(1, 30_000)} {BENCHMARK_ITEM}",
        2: BENCHMARK_ITEM.upper().replace(",", " --\n"),
        3: QUESTION_TEMPLATE.format(a="Élise", b="Ravi", n="1,250.5", unit="km"),
        4: QUESTION_TEMPLATE.format(a="Ravi", b="Ravi", n="3", unit="km"),
        5: BENCHMARK_ITEM.replace("Mara", "Ann", 1)
        .replace("Tobin", "Lee")
        .replace("miles", "km"),
        6: " ".join(BENCHMARK_ITEM.split()[2:17]),
        7: " ".join(BENCHMARK_ITEM.split()[4:13]),
        8: "and why is the sky blue, she asked",
        9: "5 + 6 and why is the sky grey",
        10: random_text(9, 20),
        **EDGE_CASE_TEXTS,
    }
    leaks_df = find_leaks(corpus(spark, rows_with_edge_case_ids(texts)), items)
    assert collect_by_key(
        leaks_df, "doc_id", "item_id", "covered_tokens", "reparameterised"
    ) == {
        1: (1, 31, False),
        2: (1, 31, False),
        3: (1, 31, True),
        6: (1, 15, False),
        8: (2, 5, False),
        10: (None, 20, False),
    }


def test_number_matches_one_template_slot_in_any_format(spark, items):
    numbers = [
        "3/4",
        "10:30",
        "twenty-five",
        "Two Hundred six",
        "2.5 million",
        "sixteen",
    ]
    non_numbers = ["tenant", "two-way", "one, two"]
    texts = [
        QUESTION_TEMPLATE.format(a="Ann", b="Lee", n=n, unit="km")
        for n in numbers + non_numbers
    ]
    inconsistent_text = texts[2].replace("twenty-five", "twenty-six", 1)
    leaks_df = find_leaks(corpus(spark, enumerate([*texts, inconsistent_text])), items)
    covered_tokens = collect_by_key(leaks_df, "doc_id", "covered_tokens")
    assert [n for n in sorted(covered_tokens) if covered_tokens[n] == 31] == list(
        range(len(numbers))
    )
    assert len(texts) not in covered_tokens


def test_preserves_clean_document_columns_and_handles_empty_tables(spark, items):
    docs_df = corpus(spark, {1: BENCHMARK_ITEM, 2: random_text(2, 50), 3: None})
    clean_df = drop_contaminated(docs_df, items)
    assert (clean_df.columns, collect_by_key(clean_df, "doc_id", "key")) == (
        docs_df.columns,
        {2: "extra", 3: "extra"},
    )
    assert find_leaks(docs_df, items.limit(0)).count() == 0
    assert find_leaks(corpus(spark, []), items).count() == 0


def test_corpus_job_flags_only_documents_containing_benchmark_items(
    spark, small_tables
):
    texts = collect_by_key(
        spark.read.parquet(f"{small_tables}/documents.parquet"), "doc_id", "text"
    )
    item_texts = collect_by_key(
        spark.read.parquet(f"{small_tables}/benchmark.parquet"), "item_id", "text"
    )
    assert collect_by_key(
        benchmark_contamination(spark, small_tables), "doc_id", "contaminated"
    ) == {
        doc_id: any(item.upper() in text.upper() for item in item_texts.values())
        for doc_id, text in texts.items()
    }
