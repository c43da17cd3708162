"""Test the output of each pipeline stage. The texts, question and secret are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    rows_with_edge_case_ids,
)

QUESTION = random_text(999, 25)
CLEAN_TEXTS = {n: random_text(n, 150) for n in range(30)} | {
    30: random_text(30, 10_000)
}
LOW_QUALITY_TEXTS = {
    n: random_text(n, 150).upper().replace(" ", "!! ") for n in range(100, 130)
}


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows):
        labels = [(n, 1) for n in CLEAN_TEXTS] + [(n, 0) for n in LOW_QUALITY_TEXTS]
        tables = {
            "documents": corpus(spark, rows).withColumn(
                "n_chars", length("text").cast("long")
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                [(0, QUESTION)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    return run_pipeline


def test_only_clean_redacted_documents_are_packed(spark, run_on, tmp_path, plain_ids):
    duplicates = {200: CLEAN_TEXTS[1], 201: CLEAN_TEXTS[2] + " with an added ending"}
    contaminated_text = f"{random_text(300, 90)} {QUESTION}"
    secret_template = random_text(400, 90) + " token = {}"
    texts = (
        CLEAN_TEXTS
        | LOW_QUALITY_TEXTS
        | duplicates
        | {300: contaminated_text, 400: secret_template.format("made-up-test-key")}
    )
    packed_df = run_on(
        rows_with_edge_case_ids(
            texts | {n: EDGE_CASE_TEXTS[n] for n in (9001, 9002, 9003)}
        )
    )

    expected_ids = set(texts) | {None}
    dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [LOW_QUALITY_TEXTS, [*duplicates, None], [300], []]
    ):
        stage_df, expected_ids = spark.read.parquet(
            f"{tmp_path}/stages/{name}"
        ), expected_ids - set(dropped_ids)
        assert ({row.doc_id for row in stage_df.collect()}, stage_df.dtypes) == (
            expected_ids,
            dtypes,
        )

    expected_texts = CLEAN_TEXTS | {400: secret_template.format("[REDACTED]")}
    assert collect_by_key(stage_df, "doc_id", "n_chars") == {
        n: len(text) for n, text in expected_texts.items()
    }
    token_bytes = b"".join(
        row.ids for row in packed_df.orderBy("doc_id", "piece").collect()
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        token_id
        for text in expected_texts.values()
        for token_id in plain_ids(text) + [0]
    ]


def test_all_stages_handle_empty_corpus(run_on):
    assert run_on([]).count() == 0


EDGE_CASE_ROWS = {
    "clean": (1, CLEAN_TEXTS[1]),
    "repeated": (1, CLEAN_TEXTS[1]),
    "copy": (500, CLEAN_TEXTS[1]),
    "no id": (None, CLEAN_TEXTS[2]),
    "long": (30, CLEAN_TEXTS[30]),
    "null": (501, None),
    "empty": (502, ""),
    "leak": (503, QUESTION),
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Return a DataFrame of `EDGE_CASE_ROWS` with null metadata columns, and a source directory.

    The directory contains label and benchmark tables with duplicates and nulls.
    """
    source_dir = tmp_path_factory.mktemp("odd")
    labels = [(1, 1), (1, 1), (30, 1), (None, 0), (500, None)]
    items = [(0, QUESTION), (0, QUESTION), (1, None), (None, "")]
    tables = {
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{source_dir}/{name}.parquet")
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("int")}
    return corpus(spark, EDGE_CASE_ROWS.values()).withColumns(null_columns), str(
        source_dir
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", ["null", "empty"]),
        ("near_dedup", ["repeated", "no id", "copy"]),
        ("decontamination", ["repeated", "no id", "leak"]),
        ("secret_redaction", []),
    ],
)
def test_standalone_stage_drops_expected_rows_and_preserves_others(
    spark, odd_corpus, name, dropped
):
    docs_df, source_dir = odd_corpus
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, source_dir)
    extra_values = docs_df.first()[2:]
    expected = [
        (*row, *extra_values)
        for kind, row in EDGE_CASE_ROWS.items()
        if kind not in dropped
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_standalone_packing_includes_each_document_once_in_full(
    spark, odd_corpus, plain_ids
):
    token_counts_df = (
        corpus_pipeline.pack(spark, *odd_corpus).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(plain_ids(text)) + 1
        for doc_id, text in EDGE_CASE_ROWS.values()
        if doc_id
    }
