"""Test the rule cascade, and check quality metrics against a pure Python reference.

The low-quality texts are synthetic.
"""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true

from martwright.llm import quality_rules
from martwright.llm.quality_rules import Rule, apply_quality_rules, rank_rules
from tests.builders import collect_by_key, collect_sorted
from tests.llm.samples import LEXICON, EDGE_CASE_TEXTS, corpus, random_text, split_words

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, w in enumerate(windows)
        if counts[w] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_random_and_edge_case_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a b ",
        "😀#",
        "\n",
        " \n",
        "\r\n",
        "\u00a0<",
    ]
    texts = {
        n: "".join(rng.choices(fragments, k=n)) for n in range(150)
    } | EDGE_CASE_TEXTS
    texts |= {
        200: "a " * 8,
        201: "a " * 9,
        202: f"{random_text(0, 40_000)} {random_text(0, 100)}",
    }
    result_df = apply_quality_rules(
        corpus(spark, texts), quality_rules.BASE_RULES, METRIC_COLUMNS
    )
    assert collect_by_key(result_df, "doc_id", *METRIC_COLUMNS) == {
        n: reference_metrics(t) for n, t in texts.items()
    }


def test_each_rule_rejects_violations_and_rows_are_evaluated_independently(spark):
    words = random_text(1, 100).split()
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:40]),
        "word_length": " ".join(word * 3 for word in words),
        "symbols": "$$ ".join(words),
        "duplicate_lines": " ".join(words) + "\nmenu" * 5,
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "few_distinct_words": " ".join(random.Random(0).choices(LEXICON[:9], k=200)),
    }
    rows = [*enumerate(failing_texts.values()), *[(None, " ".join(words[:20]))] * 2]
    result_df = apply_quality_rules(corpus(spark, rows), sample_documents=5)
    assert collect_sorted(result_df) == [(None, True, None)] * 2 + [
        (n, False, r) for n, r in enumerate(failing_texts)
    ]


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    outcomes = {(True, True, False, False): 50, (False, False, True, False): 10}
    assert rank_rules([2, 1, 5, 1], outcomes) == [1, 2, 3, 0]
    assert rank_rules([1, 1], {}) == [0, 1]


def test_rule_evaluation_short_circuits_after_first_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "_planned", lambda sample_df, predicates: [1, 0])
    rules = [
        Rule("fragile", lambda m: assert_true(m["n_words"] > 0).isNotNull()),
        Rule("empty", lambda m: m["n_words"] == 0),
    ]
    result_df = apply_quality_rules(corpus(spark, {1: "", 2: "word"}), rules)
    assert collect_by_key(result_df, "doc_id", "failed_rule") == {1: "empty", 2: None}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus(spark, []), quality_rules.BASE_RULES).count() == 0


def test_corpus_job_agrees_with_quality_labels(spark, small_tables):
    labels_df = spark.read.parquet(f"{small_tables}/labels.parquet")
    result_df = quality_rules.quality_rule_verdicts(spark, small_tables).join(
        labels_df, "doc_id"
    )
    outcomes = Counter(
        collect_sorted(result_df.select("base_failed", "quality", "kept"))
    )
    assert (
        not outcomes[True, 0, True]
        + outcomes[True, 1, True]
        + outcomes[False, 1, False]
    )
    assert outcomes[False, 0, False] > 10 * outcomes[False, 0, True]
