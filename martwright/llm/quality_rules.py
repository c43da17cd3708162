"""Heuristic quality rules, evaluated as a cascade that short-circuits on the first failure.

Each rule's cost and rejections are measured on a sample. Rules are then ordered greedily by how
many of the remaining documents they reject per second. The order affects the amount of computation
and which failure is reported, but never which documents are kept. Rules are plain column
expressions and require no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    WORD_PATTERN,
    let,
    read_table,
    text_or_empty,
    window_starts,
)
from martwright.staging import staged

REPEAT_WORDS = 8
SAMPLE_DOCUMENTS = 2000
Metrics = Mapping[str, Column]


def _count_duplicates(items: Column) -> Column:
    """Count the elements of `items` that duplicate an earlier element."""
    return let(items, lambda array: size(array) - size(array_distinct(array)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    starts = window_starts(size(words), REPEAT_WORDS)

    def get_ngram_words(start: Column, stride: int = 1) -> list[Column]:
        # Inside a lambda, `slice` would copy the whole word array for every n-gram.
        return [
            element_at(words, start + offset)
            for offset in range(0, REPEAT_WORDS, stride)
        ]

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram_words(start)).alias("text"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(
                next_text
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(repeated_starts, index - 1), lit(REPEAT_WORDS))

        return aggregate(
            transform(repeated_starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    # Hash every other word first: most texts have no matching n-grams even then and can skip the sort.
    may_repeat = (
        _count_duplicates(
            transform(starts, lambda start: xxhash64(*get_ngram_words(start, 2)))
        )
        > 0
    )
    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return when(may_repeat, exact_count).otherwise(0)


def compute_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules. Each is evaluated only where it is used."""
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": _count_duplicates(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": regexp_count(text, lit(WORD_PATTERN + r"[^\n]*")),
        "n_distinct_words": size(array_distinct(words)),
        "n_letter_words": size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
    }


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Metrics], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"]),
    ),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 70 * m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_capital_runs"] > 40 * m["n_words"]),
    Rule("few_distinct_words", lambda m: m["n_distinct_words"] < sqrt(m["n_words"])),
)


def rank_rules(
    costs: Sequence[float], outcome_counts: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Return rule indices ordered greedily by additional rejections per unit cost.

    `outcome_counts` maps each combination of per-rule failure flags to its document count. Ties go
    to the cheaper rule, then to the one listed first.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections = {
            i: sum(count for fails, count in outcome_counts.items() if fails[i])
            for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejections[i] / costs[i], costs[i]))
        order.append(best)
        remaining.remove(best)
        outcome_counts = {
            fails: count for fails, count in outcome_counts.items() if not fails[best]
        }
    return order


def _time_predicate(sample_df: DataFrame, predicate: Column) -> float:
    agg_df = sample_df.agg(
        count_if(predicate), F.sum(octet_length("text") + size("words"))
    )
    start_time = perf_counter()
    agg_df.first()
    return perf_counter() - start_time


def _planned(sample_df: DataFrame, predicates: list[Column]) -> list[int]:
    with staged(sample_df) as staged_df:
        outcome_counts = {
            tuple(row[:-1]): row[-1]
            for row in staged_df.groupBy(*predicates).count().collect()
        }
        scan_time = min(_time_predicate(staged_df, lit(True)) for _ in range(2))
        # Floor each cost at 5% of the scan time, since faster rules are lost in timing noise.
        costs = [
            max(_time_predicate(staged_df, predicate) - scan_time, scan_time / 20)
            for predicate in predicates
        ]
    return rank_rules(costs, outcome_counts)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return doc_id, the metrics named in `report`, kept and the first failed_rule for each row.

    Rules are ordered using a sample of about `sample_documents` rows, then applied to the full text
    of every row. Null text is treated as empty, and is therefore too short. Rows are evaluated
    independently, so null and duplicate ids are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    metric_exprs = compute_text_metrics(col("text"), col("words"))
    metric_exprs = {name: expr.cast("long") for name, expr in metric_exprs.items()}

    def with_metrics(df: DataFrame) -> DataFrame:
        texts_df = df.select("doc_id", text_or_empty())
        words_df = texts_df.withColumn(
            "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
        )
        return words_df.withColumns({name: metric_exprs[name] for name in report})

    metrics = metric_exprs | {name: col(name) for name in report}
    predicates = [rule.rejects(metrics) for rule in rules]
    sample_fraction = min(1.0, sample_documents / max(docs.count(), 1))
    rule_order = _planned(
        with_metrics(docs.sample(fraction=sample_fraction, seed=0)), predicates
    )
    failures = (when(predicates[i], rules[i].name) for i in rule_order)
    first_failure = coalesce(*failures, lit(None).cast("string"))
    evaluated_df = with_metrics(docs).withColumn("failed_rule", first_failure)
    return evaluated_df.select(
        "doc_id", *report, isnull("failed_rule").alias("kept"), "failed_rule"
    )


def quality_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it is kept."""
    report = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = apply_quality_rules(
        read_table(spark, corpus_dir, "documents"), report=report
    )
    base_failed = greatest(*(rule.rejects(evaluated_df) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )
