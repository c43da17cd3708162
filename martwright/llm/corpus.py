"""Corpus readers and column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from martwright.operators.dedupe import top_row
from martwright.session import apply_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per doc_id, as required by cross-document operators.

    Rows with a null doc_id are dropped because they cannot be referenced. Among rows that share a
    doc_id, the one whose text sorts last is kept. Texts are shuffled only if there are duplicate
    ids.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    return top_row(rows, "doc_id", desc("row.text"), to_json("row")).select("row.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text) via `deduplicate_by_id`, replacing null text with an empty string."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text_or_empty()))


def is_held_out(num_folds: int) -> Column:
    """Return whether the row's doc_id hashes to the fold held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def window_starts(length: Column, width: Column | int) -> Column:
    """Return the 1-based start positions of sliding windows of `width` over `length` items."""
    starts = sequence(lit(1), length - width + 1)
    return when(length >= width, starts).otherwise(array().cast("array<int>"))
