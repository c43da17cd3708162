"""Pipeline that turns a raw corpus into packed training sequences.

The corpus directory contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage
reads the previous stage's output, and all but the last preserve the schema of `documents`.

Every stage processes texts without truncation and returns empty output for empty input. Columns
other than doc_id and text don't affect processing, may contain nulls and may have any name.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from martwright.llm.corpus import read_table
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.minmax_dedup import drop_near_duplicates
from martwright.llm.neighbour_quality import (
    filter_by_quality_score,
    read_training_labels,
)
from martwright.llm.packing import split_into_pieces, pack_pieces
from martwright.llm.secrets import redact_secrets
from martwright.llm.tokenizing import load_word_bpe
from martwright.session import build_session, overridden
from martwright.staging import SHUFFLE_CLEANUP_SETTINGS, resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the nearest-neighbour classifier rejects.

    Texts that are null or have no words are dropped; scores equal to the threshold are kept. If
    there are no labels, all other texts are kept. Each row is scored independently, including rows
    with null or duplicate ids.
    """
    return filter_by_quality_score(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts that are null or have no words never count as duplicates and are kept. Rows with a null
    doc_id are dropped. For a duplicate doc_id, only the row whose text sorts last is considered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts are kept, and null and empty items match nothing. Null and duplicate ids
    are handled as in `deduplicate`.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` for the texts that changed.

    No rows are dropped, regardless of id. Rows without secrets, including null texts, are unchanged.
    """
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into sequences of 2,048 tokens.

    A null or empty text yields one piece containing only the end token. Pieces of equal length are
    packed in id order. Null and duplicate ids are handled as in `deduplicate`.
    """
    pieces = split_into_pieces(docs, load_word_bpe(spark))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each to a directory named after it, and return the final output."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed sequences."
    )
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
