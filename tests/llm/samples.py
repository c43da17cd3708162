"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi nu ré sto vy zu qua pri tho wen".split()
LEXICON = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    bit block bucket count digest ids kept key length node offset row score set shard spans start
    template tokens training words
""".split()
EDGE_CASE_TEXTS = {
    9001: None,
    9002: "",
    9003: " \t\n",
    9004: "😀 Ünï\u00a0cödé\x00 İ\x0bend",
}


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(LEXICON, k=num_words))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def corpus(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, adding all `CONFLICTING_COLUMNS`."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def rows_with_edge_case_ids(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return rows that reduce to `texts` after deduplicating and dropping null ids.

    Adds an exact duplicate, a duplicate id with null text, and a row with a null id.
    """
    doc_id, text = next(iter(texts.items()))
    return [(doc_id, None), *reversed(texts.items()), (doc_id, text), (None, text)]
