"""Build a frequency-ranked vocabulary and encode documents as blocks of token ids.

Assigning ids by descending count has two benefits. Frequent words get small ids, which pack into
few bytes. A word's count is also a step function of its id, compact enough to fit in every task's
memory regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from martwright.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    pack,
    lookup_word_indices,
    iter_rows,
    split_words,
    iter_text_chunks,
    unpack,
)
from martwright.operators.joins import lookup
from martwright.operators.running import with_row_number
from martwright.staging import Workspace

START, UNKNOWN, FIRST_WORD = 0, 1, 2
# Words are never empty, so the empty string is a safe end-of-text token.
END_TOKEN = ""
# Limits on the number and byte length of broadcast words; all other words are resolved by a join.
HEAD_WORDS, HEAD_WORD_BYTES = 1 << 19, 32
LISTED_IDS = 1 << 18


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into ASCII-lowercased words, appending END_TOKEN to each text."""
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, np.cumsum(words.counts), len(words.distinct)),
        words.counts + 1,
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return (word, count, id) for every distinct token in the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            yield pa.record_batch(
                [tokens.distinct, np.bincount(tokens.codes)], ["word", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ranked = with_row_number(counts, [], [desc("count"), "word"])
    return ranked.select("word", "count", (col("place") - 1 + FIRST_WORD).alias("id"))


@dataclass(frozen=True)
class WordCountHistogram:
    """Distinct word counts in descending order, and the number of words with each count."""

    counts: np.ndarray
    words: np.ndarray

    @property
    def distinct(self) -> int:
        return int(self.words.sum())

    @property
    def total(self) -> int:
        return int(self.counts @ self.words)

    @cached_property
    def _steps(self) -> np.ndarray:
        return FIRST_WORD + lengths_to_offsets(self.words)

    @cached_property
    def _listed(self) -> np.ndarray:
        """Lookup table of counts for the lowest ids, which avoids a binary search for most tokens."""
        widths = np.diff(self._steps.clip(max=LISTED_IDS), prepend=0)
        return np.repeat(np.append(0, self.counts), widths)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the word count for each id, or 0 for START and UNKNOWN."""
        counts = self._listed.take(ids, mode="clip")
        tail_indices = np.flatnonzero(ids >= LISTED_IDS)
        counts[tail_indices] = self.counts[
            np.searchsorted(self._steps, ids[tail_indices], "right") - 1
        ]
        return counts


def collect_count_histogram(vocabulary: DataFrame) -> WordCountHistogram:
    """Collect the word count histogram to the driver.

    N tokens have fewer than sqrt(2 N) distinct counts, which bounds the size of the result.
    """
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    return WordCountHistogram(
        histogram["count"].to_numpy(), histogram["words"].to_numpy()
    )


class Block(NamedTuple):
    """A batch of documents: their doc_ids, token counts, training flags and flattened token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    ids: np.ndarray

    def ngrams(self, order: int) -> np.ndarray:
        """Return the n-gram ending at each token, left-padded with START, one row per position."""
        grams = np.empty((order, len(self.ids)), np.int64)
        grams[-1] = self.ids
        for position in reversed(range(order - 1)):
            grams[position, 1:] = grams[position + 1, :-1]
            grams[position, lengths_to_offsets(self.lengths)[:-1]] = START
        return grams


def encode_blocks(
    texts: DataFrame,
    vocabulary: DataFrame,
    workspace: Workspace,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Encode and store `texts` (doc_id, text, training) as packed rows for `iter_blocks`.

    A token in the broadcast head of the vocabulary is encoded as twice its id. Any other token is
    encoded as an odd number that indexes its block's list of rare words. Only those lists are
    joined to the vocabulary.
    """
    in_head = (col("id") < FIRST_WORD + head_words) & (
        octet_length("word") <= HEAD_WORD_BYTES
    )
    head_table = vocabulary.filter(in_head).select("word", "id").toArrow()
    head_broadcast = texts.sparkSession.sparkContext.broadcast(
        (
            head_table["word"].combine_chunks().cast(pa.string()),
            head_table["id"].to_numpy(),
        )
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_ids = head_broadcast.value
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            head_indices = lookup_word_indices(known_words, tokens.distinct)
            is_rare = head_indices < 0
            tagged_ids = 2 * np.cumsum(is_rare) - 1
            tagged_ids[~is_rare] = 2 * known_ids[head_indices[~is_rare]]
            rare_words = tokens.distinct.filter(is_rare)
            documents = [
                np.array(chunk["doc_id"]),
                tokens.counts,
                np.array(chunk["training"]),
            ]
            yield pa.record_batch(
                {
                    "block": chunk["doc_id"][:1],
                    "documents": [pack(documents)],
                    "tokens": [pack([tagged_ids[tokens.codes]])],
                    "rare_words": pa.ListArray.from_arrays(
                        [0, len(rare_words)], rare_words
                    ),
                }
            )

    schema = "block long, documents binary, tokens binary, rare_words array<string>"
    unresolved_blocks = workspace.store(texts.mapInArrow(encode_partition, schema))
    head_broadcast.unpersist()
    unresolved_words = unresolved_blocks.select(
        "block", posexplode("rare_words").alias("place", "word")
    )
    sorted_entries = sort_array(collect_list(struct("place", "id")))
    rare_ids_by_block = (
        lookup(
            unresolved_words, vocabulary.filter(~in_head).select("word", "id"), "word"
        )
        .fillna({"id": UNKNOWN})
        .groupBy("block")
        .agg(sorted_entries["id"].alias("rare_ids"))
    )
    blocks = workspace.store(
        unresolved_blocks.drop("rare_words").join(rare_ids_by_block, "block", "left")
    )
    workspace.release(unresolved_blocks)
    return blocks


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Unpack each row produced by `encode_blocks` into a Block."""
    for row in iter_rows(batches):
        [tagged_ids] = unpack(row["tokens"], 1)
        ids = tagged_ids >> 1
        rare_indices = np.flatnonzero(tagged_ids & 1)
        ids[rare_indices] = np.array(row["rare_ids"] or [], np.int64)[ids[rare_indices]]
        doc_ids, lengths, training = unpack(row["documents"], 3)
        yield Block(doc_ids, lengths, training.astype(bool), ids)
