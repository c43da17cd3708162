"""Executor-side text tokenization using the `tokenizers` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from martwright.llm.arrays import (
    list_array,
    sum_segments,
    lookup_word_indices,
    split_words,
)

WORD_BPE_FILE = "word_bpe_49k.json"
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 256
SEPARATOR = "\n"


class _TextEncoder:
    """Encodes each full text with a single tokenizer call."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()), size=len(texts)
        )


class _WordEncoder(_TextEncoder):
    """Caches token ids per word and calls the tokenizer only for cache misses."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # Words contain no whitespace, so a newline can delimit each word's token ids.
        self._tokenizer.add_special_tokens([AddedToken(SEPARATOR, normalized=False)])
        self._separator = self._tokenizer.token_to_id(SEPARATOR)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_new(self, words: list[str]) -> pa.ListArray:
        word_batches = (
            SEPARATOR.join(words[start : start + WORDS_PER_CALL]) + SEPARATOR
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._ids, word_batches)), np.uint32
        )
        is_separator = token_ids == self._separator
        return list_array(
            token_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:num_retained],
                self._word_ids[:num_retained],
            )
        words = split_words(texts)
        cache_indices = lookup_word_indices(self._words, words.distinct)
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encode_new(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        ids_per_word = self._word_ids.take(cache_indices[words.codes])
        lengths = sum_segments(ids_per_word.value_lengths().to_numpy(), words.counts)
        return list_array(ids_per_word.flatten().to_numpy(), lengths)


class BroadcastTokenizer:
    """A tokenizer loaded from a file on the driver and broadcast to the executors.

    Set `by_word` only for a tokenizer that drops whitespace and never merges across it. The token
    ids are then identical, but each distinct word is encoded once per worker.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        self._encoder_type = _WordEncoder if by_word else _TextEncoder
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts."""
        # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = self._encoder_type(state["definition"])
        encoded = state["encoder"].encode(texts)
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        return (
            np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id),
            lengths + 1,
        )


def load_word_bpe(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BroadcastTokenizer:
    """Load the lowercasing word-level BPE tokenizer from `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BroadcastTokenizer(spark, os.path.join(folder, WORD_BPE_FILE), by_word=True)
