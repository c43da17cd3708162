"""Test that token ids round-trip through Arrow files unchanged."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martwright.llm import tokenizing
from martwright.llm.token_files import (
    TokenSequences,
    TokenShard,
    read_token_files,
    write_token_files,
)
from martwright.llm.tokenizing import BroadcastTokenizer, load_word_bpe
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    rows_with_edge_case_ids,
)

TEXTS = (
    {-1: random_text(0, 7)}
    | {n: random_text(n, n) for n in range(40)}
    | {77: random_text(1, 20_000)}
    | EDGE_CASE_TEXTS
)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    docs_df = corpus(spark, rows_with_edge_case_ids(TEXTS))
    manifest_df = write_token_files(
        docs_df, load_word_bpe(spark), str(output_dir), 2, 32, batch_sequences=5
    )
    return output_dir, manifest_df.orderBy("first_sequence").collect()


def test_per_word_encoding_matches_full_text_encoding(spark, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    fragments = [
        *" \n\t\x0b\x1c\x85\u00a0\u0301'.7ΣİßÉ中😀\0",
        "'ll",
        "It",
        "<|endoftext|>",
        "e",
    ]
    rng = random.Random(0)
    tokenizer = load_word_bpe(spark)
    for _ in range(10):
        texts = ["".join(rng.choices(fragments, k=size)) for size in range(60)]
        ids, lengths = tokenizer.encode(pa.array(texts), 2)
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
            plain_ids(text) + [2] for text in texts
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "two  words\n\n here"
    ids, _ = BroadcastTokenizer(spark, path).encode(pa.array([text, ""]), 0)
    assert ids.tolist() == Tokenizer.from_file(path).encode(text).ids + [0, 0]


def test_reads_documents_in_order_and_ignores_orphan_files(spark, written, plain_ids):
    output_dir, _ = written
    (output_dir / "shards" / "failed attempt.arrow").write_bytes(b"torn")
    expected, start = {}, 0
    for doc_id in sorted(TEXTS):
        ids = np.array(plain_ids(TEXTS[doc_id]) + [2], "<u4")
        expected[doc_id], start = (start, len(ids), ids.tobytes()), start + len(ids)
    tokens_df = read_token_files(spark, str(output_dir))
    assert collect_by_key(tokens_df, "doc_id", "start", "n_tokens", "ids") == expected


def test_sequence_reads_are_zero_copy(written, plain_ids):
    output_dir, manifest = written
    token_stream = [
        n for doc_id in sorted(TEXTS) for n in plain_ids(TEXTS[doc_id]) + [2]
    ]
    assert len(manifest) > 1
    for entry in manifest:
        shard_tokens = token_stream[
            entry.first_token : entry.first_token + entry.n_tokens
        ]
        with TokenShard((output_dir / "shards" / entry.file).as_uri()) as shard:
            assert len(shard) == entry.n_sequences
            for index in reversed(range(len(shard))):
                allocated_before = pa.total_allocated_bytes()
                ids, mask = shard.sequence(index)
                assert (
                    pa.total_allocated_bytes() <= allocated_before
                    and not ids.flags.owndata
                )
                assert len(ids) == len(mask) == 32
                assert (
                    ids[mask.to_pylist()].tolist()
                    == shard_tokens[32 * index : 32 * index + 32]
                )


def test_loader_supports_random_access_across_shards(written, plain_ids):
    output_dir, manifest = written
    with TokenSequences(output_dir.as_uri(), most_open=1) as sequences:
        count = len(sequences)
        samples = {
            n: sequences[n] for n in random.Random(0).sample(range(count), count)
        }
        assert sequences[-1][0].tolist() == samples[count - 1][0].tolist()
        with pytest.raises(IndexError):
            sequences[count]
    assert count == sum(entry.n_sequences for entry in manifest)
    assert not any(ids.flags.owndata for ids, _ in samples.values())
    token_stream = [
        n for ids, mask in map(samples.get, range(count)) for n in ids[mask.to_pylist()]
    ]
    assert token_stream == [
        n for doc_id in sorted(TEXTS) for n in plain_ids(TEXTS[doc_id]) + [2]
    ]


def test_shard_count_scales_with_corpus_size(spark, tmp_path):
    docs_df = corpus(spark, dict.fromkeys(range(60), ""))
    manifest_df = write_token_files(
        docs_df, load_word_bpe(spark), str(tmp_path), shard_documents=10
    )
    assert manifest_df.count() == 6
    start_offsets = collect_by_key(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    )
    assert start_offsets == {doc_id: doc_id for doc_id in range(60)}


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_files(
            corpus(spark, []), load_word_bpe(spark), str(tmp_path)
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert len(TokenSequences(tmp_path.as_uri())) == 0
