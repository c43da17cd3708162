"""Test that packing preserves all tokens, respects capacity and pairs large pieces optimally."""

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from martwright.llm import packing
from martwright.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_lengths,
    pack_pieces,
)
from martwright.llm.tokenizing import load_word_bpe
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    rows_with_edge_case_ids,
)


def max_pair_count(lengths: list[int], capacity: int) -> int:
    if len(lengths) < 2:
        return 0
    first, *rest = lengths
    pair_counts = [
        1 + max_pair_count(rest[:i] + rest[i + 1 :], capacity)
        for i, other in enumerate(rest)
        if first + other <= capacity
    ]
    return max([max_pair_count(rest, capacity), *pair_counts])


@given(st.lists(st.integers(11, 30), max_size=8))
def test_greedy_pairing_of_large_pieces_is_a_maximum_matching(lengths):
    bins, _ = pack_lengths(lengths, 30)
    assert len(set(bins)) == len(lengths) - max_pair_count(lengths, 30)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_bins_are_contiguous_and_within_capacity(lengths):
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(zip(*pack_lengths(lengths, 30), lengths)):
        assert offset == bin_sizes[bin_id] and offset + length <= 30
        bin_sizes[bin_id] += length


def test_small_piece_is_placed_in_best_fit_bin():
    assert pack_lengths([22, 14, 12, 4, 8], 30) == ([0, 1, 1, 1, 0], [0, 0, 14, 26, 22])


def test_sequences_contain_all_documents_split_only_at_capacity(spark, plain_ids):
    texts = {n: random_text(n, 30 - n % 30) for n in range(90)} | EDGE_CASE_TEXTS
    texts |= {100: "a " * 63, 101: "a " * 64, 102: random_text(0, 10_000)}
    pieces_df = split_into_pieces(
        corpus(spark, rows_with_edge_case_ids(texts)), load_word_bpe(spark), 64
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", lit("extra")), 64, group_pieces=250
    )
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == 64 * row.piece == len(tokens_by_doc[row.doc_id])
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        assert len(ids) <= 64
        tokens_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert tokens_by_doc == {
        doc_id: plain_ids(text) + [0] for doc_id, text in texts.items()
    }
    assert sum(map(len, sequences.values())) == 4 * sum(
        map(len, tokens_by_doc.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(split_into_pieces(corpus(spark, []), load_word_bpe(spark))).count()
        == 0
    )


def test_corpus_job_packing_efficiency_exceeds_99_percent(spark, small_tables):
    plan_df = packing.packing_plan(spark, small_tables)
    num_tokens, num_sequences = plan_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens > 0.99 * num_sequences * packing.CAPACITY
