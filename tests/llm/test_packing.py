"""Tests for tokenizing documents into pieces and packing them into sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlode.llm.corpus import resolve_tokenizer_path
from cartlode.llm.packing import pack_pieces, plan_packing, assemble_sequences
from cartlode.llm.pieces import TOKEN_ID_DTYPE, tokenize_into_pieces
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*"at7'.| \n\x1c\xa0\x85\u2003é×日", "'s", "  ", "<|endoftext|>"]


def decode_token_ids(row):
    return np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_brute_force(lengths):
    ranks, loads = defaultdict(list), defaultdict(int)
    for placement in plan_packing(Counter(lengths), 24):
        for index in range(placement.n_pieces):
            sequence_id, slot = divmod(index, placement.per_sequence)
            sequence_id += placement.first_sequence
            assert loads[sequence_id] == placement.offset + slot * placement.length
            loads[sequence_id] += placement.length
            ranks[placement.length].append(placement.first_rank + index)
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}
    assert Counter(loads.values()) == brute_force.packing(lengths, 24)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 700) for length in range(1, 1025)}
    assert len(plan_packing(histogram, 1024)) < 10_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_tokenizer_output(spark, name):
    rng = np.random.default_rng(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        None,
        "",
        random_text(1, 20_000),
        *(" a" * n for n in (14, 15, 16, 31, 32)),
    ]
    texts += ["".join(rng.choice(EDGE_CASE_FRAGMENTS, 30)) for _ in range(300)]
    pieces_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)), resolve_tokenizer_path(name), 16, 2
    )
    tokens_by_doc = defaultdict(list)
    n_pieces = Counter()
    for row in pieces_df.orderBy("doc_id", "piece").collect():
        assert (row.piece, row.start) == (
            n_pieces[row.doc_id],
            len(tokens_by_doc[row.doc_id]),
        )
        assert len(decode_token_ids(row)) == row.length
        assert row.length in ([16] if row.piece else range(1, 17))
        tokens_by_doc[row.doc_id] += decode_token_ids(row)
        n_pieces[row.doc_id] += 1
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_assembled_sequences_contain_every_piece_at_its_offset(spark, many_partitions):
    rows = (
        [(n, random_text(n, n % 40)) for n in range(100)]
        + [(7, "again")] * 50
        + [(None, None)] * 2
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json"), 64, 2
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).withColumn("offset", F.lit("stale")), 64
    )
    packed_rows = collect_and_check_passthrough(packed_df)
    sequences = {r.sequence_id: r for r in assemble_sequences(packed_df).collect()}
    assert (
        len({(row.sequence_id, row.offset) for row in packed_rows})
        == len(packed_rows)
        == pieces_df.count()
    )
    for row in packed_rows:
        assert decode_token_ids(sequences[row.sequence_id])[
            row.offset : row.offset + row.length
        ] == decode_token_ids(row)
    length_histogram = Counter(
        len(decode_token_ids(sequence)) for sequence in sequences.values()
    )
    assert length_histogram == brute_force.packing(
        [row.length for row in packed_rows], 64
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 64, 2
    )
    assert assemble_sequences(pack_pieces(pieces_df, 64)).collect() == []
    rows = [(1, 0, 65), (2, 0, None), (3, 0, 0), (4, 0, 64)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(rows, "doc_id long, piece int, length long"), 64
        )
