"""Test count-only Viterbi against the unigram models in `tokenizers` and `sentencepiece`."""

import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from cartlode.llm.corpus import resolve_tokenizer_path
from cartlode.llm.token_counts import PieceCounter, with_token_counts
from tests.llm.samples import collect_and_check_passthrough, documents, random_text

# Appended to a SentencePiece model file, this sets `trainer_spec.model_type` to UNIGRAM.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abé日", max_size=20),
    st.booleans(),
)
def test_tie_breaking_and_unknown_character_handling_match_tokenizers(
    scores, text, byte_fallback
):
    vocabulary = [("<unk>", 0.0), *scores.items(), *BYTE_PIECES]
    expected = Unigram(vocabulary, 0, byte_fallback).tokenize(text)
    assert PieceCounter(scores, byte_fallback).count(text) == len(expected)


def test_tie_breaking_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0, "c": -9.0}
    assert PieceCounter(scores, False).count("abcd") == 3


def test_document_token_counts_match_tokenizers(spark, model_file, data_root):
    model = SentencePieceProcessor(model_file=model_file)
    normal_piece_ids = range(3 + len(BYTE_PIECES), model.get_piece_size())
    scored_pieces = [
        (model.id_to_piece(n), model.get_score(n)) for n in normal_piece_ids
    ]
    unigram = Unigram([("<unk>", 0.0), *BYTE_PIECES, *scored_pieces], 0, True)

    corpus_rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    texts = [None, "", " ", "  a   b ", "▁a▁ \tb\n", "🦩𝔘 日本語"]
    texts += ["x" * 50_000, random_text(1, 30_000)]
    rows = [
        *enumerate(texts + [row.text for row in corpus_rows]),
        (None, "a"),
        (None, "a"),
    ]
    actual = collect_and_check_passthrough(
        with_token_counts(documents(spark, rows), model_file)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_tokens == len(unigram.tokenize(model.normalize(row.text or "")))


def test_sentence_token_counts_match_sentencepiece(spark, model_file):
    with open(model_file, "rb") as file:
        unigram = SentencePieceProcessor(model_proto=file.read() + UNIGRAM_TRAINER_SPEC)
    rows = [(n, random_text(n, 40).capitalize() + ".") for n in range(200)]
    for row in with_token_counts(documents(spark, rows), model_file).collect():
        assert row.n_tokens == len(unigram.encode(row.text))


def test_document_token_counts_match_sentencepiece_without_precision_loss(
    spark, model_file, data_root, tmp_path
):
    # Runs of spaces score -1e9 in this model, so float32 sums lose all other scores to rounding.
    original_score, patched_score = (
        b"\x15" + struct.pack("<f", score) for score in (-1e9, -40_000)
    )
    model_proto = (
        Path(model_file).read_bytes().replace(original_score, patched_score)
        + UNIGRAM_TRAINER_SPEC
    )
    (tmp_path / "unigram.model").write_bytes(model_proto)
    unigram = SentencePieceProcessor(model_proto=model_proto)
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for row in with_token_counts(docs_df, str(tmp_path / "unigram.model")).collect():
        assert row.n_tokens == len(unigram.encode(row.text))


def test_handles_empty_input(spark, model_file):
    assert with_token_counts(documents(spark, []), model_file).collect() == []
