"""Document tokenization and splitting into pieces that fit in a training sequence."""

import codecs
import re
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartlode.kernels.blocks import Batches, lengths_to_offsets, concat_ranges
from cartlode.llm.frames import cache_per_worker, iter_text_blocks, sanitize_text
from cartlode.llm.word_memo import WordCache
from cartlode.llm.words import to_byte_buffer, from_byte_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents, append `eos_token_id` and split into pieces of up to `capacity` tokens.

    Only a document's first piece may be shorter than `capacity`. Each output row has `doc_id`,
    `piece` (zero-based), `start` (token offset in the document), `length`, and `token_ids` encoded
    as little-endian uint32. The ids match the output of `tokenizers` for `tokenizer_file` without
    adding special tokens. A null or empty text yields only `eos_token_id`. Rows are processed
    independently, so duplicate rows yield duplicate pieces and null ids stay null. Other columns
    are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(documents.sparkSession, _Encoder, tokenizer_json)

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            token_ids, offsets = get_encoder()(block["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
            yield _split_into_pieces(
                block["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text()).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": from_byte_buffer(
                token_ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


class _Encoder:
    """Encodes blocks of texts: per word for a plain byte-level tokenizer, otherwise per text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        self._is_boundary = _build_boundary_table(self._tokenizer)
        self._memo = WordCache(self._word_starts, self._encode_words, pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets (each text's start, then the end)."""
        encoded_words, word_offsets = self._memo(texts)
        data, byte_offsets = to_byte_buffer(encoded_words)
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[word_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if self._is_byte_level and _LATIN_WORD.fullmatch(word):
                # The word needs no splitting, and skipping pre-tokenization is three times as fast.
                byte_level_word, _ = codecs.charmap_decode(
                    word.encode(), "strict", _BYTE_TO_UNICODE
                )
                token_ids = [token.id for token in tokenize(byte_level_word)]
            else:
                token_ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            yield struct.pack(f"<{len(token_ids)}I", *token_ids)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data), bool)
        if self._is_byte_level:
            is_start[1:] = self._is_boundary[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
            # U+00C0 to U+07FF contains no whitespace, so a following space also starts a word.
            is_start[2:] |= (data[:-2] >= 0xC3) & (data[2:] == ord(" "))
        return is_start


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or token.single_word or not token.content.isascii()
            for token in added_tokens
        )
        and not any(_LATIN_WORD.fullmatch(token.content) for token in added_tokens)
    )


def _build_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that a byte-level tokenizer always splits.

    Except within added tokens, it never merges a visible character with following whitespace, or a
    letter or digit with following punctuation.
    """
    table = np.zeros((256, 256), bool)
    table[np.ix_(range(ord("!"), ord("~") + 1), list(b" \n"))] = True
    alphanumeric = (string.ascii_letters + string.digits).encode()
    table[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        content = list(token.content.encode())
        table[content[:-1], content[1:]] = False
    return table.ravel()
