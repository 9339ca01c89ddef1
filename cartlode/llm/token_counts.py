"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a text. The Viterbi recursion tracks only
the best score and the piece count at each position, with no back-pointers or token ids.
"""

import math
import re
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cartlode.kernels.blocks import lengths_to_offsets
from cartlode.llm.frames import map_texts, cache_per_worker
from cartlode.llm.word_memo import WordCache

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


def with_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add `n_tokens`: the number of pieces in each text's best-scoring segmentation.

    `model_file` is a SentencePiece model, which supplies the normalizer, the pieces and their
    scores. It is always treated as a unigram model, so counts for a BPE model differ from those of
    its own merge rules. Ties go to the segmentation with the longer last piece, as in SentencePiece
    and `tokenizers.models.Unigram`. Scores are summed in double precision, as in the latter, so
    SentencePiece differs where single precision cannot distinguish two scores. BOS and EOS tokens
    are not counted, so null and empty texts have 0 tokens. Rows are counted independently, without
    a shuffle.
    """
    get_counter = cache_per_worker(
        documents.sparkSession, _TextCounter, Path(model_file).read_bytes()
    )
    return documents.withColumn(
        "n_tokens", map_texts(lambda texts: get_counter()(texts), "long")
    )


class PieceCounter:
    """Count-only Viterbi search over a vocabulary of scored pieces.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Otherwise, a run of such characters counts as one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        best_scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for position, character in enumerate(text):
            max_score, count = -math.inf, 0
            # Pieces ending here arrive longest first, so the strict comparison favours the longer.
            while match and match[0] == position:
                length, score = match[1]
                if best_scores[-length] + score > max_score:
                    max_score = best_scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                character not in self._scores
                and best_scores[-1] + self._unknown_score > max_score
            )
            if is_unknown:
                n_added = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_is_unknown)
                )
                max_score = best_scores[-1] + self._unknown_score
                count = counts[-1] + n_added
            best_scores.append(max_score)
            counts.append(count)
            prev_is_unknown = is_unknown
        return counts[-1]


class _TextCounter:
    """Normalizes batches of texts and counts tokens, word by word unless pieces can span words."""

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            i
            for i in piece_ids
            if not any(is_special(i) for is_special in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        self._pieces_span_words = any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in scores
        )
        counter = PieceCounter(scores, any(map(model.is_byte, piece_ids)))
        self._memo = WordCache(
            self._word_starts, partial(map, counter.count), pa.int64()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        counts, offsets = self._memo(normalized)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = np.zeros(len(data), bool)
        if not self._pieces_span_words:
            first, second, third = _SPACE_MARKER.encode()
            is_space[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_space[3:] &= ~is_space[:-3]
        return is_space
