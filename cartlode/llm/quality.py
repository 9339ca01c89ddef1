"""Document quality ranking with a Bradley-Terry model.

A text's strength is a weighted sum of its surface features, and the probability that one text is
preferred to another is the logistic function of the difference in their strengths. The weights
minimise the logistic loss on the feature differences of preference pairs. Strengths are only
meaningful relative to each other, so a corpus is filtered by a quantile threshold.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.kernels.blocks import to_list_array
from cartlode.llm.frames import map_texts, unpack_row
from cartlode.llm.linear import Linear, fit_logistic, sample_labelled_documents
from cartlode.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Lists,
    Words,
    build_split_table,
    to_byte_buffer,
    hash_word_ngrams,
)

# Each class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_LINE_SPLIT_TABLE = build_split_table(rb"[\r\n]")
N_FEATURES = len(_BYTE_CLASSES) + 7
_L2_PENALTY = 1.0
_STRENGTH_DIGITS = 3


@dataclass(frozen=True)
class QualityRanker:
    """Scores text quality. `weights` give a strength and `calibration` maps it to a probability."""

    weights: np.ndarray
    calibration: Linear

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        n_pairs: int = 50_000,
    ) -> "QualityRanker":
        """Fit on at most `max_examples` documents. `labels` has `doc_id` and a 0/1 `quality`.

        Samples up to `n_pairs` preference pairs, each ranking a random positive document above a
        random negative one. Null labels and ids with evenly split labels are dropped. If either
        class is missing, every text gets strength 0 and a score near the positive label rate.
        """

        def featurize(texts: pa.Array) -> pa.Array:
            return to_list_array(
                pa.array(extract_text_features(texts).ravel()),
                np.full(len(texts), N_FEATURES),
            )

        sample_df = sample_labelled_documents(
            documents, labels, ["quality"], max_examples
        )
        features_df = sample_df.filter(F.col("targets")[0] != 0.5).select(
            "doc_id",
            (F.col("targets")[0] > 0.5).alias("is_good"),
            map_texts(featurize, "array<double>").alias("features"),
        )
        examples = features_df.toArrow().sort_by("doc_id")
        features = examples["features"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, N_FEATURES)
        is_good = examples["is_good"].to_numpy()

        positives = features[is_good]
        negatives = features[~is_good]
        weights = np.zeros(N_FEATURES)
        if n_pairs := min(n_pairs, len(positives) * len(negatives)):
            rng = np.random.default_rng(0)
            weights = fit_bradley_terry(
                rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)
            )
        return cls(
            weights,
            fit_logistic((features @ weights)[:, None], is_good * 1.0, _L2_PENALTY),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `strength` and `score` (the probability of good quality), using only the full text.

        Null and empty texts are scored like any other, with all fraction features equal to 0.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            strengths = (extract_text_features(texts) * self.weights).sum(axis=1)
            scores = self.calibration.probabilities(strengths[:, None])
            return pa.StructArray.from_arrays(
                [strengths, scores], ["strength", "score"]
            )

        rating = map_texts(
            score_texts, "struct<strength: double, score: double>"
        ).alias("rating")
        scored_df = documents.select(F.struct("*").alias("row"), rating)
        return unpack_row(
            scored_df, {name: F.col("rating")[name] for name in ("strength", "score")}
        )


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights, with each row of `winners` preferred to that row of `losers`."""
    differences = winners - losers
    scale = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.05)
    targets = np.ones(len(differences))
    return (
        fit_logistic(differences / scale, targets, _L2_PENALTY, intercept=False).weights
        / scale
    )


def flag_by_quantile(scored_df: DataFrame, drop_share: float) -> DataFrame:
    """Add a `kept` flag for rows whose `strength` is at or above the `drop_share` quantile.

    Strengths are rounded to three decimals to keep the exact quantile's histogram small. Ties at
    the threshold are kept, and a null strength gives a null flag. The input is read twice, so pass
    a staged DataFrame.
    """
    strength = F.round("strength", _STRENGTH_DIGITS)
    [(threshold,)] = scored_df.agg(F.percentile(strength, drop_share)).collect()
    return scored_df.withColumn("kept", strength >= F.lit(threshold))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `N_FEATURES` features per text, covering character classes, repetition and length.

    No feature depends on a language's vocabulary. Fractions are square-root transformed to spread
    out the small values, which matter most.
    """
    data, offsets = to_byte_buffer(texts)
    histograms = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    n_bytes = np.diff(offsets)
    words, lines = (
        Words.split(texts, table).hashed()
        for table in (WHITESPACE_SPLIT_TABLE, _LINE_SPLIT_TABLE)
    )
    n_words = np.maximum(words.counts, 1)
    doc_indices = words.owners()
    is_adjacent_repeat = (words.values[1:] == words.values[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    fractions = [
        *(histograms @ _BYTE_CLASS_MATRIX).T / np.maximum(n_bytes, 1),
        np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=len(texts))
        / n_words,
        *map(_duplicate_fraction, (words, hash_word_ngrams(words, 3), lines)),
    ]
    lengths = [
        words.counts,
        n_bytes / n_words,
        words.counts / np.maximum(lines.counts, 1),
    ]
    return np.column_stack([*np.sqrt(fractions), *np.log1p(lengths)])


def _duplicate_fraction(lists: Lists) -> np.ndarray:
    return (lists.counts - lists.distinct().counts) / np.maximum(lists.counts, 1)
