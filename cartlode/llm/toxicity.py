"""Score documents for categories of toxic content with a chain of linear classifiers.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Each category has a
logistic model over a text's terms and the probabilities of all previous categories. Training uses
out-of-fold predictions for those probabilities, so each model learns how reliable the previous
models are on unseen texts.

A term is a word, a run of punctuation, a stem (a prefix of a longer word), or an indicator that a
stem repeats within a passage. Stems generalize to unseen forms of a word, and repetition separates
sustained abuse from an isolated mention. Term features are binary, so a toxic passage has the same
weight regardless of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.kernels.blocks import to_list_array, lengths_to_offsets, find_run_starts
from cartlode.llm.frames import map_texts
from cartlode.llm.linear import Linear, Sparse, fit_logistic, sample_labelled_documents
from cartlode.llm.words import (
    ALPHANUMERIC_SPLIT_TABLE,
    Lists,
    Words,
    build_split_table,
    mix_bits,
    build_shingle_sets,
)

_PUNCTUATION = build_split_table(rb"[\x00-\x200-9a-z\x7F-\xFF]")
_STEM_CHARACTERS = (3, 5, 7)
_PASSAGE_WORDS = 200
_TERM_BITS = 22
_MAX_TERMS = 4096
_PENALTY = 1.0
# A previous category's probability is regularized as weakly as a term with this log odds ratio.
_CATEGORY_LOG_ODDS = 5.0
_EXAMPLE = "struct<terms: array<int>, family: long>"


class _CategoryModel(NamedTuple):
    """One category's model, with weights for the sorted `terms`, then the previous categories."""

    terms: np.ndarray
    model: Linear

    def predict(self, doc_terms: Lists, previous_probs: np.ndarray) -> np.ndarray:
        return self.model.probabilities(
            _build_feature_matrix(doc_terms, self.terms, previous_probs)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One model for each of the `categories`, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[_CategoryModel, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = 20_000,
        n_folds: int = 3,
    ) -> "ClassifierChain":
        """Fit the chain on at most `max_examples` documents.

        `labels` has `doc_id` and one 0/1 column per category. A null label is ignored for its
        category only, and duplicate labels are averaged. Texts are deduplicated by minimum shingle
        hash, which near-duplicates usually share, so a heavily duplicated text neither biases term
        weights nor leaks across folds. A category with no positive example always predicts 0.
        """
        sample = sample_labelled_documents(documents, labels, categories, max_examples)
        featurized = sample.select(
            "doc_id",
            "targets",
            map_texts(_extract_terms_and_family, _EXAMPLE).alias("text"),
        )
        first_example = F.min_by(F.struct("targets", "text.terms"), "doc_id").alias(
            "first"
        )
        deduplicated = featurized.groupBy(F.col("text.family").alias("family")).agg(
            first_example
        )
        examples = deduplicated.select("family", "first.*").toArrow().sort_by("family")
        terms, targets = (
            examples[name].combine_chunks() for name in ("terms", "targets")
        )
        doc_terms = Lists(terms.flatten().to_numpy(), terms.value_lengths().to_numpy())
        targets = targets.flatten().to_numpy().reshape(len(examples), len(categories))

        folds = np.arange(len(examples)) % n_folds
        models = []
        previous_probs = np.empty((len(examples), 0))
        for target in targets.T:
            models.append(_fit_link(doc_terms, previous_probs, target))
            if len(models) < len(categories):
                out_of_fold_probs = np.empty(len(target))
                for fold in range(n_folds):
                    fold_model = _fit_link(
                        doc_terms,
                        previous_probs,
                        np.where(folds == fold, np.nan, target),
                    )
                    out_of_fold_probs[folds == fold] = fold_model.predict(
                        doc_terms, previous_probs
                    )[folds == fold]
                previous_probs = np.column_stack([previous_probs, out_of_fold_probs])
        return cls(tuple(categories), tuple(models))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `toxicity`: a struct of per-category probabilities, based only on the full text.

        Null and empty texts score the same as any text that has none of the selected terms.
        """
        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return documents.withColumn(
            "toxicity", map_texts(self._predict, f"struct<{fields}>")
        )

    def _predict(self, block: pa.Array) -> pa.Array:
        doc_terms = _extract_terms(block)
        probs = np.empty((len(block), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.predict(doc_terms, probs)])
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def _extract_terms(block: pa.Array) -> Lists:
    """Return each text's sorted, distinct terms, hashed to `_TERM_BITS` bits."""
    words = Words.split(block, ALPHANUMERIC_SPLIT_TABLE)
    word_hashes = words.hashed()
    punctuation_hashes = Words.split(block, _PUNCTUATION).hashed()
    doc_indices = word_hashes.owners()
    occurrences = [
        (doc_indices, word_hashes.values),
        (punctuation_hashes.owners(), punctuation_hashes.values),
    ]
    for positions, stems in words.stems(_STEM_CHARACTERS):
        repeated = _is_repeated_in_passage(
            _hashes_to_terms(stems), positions, doc_indices[positions]
        )
        occurrences += [
            (doc_indices[positions], stems),
            (doc_indices[positions[repeated]], mix_bits(stems[repeated])),
        ]
    packed_keys = np.sort(
        np.concatenate(
            [rows << 32 | _hashes_to_terms(hashes) for rows, hashes in occurrences]
        )
    )
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    return Lists(
        packed_keys.astype(np.int32),
        np.bincount(packed_keys >> 32, minlength=len(block)),
    )


def _hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _TERM_BITS).view(np.int64)


def _is_repeated_in_passage(
    terms: np.ndarray, positions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of terms that occur again within a passage of the same text.

    The word `positions` must be in ascending order.
    """
    order = np.sort(terms << 32 | np.arange(len(terms))) & 0xFFFFFFFF
    is_repeat = (np.diff(terms[order]) == 0) & (np.diff(doc_indices[order]) == 0)
    return order[:-1][is_repeat & (np.diff(positions[order]) < _PASSAGE_WORDS)]


def _extract_terms_and_family(block: pa.Array) -> pa.Array:
    terms = _extract_terms(block)
    shingles = build_shingle_sets(block, 3)
    min_hashes = np.zeros(len(block), np.uint64)
    has_words = shingles.counts > 0
    min_hashes[has_words] = shingles.values[
        lengths_to_offsets(shingles.counts)[:-1][has_words]
    ]
    fields = to_list_array(pa.array(terms.values), terms.counts), min_hashes.view(
        np.int64
    )
    return pa.StructArray.from_arrays(fields, ["terms", "family"])


def _build_feature_matrix(
    doc_terms: Lists, terms: np.ndarray, previous_probs: np.ndarray
) -> Sparse:
    """Build binary features for `terms`, followed by the previous categories' probabilities."""
    is_selected = np.zeros(1 << _TERM_BITS, bool)
    is_selected[terms] = True
    matches = np.flatnonzero(is_selected[doc_terms.values])
    doc_indices = (
        np.searchsorted(lengths_to_offsets(doc_terms.counts), matches, "right") - 1
    )
    rows, columns = np.indices(previous_probs.shape).reshape(2, previous_probs.size)
    return Sparse(
        np.append(doc_indices, rows),
        np.append(
            np.searchsorted(terms, doc_terms.values[matches]), len(terms) + columns
        ),
        np.append(np.ones(len(matches)), previous_probs),
        (len(previous_probs), len(terms) + previous_probs.shape[1]),
    )


def _fit_link(
    doc_terms: Lists, previous_probs: np.ndarray, targets: np.ndarray
) -> _CategoryModel:
    """Fit one category's model on the rows whose target is not NaN."""
    is_labelled = ~np.isnan(targets)
    if not targets[is_labelled].any():
        return _CategoryModel(
            np.empty(0, np.int32), Linear(np.zeros(previous_probs.shape[1]), -np.inf)
        )
    doc_terms = Lists(
        doc_terms.values[np.repeat(is_labelled, doc_terms.counts)],
        doc_terms.counts[is_labelled],
    )
    terms, log_odds = _select_significant_terms(doc_terms, targets[is_labelled] >= 0.5)
    # Scale by log odds ratio so that rare but predictive terms are regularized less than weak ones.
    scales = np.append(log_odds, np.full(previous_probs.shape[1], _CATEGORY_LOG_ODDS))
    features = _build_feature_matrix(doc_terms, terms, previous_probs[is_labelled])
    scaled_features = replace(
        features, values=features.values * scales[features.columns]
    )
    weights, bias = fit_logistic(scaled_features, targets[is_labelled], _PENALTY)
    return _CategoryModel(terms, Linear(weights * scales, bias))


def _select_significant_terms(
    doc_terms: Lists, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in positive texts, and their log odds ratios.

    In a G-test, the k-th best of n unrelated terms rarely scores above 2 ln (n / k). Dropping terms
    below that threshold keeps thousands of small spurious weights from accumulating in long texts.
    """
    doc_freqs = _count_terms(doc_terms.values)
    terms = np.flatnonzero(doc_freqs > 1)
    positive_freqs = _count_terms(
        doc_terms.values[np.repeat(is_positive, doc_terms.counts)]
    )
    doc_freqs = doc_freqs[terms]
    positive_freqs = positive_freqs[terms]
    n_docs = len(is_positive)
    n_positive = is_positive.sum()

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        n_log_n = [
            n * np.log(np.maximum(n, 1))
            for n in (successes, trials - successes, trials)
        ]
        return n_log_n[0] + n_log_n[1] - n_log_n[2]

    alt_log_likelihood = log_likelihood(positive_freqs, doc_freqs) + log_likelihood(
        n_positive - positive_freqs, n_docs - doc_freqs
    )
    g_scores = 2 * (alt_log_likelihood - log_likelihood(n_positive, n_docs))
    g_scores[positive_freqs * n_docs <= doc_freqs * n_positive] = 0
    top_indices = np.argsort(-g_scores, kind="stable")[:_MAX_TERMS]
    thresholds = 2 * np.log(len(terms) / np.arange(1, len(top_indices) + 1))
    selected = np.sort(
        top_indices[np.logical_and.accumulate(g_scores[top_indices] > thresholds)]
    )
    odds_ratios = (
        (positive_freqs + 0.5)
        / (doc_freqs - positive_freqs + 0.5)
        * (n_docs - n_positive + 0.5)
        / (n_positive + 0.5)
    )
    return terms[selected].astype(np.int32), np.log(odds_ratios[selected])


def _count_terms(terms: np.ndarray) -> np.ndarray:
    """Count the occurrences of every possible term, avoiding the upcast copy of `np.bincount`."""
    counts = np.zeros(1 << _TERM_BITS, np.int64)
    np.add.at(counts, terms, 1)
    return counts
