"""Personal data (PII) detection and redaction using weak supervision, with no labelled examples.

Based on Ratner et al., "Data Programming" (2016). Pattern, gazetteer and context labelers vote on
candidate spans (see `span_labelers`). Expectation-maximisation over all votes in the corpus
estimates each labeler's accuracy, which turns votes into probabilistic labels. These train a
logistic span classifier, which also learns from a span's words, shape and context.
"""

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.kernels.blocks import Batches
from cartlode.llm.frames import map_texts, iter_text_blocks, sanitize_text
from cartlode.llm.linear import Linear, Sparse, fit_logistic, sigmoid
from cartlode.llm.span_labelers import KINDS, LABELERS, Candidate, candidates
from cartlode.plans.sampling import lot
from cartlode.plans.staging import stage

_N_FEATURES = 1 << 17
_L2_PENALTY = 0.1
# Prior on labeler accuracy, as pseudo-counts: 45 correct votes out of 50.
_PRIOR_RIGHT, _PRIOR_VOTES = 45, 50
# Clip base rates so one negative vote can always reject a span and two positive votes can flag it.
_BASE_RATES = (0.05, 0.5)
_EM_ITERATIONS = 100
_VOTE_COLUMNS = ["kind", "votes"]
_VOTE_SCHEMA = pa.schema(
    {"kind": pa.int32(), "votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "certain": pa.bool_()}
)


class LabelModel(NamedTuple):
    """The accuracy of each labeler and the positive base rate for each kind of candidate."""

    accuracies: np.ndarray
    base_rates: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation over distinct vote patterns, weighted by `counts`."""
        accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
        model = cls(accuracies, np.full(len(KINDS), np.mean(_BASE_RATES)))
        n_votes = counts @ (votes != 0)
        n_spans = np.bincount(kinds, counts, len(KINDS))
        for _ in range(_EM_ITERATIONS):
            n_positive = counts * model.probabilities(kinds, votes)
            n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
            accuracies = np.maximum(
                (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), 0.5
            )
            base_rates = (np.bincount(kinds, n_positive, len(KINDS)) + 1) / (
                n_spans + 4
            )
            model = cls(accuracies, np.clip(base_rates, *_BASE_RATES))
        return model

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        vote_weights, prior_logits = (np.log(rates / (1 - rates)) for rates in self)
        return sigmoid(prior_logits[kinds] + votes @ vote_weights)


@dataclass(frozen=True)
class PersonalDataFinder:
    """Detects personal data with a label model (`labels`) and a `classifier` trained on its output.

    E-mail addresses, IPv4 addresses with octets up to 255, numbers of 14 to 19 digits that pass the
    Luhn check, and phone numbers of `+` and 10 to 15 digits are marked certain and always reported.
    The classifier adds national phone numbers, spelled-out addresses, identity numbers, street
    addresses and names. Each row is processed independently, regardless of its id.
    """

    labels: LabelModel
    classifier: Linear

    @classmethod
    def fit(
        cls, documents: DataFrame, max_examples: int = 20_000
    ) -> "PersonalDataFinder":
        """Fit the label model on all candidates and the classifier on at most `max_examples`.

        The sample is stratified about evenly by vote pattern, so rare patterns are represented. If
        there are no candidates, the classifier flags no additional spans.
        """
        texts = documents.select(sanitize_text().alias("text"))
        votes_df = texts.mapInArrow(
            _vote, "kind int, votes array<byte>, features array<int>"
        )
        distinct_df = stage(votes_df.groupBy(votes_df.columns).count())
        # There are at most len(KINDS) * 3 ** len(LABELERS) vote patterns.
        count_exprs = F.sum("count").alias("n_spans"), F.count("*").alias("n_distinct")
        patterns_df = stage(distinct_df.groupBy(_VOTE_COLUMNS).agg(*count_exprs))
        pattern_counts = patterns_df.orderBy(_VOTE_COLUMNS).toArrow()
        label_model = LabelModel.fit(
            *_extract_kinds_and_votes(pattern_counts),
            pattern_counts["n_spans"].to_numpy(),
        )

        sample_rank = lot("features") * F.col("n_distinct")
        quota = _compute_group_quota(
            pattern_counts["n_distinct"].to_numpy(), max_examples
        )
        sample_df = distinct_df.join(F.broadcast(patterns_df), _VOTE_COLUMNS).filter(
            sample_rank <= quota
        )
        examples = sample_df.orderBy(sample_rank).limit(max_examples).toArrow()
        targets = label_model.probabilities(*_extract_kinds_and_votes(examples))
        features = _to_sparse_matrix(examples["features"].combine_chunks())
        return cls(label_model, fit_logistic(features, targets, _L2_PENALTY))

    @property
    def reliabilities(self) -> dict[str, float]:
        return {
            labeler.__name__: float(accuracy)
            for labeler, accuracy in zip(LABELERS, self.labels.accuracies)
        }

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a `personal_spans` array with fields `kind`, `start`, exclusive `end` and `certain`.

        Offsets are in code points. Spans are sorted by start, then by `KINDS` order, and spans of
        different kinds may overlap. Null and empty texts have no spans.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            spans_per_text = [
                [span[:4] for span in spans] for spans in self._spans(texts.to_pylist())
            ]
            return pa.array(spans_per_text, pa.list_(_SPAN_TYPE))

        return_type = (
            "array<struct<kind: string, start: long, end: long, certain: boolean>>"
        )
        return documents.withColumn(
            "personal_spans", map_texts(find_spans, return_type)
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each detected span in `text` with a placeholder for its kind, such as `<EMAIL>`.

        Overlapping spans are merged and use the first span's kind. Texts with no spans, including
        nulls, are left unchanged.
        """

        def redact_block(block: pa.Array) -> pa.Array:
            texts = block.to_pylist()
            return pa.array(map(_redacted, texts, self._spans(texts)), pa.string())

        return documents.withColumn(
            "text", F.coalesce(map_texts(redact_block, "string"), "text")
        )

    def _spans(self, texts: list[str]) -> list[list[Candidate]]:
        candidate_spans = [candidates(text) for text in texts]
        features = [
            _features(span, span.votes()) for spans in candidate_spans for span in spans
        ]
        margins = iter(
            self.classifier.margins(
                _to_sparse_matrix(pa.array(features, pa.list_(pa.int32())))
            )
        )
        return [
            [span for span in spans if next(margins) > 0 or span.certain]
            for spans in candidate_spans
        ]


def _compute_group_quota(sizes: np.ndarray, total: int) -> int:
    """Return the per-group sample limit needed to draw `total` rows across all groups."""
    return bisect_left(
        range(total), total, key=lambda quota: np.minimum(sizes, quota).sum()
    )


def _vote(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        spans = [
            span for text in block["text"].to_pylist() for span in candidates(text)
        ]
        kinds = [KINDS.index(span.kind) for span in spans]
        votes = [span.votes() for span in spans]
        yield pa.record_batch(
            [kinds, votes, list(map(_features, spans, votes))], _VOTE_SCHEMA
        )


def _features(span: Candidate, votes: list[int]) -> list[int]:
    """Hash a span's shape, first and last words, context and votes, each crossed with its kind."""
    words = span.words()
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span.text))
    features = ["kind", f"shape {shape}", f"first {words[0]}", f"last {words[-1]}"]
    features += [f"before {word}" for word in span.words_before()]
    features += [f"left {span.before.rstrip()[-1:]}", f"right {span.after[:1]}"]
    features += [f"vote {labeler} {vote}" for labeler, vote in enumerate(votes) if vote]
    return [
        zlib.crc32(f"{span.kind} {feature}".encode()) % _N_FEATURES
        for feature in features
    ]


def _to_sparse_matrix(features: pa.ListArray) -> Sparse:
    rows = features.value_parent_indices().to_numpy()
    columns = features.flatten().to_numpy()
    return Sparse(rows, columns, np.ones(len(rows)), (len(features), _N_FEATURES))


def _extract_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = table["votes"].combine_chunks().flatten().to_numpy()
    return table["kind"].to_numpy(), votes.reshape(len(table), len(LABELERS))


def _redacted(text: str, spans: list[Candidate]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None
