"""Tests for weakly supervised PII detection. All names, addresses and numbers are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlode.llm.personal_data import LabelModel, PersonalDataFinder
from cartlode.llm.span_labelers import candidates
from tests.llm import brute_force
from tests.llm.samples import collect_and_check_passthrough, documents, random_text

REDACTIONS = {
    "é🦩 write to a.b@mail.example.com today": "é🦩 write to <EMAIL> today",
    "from 192.0.2.1, paid by 4111 1111 1111 1111": "from <IP>, paid by <CARD>",
    "ring +1 (202) 555-0143 or root@192.0.2.7": "ring <PHONE> or <EMAIL>",
    "please call (202) 555-0188 soon": "please call <PHONE> soon",
    "at (202) 555-0199 4111111111111111 too": "at <PHONE> <CARD> too",
    "email jo [at] example [dot] org now": "email <EMAIL> now",
    "with the ssn 123-45-6789 on file": "with the ssn <NATIONAL_ID> on file",
    "she lives at 12 Imaginary Oak Street now": "she lives at <ADDRESS> now",
    "we met Jane Doe there": "we met <NAME> there",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "build 10.300.2.1 of 2025-01-06",
    "order 9111 1111 1111 1112 has isbn 978-3-16-148410-0",
    "Large Models are trained in New York.",
    "",
    None,
]
PII_FRAGMENTS = [
    *"@.- +()a0é",
    "255",
    "256",
    "1.2",
    "@b.c",
    "4111111111111111",
    "+1202555",
    "00",
]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [*REDACTIONS, *NON_PII_TEXTS, random_text(1, 30_000) + " z@example.org"]
    return documents(spark, [*enumerate(texts), *enumerate(texts), (None, texts[0])])


@pytest.fixture(scope="module")
def finder(corpus):
    return PersonalDataFinder.fit(corpus)


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_spans_marked_certain_match_reference_patterns(text):
    certain_spans = [span[:3] for span in candidates(text) if span.certain]
    assert certain_spans == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", "+1 ", "@a", "(at)", "1 A"]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    candidates(unit * 100_000 + "@x.1.1.1")
    assert time.process_time() - start_time < 5


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) >= 0.8] = 0
    votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(np.zeros(len(votes), int), votes, counts)
    assert np.allclose(
        [*model.accuracies, model.base_rates[0]], [*accuracies, 0.3], atol=0.02
    )


def test_redacts_certain_and_predicted_spans_and_preserves_non_pii_text(corpus, finder):
    original_rows = corpus.collect()
    redacted_rows = collect_and_check_passthrough(finder.redact(corpus))
    expected = REDACTIONS | {text: text for text in NON_PII_TEXTS}
    assert len(redacted_rows) == len(original_rows)
    for original, redacted in zip(original_rows, redacted_rows):
        assert redacted.text == expected.get(
            original.text, random_text(1, 30_000) + " <EMAIL>"
        )


def test_finder_reports_all_certain_spans_with_code_point_offsets(corpus, finder):
    for row in collect_and_check_passthrough(finder.find(corpus)):
        certain_spans = [span[:3] for span in row.personal_spans if span.certain]
        assert certain_spans == brute_force.find_pii_spans(row.text)


def test_classifier_generalises_to_unseen_spans(spark, finder):
    rows = [
        (1, "so call (303) 555-0101 now"),
        (2, "ask Mary Smith"),
        (3, "see 1999-12-31"),
    ]
    redacted = [row.text for row in finder.redact(documents(spark, rows)).collect()]
    assert redacted == ["so call <PHONE> now", "ask <NAME>", "see 1999-12-31"]
    assert all(0.5 <= accuracy < 1 for accuracy in finder.reliabilities.values())


def test_finder_fitted_on_empty_corpus_reports_only_spans_marked_certain(spark, corpus):
    finder = PersonalDataFinder.fit(documents(spark, []))
    assert finder.find(documents(spark, [])).collect() == []
    spans = [
        span for row in finder.find(corpus).collect() for span in row.personal_spans
    ]
    assert spans and all(span.certain for span in spans)
