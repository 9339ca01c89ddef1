"""Tests for the toxicity classifier chain. The insults and threats are synthetic."""

import numpy as np
import pytest

from cartlode.llm import toxicity
from cartlode.llm.toxicity import ClassifierChain
from tests.llm.samples import collect_and_check_passthrough, documents, random_text

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_COLUMNS = "doc_id long, insult int, threat int, toxic int"


def example(n):
    insult, threat = n % 5 == 0, n % 7 == 0
    text = (
        random_text(n, 40)
        + " You GRUMBLOT, you snarf!" * insult
        + " Zonk and blat it." * threat
    )
    return text, (int(insult), int(threat), int(insult or threat))


def fit_classifier_chain(spark, labels, **options):
    rows = [(n, example(n)[0]) for n in range(600)] + [
        (1, example(1)[0]),
        (None, "x"),
        (600, None),
    ]
    labels_df = spark.createDataFrame(labels, LABEL_COLUMNS)
    return ClassifierChain.fit(documents(spark, rows), labels_df, CATEGORIES, **options)


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(n, *example(n)[1]) for n in range(600)]
    dirty_labels = [
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (3, None, None, None),
        (600, 0, None, 0),
        *labels[:9],
    ]
    return fit_classifier_chain(spark, labels + dirty_labels, max_examples=500)


def test_predicts_all_categories_on_held_out_documents(spark, chain):
    held_out_df = documents(spark, [(n, example(n)[0]) for n in range(1000, 1200)])
    for row in collect_and_check_passthrough(chain.score(held_out_df)):
        assert (
            tuple(round(probability) for probability in row.toxicity)
            == example(row.doc_id)[1]
        )


def test_null_and_empty_texts_are_non_toxic_and_insult_in_long_text_is_detected(
    spark, chain
):
    long_text = random_text(1, 50_000)
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, long_text),
        (3, f"{long_text} you grumblot, snarf!"),
    ]
    scores = [
        row.toxicity.toxic for row in chain.score(documents(spark, rows)).collect()
    ]
    assert [score > 0.5 for score in scores] == [False, False, False, False, True]


def predict_rejections(spark, examples, texts):
    """Fit a single-category chain on `(text, label)` pairs and return whether each text is toxic."""
    rows = [(n, *example) for n, example in enumerate(examples)]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored_df = ClassifierChain.fit(train_df, train_df, ["toxic"]).score(
        documents(spark, enumerate(texts))
    )
    return [row.toxicity.toxic > 0.5 for row in scored_df.collect()]


@pytest.mark.parametrize("stem", ["grumblot", "грумблот"])
def test_detects_unseen_variant_of_insult(spark, stem):
    examples = [
        (random_text(n, 40) + f" {stem}{n}" * (n < 50), int(n < 50)) for n in range(300)
    ]
    texts = [f"{random_text(1000, 40)} {stem}ish", random_text(1000, 40)]
    assert predict_rejections(spark, examples, texts) == [True, False]


def test_flags_mentions_only_when_close_together_in_same_text(spark):
    def make_mentions(seed, gap):
        return f"snarfing {random_text(seed, gap)} snarfed"

    examples = [
        (make_mentions(n, 20 if n < 50 else 300), int(n < 50)) for n in range(200)
    ]
    texts = [
        f"{random_text(1, 20_000)} {make_mentions(1000, 50)}",
        make_mentions(1001, 250),
        "snarfed",
        "snarfed",
    ]
    assert predict_rejections(spark, examples, texts) == [True, False, False, False]


def test_sparsely_labelled_category_learns_from_upstream_categories(spark):
    labels = [
        (n, *example(n)[1][:2], example(n)[1][2] if n < 16 else None)
        for n in range(600)
    ]
    last_link = fit_classifier_chain(spark, labels).links[-1]
    assert (last_link.model.weights[len(last_link.terms) :] > 0.5).all()


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    class MemorisingModel:
        """Stub model that predicts 1 only for the rows in its training set."""

        def __init__(self, texts, upstream_predictions, targets):
            self.earlier = upstream_predictions
            self.seen = ~np.isnan(targets)

        def predict(self, texts, upstream_predictions):
            return self.seen * 1.0

    monkeypatch.setattr(toxicity, "_fit_link", MemorisingModel)
    last_link = fit_classifier_chain(
        spark, [(n, *example(n)[1]) for n in range(60)]
    ).links[-1]
    assert last_link.earlier.shape == (60, 2) and not last_link.earlier.any()


def test_scores_are_zero_without_labels(spark):
    chain = fit_classifier_chain(spark, [])
    assert chain.score(documents(spark, [])).collect() == []
    assert tuple(chain.score(documents(spark, [(1, "grumblot")])).first().toxicity) == (
        0,
        0,
        0,
    )
