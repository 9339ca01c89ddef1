"""Logistic regression and bounded sampling of labelled documents for training."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlode.plans.sampling import sample_by_key
from cartlode.plans.staging import stage

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


class Linear(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: Sparse | np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: Sparse | np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: Sparse | np.ndarray,
    targets: np.ndarray,
    penalty: float,
    intercept: bool = True,
) -> Linear:
    """Fit a logistic regression with an L2 term of `penalty` / 2 times the squared weights.

    Targets may be probabilities. The bias is regularised just enough to stay finite when all
    targets are equal. With no rows, the bias and weights are 0.
    """
    penalties = np.append(np.full(features.shape[1], penalty), 1e-2)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = Linear(params[:-1], params[-1]).margins(features)
        errors = sigmoid(margins) - targets
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalties @ params**2 / 2
        grad = np.append(features.transpose() @ errors, errors.sum() * intercept)
        return loss, grad + penalties * params

    params = _minimise_lbfgs(objective, np.zeros(len(penalties)))
    return Linear(params[:-1], float(params[-1]))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    `objective` returns the loss and its gradient.
    """
    history: list[tuple[np.ndarray, np.ndarray]] = []
    loss, grad = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        if -grad @ step <= 1e-8 * (1 + loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step = step / 2
        history = [*history, (step, trial[1] - grad)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, grad) = params + step, trial
    return params


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_names: Sequence[str],
    max_examples: int,
) -> DataFrame:
    """Sample at most `max_examples` rows of `doc_id`, `text` and `targets` by a hash of the id.

    `targets` is an array of the 0/1 labels in `label_names`. Duplicate labels are averaged and
    missing ones are NaN. Ids with no label or no document are dropped. An id with several texts
    uses the lexicographically smallest.
    """
    label_values = (F.col(name).cast("double") for name in label_names)
    valid_labels = [F.when(value.isin(0, 1), value) for value in label_values]
    targets = F.array(
        *(F.coalesce(F.avg(label), F.lit(float("nan"))) for label in valid_labels)
    )
    labelled = labels.filter(F.isnotnull(F.coalesce(*valid_labels)))
    targets_by_id = labelled.groupBy("doc_id").agg(targets.alias("targets"))
    matched = stage(targets_by_id.join(documents.select("doc_id").distinct(), "doc_id"))
    sampled = stage(sample_by_key(matched, max_examples, "doc_id"))
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "targets").agg(F.min("text").alias("text"))
