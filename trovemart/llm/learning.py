"""Training utilities shared by the two classifiers: label sampling, logistic regression and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of labelled documents used to train a classifier.
MAX_LABELS = 40_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_labels`` ids in ``labels``, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped. The limit keeps the labels
    small enough to broadcast, so no text is shuffled.
    """
    valid = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    sampled = consistent.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimise the summed log loss plus ``l2_penalty / 2 * ||w||^2``, using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class Calibration:
    """Platt scaling (Platt, 1999), which maps a raw score to the probability of label 1."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit on smoothed targets, so the coefficients stay finite even if the classes are perfectly separable."""
        n_positive = labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        return cls(
            *map(
                float,
                fit_logistic_regression(
                    np.column_stack([scores, np.ones(len(scores))]), targets, 1e-3
                ),
            )
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
