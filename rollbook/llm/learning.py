"""Sample size-limited training sets and fit linear classifiers to them."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import draw
from rollbook.scratch import materialize

_NEWTON_STEPS = 50
_EXAMPLE_BATCH_SIZE = 2000

# Maps margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, each with a ``doc_id`` and a boolean ``label``.

    Sampling depends only on the ids. Null labels are ignored, and an id or text with conflicting
    labels is treated as positive.
    """
    labels_by_id = (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
    )
    deduped_by_id = (
        docs.select("doc_id", "text")
        .join(F.broadcast(draw(labels_by_id, "doc_id", max_rows)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return materialize(deduped_by_text, "sample")


@dataclass(frozen=True)
class LinearModel:
    """A linear decision function. Positive scores predict the positive class."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LinearModel:
    """Fit L2-regularised logistic regression. With no examples, it predicts log odds of zero."""

    def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _fit(features, labels, l2_penalty, logistic_loss)


def fit_svm(features: np.ndarray, labels: np.ndarray, l2_penalty: float) -> LinearModel:
    """Fit a linear SVM with squared hinge loss, solved in the primal (Chapelle, 2007)."""

    def squared_hinge_loss(
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _fit(features, labels, l2_penalty, squared_hinge_loss)


def _fit(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float, loss_fn: Loss
) -> LinearModel:
    """Minimise the L2-regularised loss with the damped Newton method.

    The bias is also regularised, which keeps it finite when only one class is present.
    """
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= np.where(labels, 1.0, -1.0)[:, None]
    weights = np.zeros(signed_features.shape[1])

    def objective(candidate: np.ndarray) -> float:
        return (
            loss_fn(signed_features @ candidate)[0].sum()
            + l2_penalty / 2 * candidate @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        _, slope, curvature = loss_fn(signed_features @ weights)
        hessian = l2_penalty * np.eye(len(weights))
        active_indices = np.flatnonzero(curvature)
        for batch in np.array_split(
            active_indices, len(active_indices) // _EXAMPLE_BATCH_SIZE + 1
        ):
            scaled = signed_features[batch] * np.sqrt(curvature[batch])[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, slope @ signed_features + l2_penalty * weights)
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return LinearModel(weights[:-1], float(weights[-1]))
