"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the log-odds for each row. The last weight is the intercept."""
    return features @ weights[:-1] + weights[-1]


def fit(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float | np.ndarray,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit the weights (intercept last) using Newton's method with step halving.

    ``penalty`` is the L2 regularization strength toward ``prior``. Empty input returns ``prior``.
    """
    design = np.column_stack([features, np.ones(len(features))])
    prior = np.zeros(design.shape[1]) if prior is None else np.asarray(prior, float)
    penalty = np.broadcast_to(penalty, prior.shape)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_losses = np.logaddexp(0, logits) - targets * logits
        return log_losses.sum() + penalty @ (weights - prior) ** 2 / 2

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + penalty * (weights - prior)
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if step @ gradient < _CONVERGENCE_TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
