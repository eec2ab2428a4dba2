"""Logistic regression with soft labels, for datasets that fit in memory."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Return the weights that minimise cross-entropy plus `ridge / 2` times their squared distance from `prior`.

    Each row represents `counts` examples, of which the fraction `targets` is positive. Uses Newton's method with a
    backtracking line search, and stops when no step reduces the loss.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (weights - prior)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while not loss(weights - step) < current_loss:
            step /= 2
            if not np.abs(step).max() > 1e-9:
                return weights
        weights = weights - step
