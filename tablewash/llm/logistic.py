"""Low-dimensional logistic regression for calibrating scores on a bounded sample."""

from collections.abc import Sequence

import numpy as np

NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: Sequence[float],
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with mean `prior`. Empty input returns `prior`.

    Each row represents `counts` observations, and `labels` is the fraction that are positive.
    """
    prior = np.array(prior, float)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + l2_penalty * np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
