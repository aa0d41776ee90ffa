"""Sigmoid, logit and weighted logistic regression for small in-memory datasets."""

import numpy as np

NEWTON_STEPS, HALVINGS = 200, 40
# A confidently misclassified row has near-zero curvature, which would make the step unbounded.
MIN_CURVATURE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimize L2-regularized cross-entropy on soft labels with Newton's method.

    A full step can overshoot when ``counts`` vary widely, so it is halved until the loss decreases.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + ridge / 2 * weights @ weights
        )

    weights, penalty = np.zeros(features.shape[1]), ridge * np.eye(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities, current_loss = sigmoid(features @ weights), compute_loss(weights)
        gradient = (counts * (probabilities - labels)) @ features + ridge * weights
        curvature = np.maximum(probabilities * (1 - probabilities), MIN_CURVATURE)
        hessian = (counts * curvature * features.T) @ features + penalty
        candidates = weights - np.outer(
            0.5 ** np.arange(HALVINGS), np.linalg.solve(hessian, gradient)
        )
        next_weights = next(
            (w for w in candidates if compute_loss(w) < current_loss), None
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights
