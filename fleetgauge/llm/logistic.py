"""Logistic regression on a small in-memory feature matrix."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit coefficients using Newton's method with backtracking line search. Targets may be probabilities."""

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * (candidate @ candidate) / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - targets)) + l2_penalty * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(coefficients)), gradient
        )
        while np.abs(step).max() > 1e-7 and compute_loss(
            coefficients - step
        ) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() <= 1e-7:
            break
    return coefficients
