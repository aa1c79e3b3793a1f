"""Numerical optimisation for small models fitted on size-limited samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, initial_point: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_steps):
        direction = -_two_loop_recursion(gradient, history)
        while True:
            expected_decrease = -(gradient @ direction)
            if expected_decrease <= 1e-7 * max(1.0, abs(value)):
                return point
            new_value, new_gradient = objective(point + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction = direction / 3
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        point = point + direction
        value = new_value
        gradient = new_gradient
    return point


def _two_loop_recursion(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    estimate, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ estimate / (step @ grad_diff))
        estimate -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    estimate *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        estimate += (alphas.pop() - grad_diff @ estimate / (step @ grad_diff)) * step
    return estimate


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its coefficients."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        gradient = features.T @ (sigmoid(logits) - labels)
        return (
            loss + l2_penalty * coefficients @ coefficients / 2,
            gradient + l2_penalty * coefficients,
        )

    return minimise(objective, np.zeros(features.shape[1]), 200)
