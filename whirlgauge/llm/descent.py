"""Gradient descent utilities for fitting this package's small linear models on a bounded sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | None = None,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero, clipping weights to `lower_bounds`."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = (weights - learning_rate * (1 - (step - 1) / steps) * direction).clip(
            lower_bounds
        )
    return weights
