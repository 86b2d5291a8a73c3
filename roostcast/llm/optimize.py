"""Gradient descent for the small models in this package."""

from collections.abc import Callable

import numpy as np


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    l1: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. ``l1`` is a per-parameter lasso penalty, applied by soft thresholding."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = params - step_size * first_moment / (1 - 0.9**step)
        params = np.sign(params) * np.maximum(np.abs(params) - step_size * l1, 0)
    return params
