"""Gradient descent optimizer used to fit the small models."""

from collections.abc import Callable

import numpy as np


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise a function with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = init_params.copy()
    first_moment = np.zeros_like(init_params)
    second_moment = np.zeros_like(init_params)
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params -= rate * (1 - step / steps) * direction
    return params
