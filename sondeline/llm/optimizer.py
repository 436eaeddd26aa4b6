"""Gradient descent for the small models that are fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimize_with_adam(
    weights: Weights, gradient_fn: Callable[[int], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam.

    The learning rate decays linearly to zero over the second half of training.
    """
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(steps):
        step_size = rate * min(1.0, 2 * (1 - step / steps))
        step_size *= (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for name, grad in gradient_fn(step).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad * grad - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
