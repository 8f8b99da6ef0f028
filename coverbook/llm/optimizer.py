"""Gradient descent for the small networks that are fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, fan_in: int, *shape: int) -> np.ndarray:
    """Sample initial weights, scaled to preserve the variance of a sum over ``fan_in`` inputs."""
    return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)


def minimize(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with a learning rate that decays to zero.

    Each call to ``gradient_fn`` returns the gradients for one batch.
    """
    weights = {name: value.copy() for name, value in weights.items()}
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = rate * min(1, 2 * (1 - step / (steps + 1))) * bias_correction
        for name, gradient in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
