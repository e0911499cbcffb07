"""Gradient descent utilities shared by the small models in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015). The learning rate decays linearly to 0 over ``num_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, num_steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = num_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._taken)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._taken)) + 1e-8)
            )
