"""The Adam optimiser (Kingma and Ba, 2015), shared by the small NumPy models."""

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - _FIRST_MOMENT_DECAY) * (gradient - self._mean)
        self._square += (1 - _SECOND_MOMENT_DECAY) * (
            gradient * gradient - self._square
        )
        denominator = (
            np.sqrt(self._square / (1 - _SECOND_MOMENT_DECAY**self._steps)) + 1e-8
        )
        self._weights -= (
            learning_rate
            / (1 - _FIRST_MOMENT_DECAY**self._steps)
            * self._mean
            / denominator
        )
