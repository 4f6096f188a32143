"""Adam optimizer (Kingma and Ba, "A method for stochastic optimization", 2015)."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates ``parameters`` in place. ``floor`` is epsilon: gradients well below it produce proportional updates."""

    def __init__(self, parameters: Sequence[np.ndarray], floor: float = 1e-8):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._floor, self._n_steps = floor, 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._n_steps))
                + self._floor
            )
            param -= (
                learning_rate
                / (1 - _MEAN_DECAY**self._n_steps)
                * first_moment
                / denominator
            )
