"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np

# Standard Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


def minimize_adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence],
    steps: int,
    lr: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying ``lr`` linearly towards 0."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            lr
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - SQUARE_DECAY**step)
            / (1 - MEAN_DECAY**step)
        )
        for param, grad, first_moment, second_moment in zip(
            parameters, grad_fn(), first_moments, second_moments
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
