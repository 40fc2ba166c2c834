"""A linear-chain conditional random field (CRF) for BIO tagging."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np

from reelwise.llm.kernels.descent import minimize_adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
PADDING = -1
FIT_STEPS = 60
LEARNING_RATE = 0.3
REGULARIZATION = 0.5
# Weights are quantised to multiples of this value so that path scores are exact regardless of summation order.
RESOLUTION = 1 / 64


class Chain(NamedTuple):
    """A CRF with per-feature emission weights and tag transition scores. The initial state is ``OUTSIDE``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(feature, axis=0) for feature in features)

    def viterbi(self, emissions: np.ndarray, sequence_starts: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for the concatenated sequences beginning at ``sequence_starts``.

        The Viterbi recursion is a product of max-plus matrices, one per token. A pairwise tree reduction followed by
        backtracking down the same tree finds the best path in a logarithmic number of vectorised steps.
        """
        if not len(emissions):
            return np.zeros(0, np.int64)
        matrices = self.transitions[:, :, None] + np.ascontiguousarray(emissions.T)
        matrices[:, :, sequence_starts] = matrices[OUTSIDE][:, sequence_starts]
        identity = np.where(np.eye(len(TAGS)), 0, -np.inf).astype(matrices.dtype)[
            :, :, None
        ]
        levels = []
        while matrices.shape[2] > 1:
            left = np.ascontiguousarray(matrices[:, :, ::2])
            right = np.concatenate([matrices[:, :, 1::2], identity], axis=2)[
                :, :, : left.shape[2]
            ]
            levels.append((left, right))
            matrices = reduce(
                np.maximum, (left[:, tag, None] + right[None, tag] for tag in TAGS)
            )
        tags = matrices[OUTSIDE].argmax(axis=0)
        for left, right in reversed(levels):
            positions = np.arange(left.shape[2])
            tags = tags[: left.shape[2]]
            midpoint_scores = (
                left[np.append(OUTSIDE, tags[:-1]), :, positions]
                + right[:, tags, positions].T
            )
            tags = np.column_stack([midpoint_scores.argmax(axis=1), tags]).ravel()
        return tags[: len(emissions)]

    def expectations(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute tag marginals and expected transition counts by forward-backward over [position, sequence, tag]."""
        exp_emissions = np.exp(emissions)
        exp_transitions = np.exp(self.transitions)
        forward = np.zeros((len(exp_emissions) + 1, *exp_emissions.shape[1:]))
        forward[0, :, OUTSIDE] = 1
        for position in range(len(exp_emissions)):
            predicted = forward[position] @ exp_transitions
            exp_emissions[position] /= (predicted * exp_emissions[position]).sum(
                axis=1, keepdims=True
            )
            forward[position + 1] = predicted * exp_emissions[position]
        backward = np.ones_like(forward)
        transitions = np.zeros_like(exp_transitions)
        for position in reversed(range(len(exp_emissions))):
            weighted_backward = exp_emissions[position] * backward[position + 1]
            backward[position] = weighted_backward @ exp_transitions.T
            transitions += exp_transitions * (forward[position].T @ weighted_backward)
        return (forward * backward)[1:], transitions

    @classmethod
    def fit(cls, features: np.ndarray, tags: np.ndarray, feature_count: int) -> "Chain":
        """Maximise the L2-regularised likelihood of ``tags`` [position, sequence] given ``features`` [group, ...]."""
        active_features, indices = np.unique(features, return_inverse=True)
        model = cls(
            np.zeros((len(active_features), len(TAGS))),
            np.zeros((len(TAGS), len(TAGS))),
        )
        model.transitions[OUTSIDE, INSIDE] = -np.inf
        observed = np.eye(len(TAGS))[
            np.pad(np.maximum(tags, OUTSIDE), ((1, 0), (0, 0)))
        ]
        observed_transitions = np.einsum("psa,psb->ab", observed[:-1], observed[1:])

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            emissions = model.emissions(indices)
            emissions[tags == PADDING] = [0, -np.inf, -np.inf]
            expected, transitions = model.expectations(emissions)
            errors = np.ascontiguousarray(
                (expected - observed[1:]).reshape(-1, len(TAGS)).T
            )
            tag_grads = [
                sum(
                    np.bincount(group.ravel(), error, len(active_features))
                    for group in indices
                )
                for error in errors
            ]
            return (
                np.column_stack(tag_grads) + REGULARIZATION * model.weights,
                transitions - observed_transitions,
            )

        minimize_adam(model, compute_gradients, FIT_STEPS, LEARNING_RATE)
        weights = np.zeros((feature_count, len(TAGS)))
        weights[active_features] = model.weights - model.weights[:, [OUTSIDE]]
        relative_scores = (
            weights,
            model.transitions - model.transitions[OUTSIDE, OUTSIDE],
        )
        return cls(
            *[
                (np.round(scores / RESOLUTION) * RESOLUTION).astype(np.float32)
                for scores in relative_scores
            ]
        )
