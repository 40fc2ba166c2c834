"""Upper bounds on dot products, computed from a compact summary of each vector."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _sorted_magnitudes(vectors: np.ndarray) -> np.ndarray:
    return -np.sort(-np.abs(vectors))


def _magnitude_gaps(vectors: np.ndarray) -> np.ndarray:
    return -np.diff(_sorted_magnitudes(vectors), append=0)


def _cumulative_magnitudes(vectors: np.ndarray) -> np.ndarray:
    return np.cumsum(_sorted_magnitudes(vectors), axis=1)


@dataclass(frozen=True)
class DotProductBound:
    """Functions mapping user and movie vectors to non-negative summaries whose dot product upper-bounds the exact one.

    Movies are scanned in descending order of their last summary component. The element-wise maximum of the
    remaining summaries gives a single bound for all unscanned movies. A ``thoroughness`` below 1 scales the bound
    down, so the search terminates earlier and becomes approximate.
    """

    of_users: Callable[[np.ndarray], np.ndarray]
    of_movies: Callable[[np.ndarray], np.ndarray]
    thoroughness: float = 1.0


# Cauchy-Schwarz bound, suited to vectors with varying norms.
L2_NORM_BOUND = DotProductBound(_l2_norms, _l2_norms)
# Rearrangement inequality bound, suited to unit vectors: a vector dominated by a few components cannot have a
# high dot product with one whose weight is spread across many.
SORTED_MAGNITUDE_BOUND = DotProductBound(_magnitude_gaps, _cumulative_magnitudes)
