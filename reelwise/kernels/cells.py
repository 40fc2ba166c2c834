"""Upper bounds on dot products, using the principal axes of a user block and a movie block.

In a factor model, a few directions dominate the dot product, especially the one that captures preferences shared
across users. A vector's *sketch* is its leading coordinates plus the residual norm, so the dot product of two
sketches upper-bounds that of the vectors (Li, Chan, Yiu and Mamoulis, SIGMOD 2017). A *cell* groups movies with a
similar first coordinate and a similar norm over the remaining coordinates, so they can share one bound.

The choice of axes only affects how tight the bounds are; they are valid for any vectors.
"""

import math
from collections.abc import Iterator

import numpy as np

from reelwise.kernels.arrays import lengths_to_offsets

MOVIES_PER_CELL = 256
SKETCH_AXES = 13


def second_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the second-moment matrix, scaled to a trace of about 1, with a ridge term to keep it well conditioned."""
    moments = np.nan_to_num(vectors.T @ vectors, posinf=0, neginf=0)
    return moments / (np.trace(moments) or 1) + 1e-6 * np.eye(len(moments))


def _principal_axes(
    user_moments: np.ndarray, movie_moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return user and movie transforms that preserve dot products, with axes in descending order of score variance."""
    cholesky_factor = np.linalg.cholesky(user_moments)
    eigenvalues, eigenvectors = np.linalg.eigh(
        cholesky_factor.T @ movie_moments @ cholesky_factor
    )
    movie_transform = (cholesky_factor @ eigenvectors / eigenvalues**0.25)[:, ::-1]
    return np.linalg.inv(movie_transform).T, np.ascontiguousarray(movie_transform)


def _compute_sketches(vectors: np.ndarray, num_axes: int) -> np.ndarray:
    residuals = vectors[:, num_axes:]
    return np.column_stack(
        [vectors[:, :num_axes], np.sqrt(np.einsum("ij,ij->i", residuals, residuals))]
    )


def _partition_into_cells(
    first_coords: np.ndarray, residual_norms: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each cell's row indices, bucketing by first coordinate and then splitting by residual norm.

    Buckets have fewer rows in both tails, where values are spread out and top recommendations tend to fall.
    """
    num_cells = math.ceil(len(first_coords) / MOVIES_PER_CELL)
    odds = np.geomspace(1 / num_cells, num_cells, 2 * math.isqrt(num_cells - 1))
    for bucket in filter(
        len,
        np.split(
            np.argsort(first_coords),
            (len(first_coords) * odds / (1 + odds)).astype(int),
        ),
    ):
        yield from np.array_split(
            bucket[np.argsort(residual_norms[bucket])],
            math.ceil(len(bucket) / MOVIES_PER_CELL),
        )


class CellIndex:
    """An index that partitions movie vectors into cells.

    ``order`` holds the row indices of ``movies`` sorted by cell, ``borders`` the cell offsets into ``order``, and
    ``sketches`` the movie sketches in the same order.
    """

    def __init__(self, movies: np.ndarray, user_moments: np.ndarray):
        self.centre = movies.mean(axis=0)
        centred = movies - self.centre
        self.for_users, movie_transform = _principal_axes(
            user_moments, second_moments(centred)
        )
        sketches = _compute_sketches(centred @ movie_transform, SKETCH_AXES)
        first_coords, residual_norms = _compute_sketches(sketches, 1).T

        cells = list(_partition_into_cells(first_coords, residual_norms))
        self.order = np.concatenate(cells)
        self.borders = lengths_to_offsets([len(cell) for cell in cells])
        self.extremes = np.maximum.reduceat(
            np.column_stack([first_coords, -first_coords, residual_norms])[self.order],
            self.borders[:-1],
        )
        self.lengths = np.maximum.reduceat(
            _compute_sketches(movies, 0)[self.order], self.borders[:-1]
        )
        self.sketches = sketches[self.order].astype(np.float32)
        self.longest = np.hypot(first_coords, residual_norms).max()

    def of_users(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return user sketches and the offsets to add to user-movie sketch dot products to bound the exact scores.

        Each offset is the user's dot product with the movie centroid plus a margin for float32 rounding error.
        """
        sketches = _compute_sketches(users @ self.for_users, SKETCH_AXES)
        error_margin = (
            2
            * (SKETCH_AXES + 4)
            * np.finfo(np.float32).eps
            * self.longest
            * np.linalg.norm(sketches, axis=1)
        )
        return sketches, users @ self.centre + error_margin

    def limits(self, sketches: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a dot product upper bound per cell and user, given the ``of_users`` output for unit vectors."""
        first_coords, residual_norms = _compute_sketches(sketches, 1).T
        upper_bounds = (
            self.extremes
            @ np.array(
                [first_coords.clip(min=0), (-first_coords).clip(min=0), residual_norms]
            )
            + offsets
        )
        return np.minimum(upper_bounds, self.lengths, out=upper_bounds)
