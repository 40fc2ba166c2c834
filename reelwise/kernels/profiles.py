"""Content profiles for a block of users, and their cosine similarity to candidate movies.

``movies`` holds the sparse vectors (``buckets``, ``weights``) of the catalog movies referenced by the block.
Each row of ``users`` stores the rating history in ``rated_movies`` and ``rated_times``, latest first. If a
history is too long for one row, ``summed`` holds the pre-aggregated sum of its vectors instead.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import (
    to_list_array,
    matrix_to_list_array,
    to_ragged_array,
    spans,
)

USERS_PER_CHUNK = 500


class _MovieVectors:
    def __init__(self, movies: pa.Table, width: int):
        self.ids = movies["movie_id"].combine_chunks()
        self.years = movies["year"].combine_chunks()
        offsets, self.buckets = to_ragged_array(movies["buckets"])
        self.weights = to_ragged_array(movies["weights"])[1]
        self.width = width
        # Append an empty sentinel row for movies missing from the catalog.
        self.starts = offsets
        self.sizes = np.append(np.diff(offsets), 0)
        movie_indices = np.repeat(np.arange(len(offsets)), self.sizes)
        self.norms = np.sqrt(np.bincount(movie_indices, self.weights**2, len(offsets)))

    def locate(
        self, movie_id_lists: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten per-user movie id lists and return their offsets, and the user and movie index of each id."""
        offsets, movie_ids = to_ragged_array(movie_id_lists)
        movie_indices = (
            pc.index_in(movie_ids, value_set=self.ids)
            .fill_null(len(self.ids))
            .to_numpy()
        )
        return (
            offsets,
            np.repeat(np.arange(len(movie_id_lists)), np.diff(offsets)),
            movie_indices,
        )

    def entries(
        self, offsets: np.ndarray, user_indices: np.ndarray, movie_indices: np.ndarray
    ):
        """Yield the user slice, id slice, vector sizes, flat profile indices and weights for each chunk of users."""
        for start in range(0, len(offsets) - 1, USERS_PER_CHUNK):
            user_slice = slice(start, min(start + USERS_PER_CHUNK, len(offsets) - 1))
            id_slice = slice(offsets[user_slice.start], offsets[user_slice.stop])
            sizes = self.sizes[movie_indices[id_slice]]
            entry_indices = spans(self.starts[movie_indices[id_slice]], sizes)
            flat_indices = (
                np.repeat((user_indices[id_slice] - start) * self.width, sizes)
                + self.buckets[entry_indices]
            )
            yield user_slice, id_slice, sizes, flat_indices, self.weights[entry_indices]

    def sums(self, users: pa.Table, history: tuple) -> np.ndarray:
        profiles = np.zeros((len(users), self.width))
        profiles[users["summed"].is_valid().to_numpy()] = to_ragged_array(
            users["summed"]
        )[1].reshape(-1, self.width)
        for user_slice, _, _, flat_indices, weights in self.entries(*history):
            profiles[user_slice] += np.bincount(
                flat_indices, weights, profiles[user_slice].size
            ).reshape(-1, self.width)
        return profiles


def filter_referenced_movies(
    users: pa.Table, id_columns: list[str], catalog_parts: Iterable[pa.Table]
) -> pa.Table:
    """Return the movies in ``catalog_parts`` referenced by any of the users' ``id_columns`` arrays."""
    referenced_ids = pc.unique(
        pa.chunked_array(
            [ids.flatten() for name in id_columns for ids in users[name].chunks]
        )
    )
    return pa.concat_tables(
        part.filter(pc.is_in(part["movie_id"], referenced_ids))
        for part in catalog_parts
    )


def with_candidates(rows: pa.Table) -> pa.Table:
    """Merge a union of candidate rows and history rows into one row per user, keeping only users who have both."""
    is_candidate_row = rows["movie_ids"].is_valid()
    candidate_columns = ["movie_ids", "scores"]
    candidates = rows.select(["user_id", *candidate_columns]).filter(is_candidate_row)
    histories = rows.drop_columns(candidate_columns).filter(pc.invert(is_candidate_row))
    history_indices = pc.index_in(
        candidates["user_id"], histories["user_id"].combine_chunks(), skip_nulls=True
    )
    candidates = (
        candidates.append_column("place", history_indices)
        .filter(history_indices.is_valid())
        .sort_by("place")
    )
    history_indices, group_starts = np.unique(
        candidates["place"].to_numpy(), return_index=True
    )
    users = histories.take(history_indices)
    for name in candidate_columns:
        offsets, values = to_ragged_array(candidates[name])
        users = users.append_column(
            name,
            to_list_array(np.diff(offsets[group_starts], append=offsets[-1]), values),
        )
    return users


def summed_profiles(
    users: pa.Table, movies: pa.Table, width: int
) -> dict[str, pa.Array]:
    """Return each user's summed vector (``total``) and the number of their ``rated_movies`` found in the catalog."""
    movie_vectors = _MovieVectors(movies, width)
    history = _, user_indices, movie_indices = movie_vectors.locate(
        users["rated_movies"]
    )
    matched_counts = np.bincount(
        user_indices[movie_indices < len(movies)], minlength=len(users)
    )
    return {
        "total": matrix_to_list_array(movie_vectors.sums(users, history)),
        "listed_rows": pa.array(matched_counts),
    }


def candidate_facts(
    users: pa.Table, movies: pa.Table, width: int
) -> dict[str, pa.Array]:
    """Return each candidate's year, cosine similarity to the profile and latest rating time, aligned with ``movie_ids``.

    The similarity is null for a movie missing from the catalog, and 0 if either vector is zero.
    """
    movie_vectors = _MovieVectors(movies, width)
    history = _, rater_indices, rated_movie_indices = movie_vectors.locate(
        users["rated_movies"]
    )
    candidates = offsets, user_indices, movie_indices = movie_vectors.locate(
        users["movie_ids"]
    )
    profiles = movie_vectors.sums(users, history)
    dot_products = np.zeros(len(movie_indices))
    for user_slice, id_slice, sizes, flat_indices, weights in movie_vectors.entries(
        *candidates
    ):
        candidate_indices = np.repeat(np.arange(len(sizes)), sizes)
        dot_products[id_slice] = np.bincount(
            candidate_indices,
            weights * profiles[user_slice].ravel()[flat_indices],
            len(sizes),
        )
    norms = (
        np.linalg.norm(profiles, axis=1)[user_indices]
        * movie_vectors.norms[movie_indices]
    )
    similarities = np.minimum(dot_products / np.where(norms > 0, norms, 1), 1)

    is_missing = movie_indices == len(movies)
    lengths = np.diff(offsets)
    latest_rating_indices = pc.index_in(
        movie_indices * np.int64(len(users)) + user_indices,
        pa.array(rated_movie_indices * np.int64(len(users)) + rater_indices),
    )
    return {
        "years": to_list_array(
            lengths, movie_vectors.years.take(pa.array(movie_indices, mask=is_missing))
        ),
        "similarities": to_list_array(lengths, pa.array(similarities, mask=is_missing)),
        "times": to_list_array(
            lengths,
            users["rated_times"].combine_chunks().flatten().take(latest_rating_indices),
        ),
    }
