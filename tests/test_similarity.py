"""Tests comparing sparse similarity search with brute force, using tiles small enough to cover every code path."""

import numpy as np
import pytest
from reelwise.operators import neighbours
from tests.helpers import assert_rows_equal, make_df

NUM_MOVIES = 150


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Build TF-IDF vectors with common and rare terms. A third are identical, one has no terms and one has all."""
    rng = np.random.default_rng(3)
    term_counts = rng.integers(1, 4, (NUM_MOVIES, 90)) * (
        rng.random((NUM_MOVIES, 90)) < 1 / np.arange(1.5, 91.5)
    )
    term_counts[::3], term_counts[1], term_counts[2] = term_counts[4], 0, 1
    return term_counts * np.log((NUM_MOVIES + 1) / ((term_counts > 0).sum(axis=0) + 1))


@pytest.fixture(scope="module")
def weights(spark, vectors):
    doc_freq = (vectors > 0).sum(axis=0)
    rows = [
        (movie, f"t{term}", doc_freq[term], vectors[movie, term])
        for movie, term in zip(*vectors.nonzero())
    ]
    return make_df(spark, rows, "movie_id long, term string, df long, weight double")


@pytest.fixture(scope="module")
def cosines(vectors) -> list[list[float]]:
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    return (unit_vectors @ unit_vectors.T).tolist()


@pytest.mark.parametrize(("head_size", "tile_side"), [(3, 5), (200, 1000)])
def test_nearest_movies_match_brute_force(weights, cosines, head_size, tile_side):
    expected = []
    for movie, row in enumerate(cosines):
        candidates = sorted(
            (-round(cosine, 9), other)
            for other, cosine in enumerate(row)
            if other != movie and cosine > 0
        )
        expected += [
            (movie, rank, other, row[other])
            for rank, (_, other) in enumerate(candidates[:10], 1)
        ]
    assert_rows_equal(
        neighbours.find_nearest_movies(
            weights, head_size=head_size, tile_side=tile_side
        ),
        expected,
    )


def test_approximate_neighbours_satisfy_error_bound(weights, cosines):
    rows = neighbours.find_nearest_movies(
        weights, thoroughness=0.5, head_size=3
    ).collect()
    assert all(
        row.similarity == pytest.approx(cosines[row.movie_id][row.similar_movie_id])
        for row in rows
    )
    for kth_row in (row for row in rows if row.rank == 10):
        seen_ids = {kth_row.movie_id} | {
            row.similar_movie_id for row in rows if row.movie_id == kth_row.movie_id
        }
        omitted_similarities = [
            cosine
            for other, cosine in enumerate(cosines[kth_row.movie_id])
            if other not in seen_ids
        ]
        assert max(omitted_similarities) <= kth_row.similarity / 0.5
