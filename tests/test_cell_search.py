"""Tests for cell-based search with fitted bounds: exactness, pruning and memory use. All vectors are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelwise.kernels import dense
from reelwise.kernels.arrays import matrix_to_list_array
from reelwise.kernels.bundles import unbundle
from reelwise.kernels.cells import MOVIES_PER_CELL
from reelwise.kernels.dense import top_k_movies, top_k_across_blocks
from reelwise.operators import top_movies
from tests.test_top_movies import brute_force, make_users_and_movies

VECTOR_DIM = 50


def factors(draw: np.random.Generator, count: int) -> np.ndarray:
    """Generate realistic latent factors: one shared direction plus components with decaying variance."""
    return draw.normal(size=(count, VECTOR_DIM)) * 0.4 * 0.9 ** np.arange(
        VECTOR_DIM
    ) + 1.8 * (np.arange(VECTOR_DIM) == 0)


VECTOR_GENERATORS = {
    "factors": factors,
    "no_direction": lambda draw, count: draw.normal(size=(count, VECTOR_DIM)),
    "ties": lambda draw, count: (2 * factors(draw, count)).round(),
    "one_line": lambda draw, count: draw.integers(-9, 9, (count, 1))
    * np.ones(VECTOR_DIM),
    "unequal_axes": lambda draw, count: draw.normal(size=(count, VECTOR_DIM))
    * 10.0 ** draw.integers(-6, 3, VECTOR_DIM),
    "nearly_equal": lambda draw, count: 1
    + 1e-6 * draw.normal(size=(count, VECTOR_DIM)),
    "zero": lambda draw, count: np.zeros((count, VECTOR_DIM)),
}


def make_vectors_table(id_column: str, vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {id_column: np.arange(len(vectors)), "features": matrix_to_list_array(vectors)}
    )


def split_into_blocks(movies: pa.Table, block_size: int) -> list[pa.Table]:
    return [
        movies.slice(start, block_size) for start in range(0, len(movies), block_size)
    ]


@pytest.mark.parametrize("decimals", [None, 1])
@pytest.mark.parametrize("kind", VECTOR_GENERATORS)
def test_top_k_matches_brute_force_across_vector_distributions(
    kind, decimals, monkeypatch
):
    monkeypatch.setattr(dense, "CONTENDERS_PER_CHUNK", 10_000)
    rng = np.random.default_rng(5)
    users = VECTOR_GENERATORS[kind](rng, 80)
    movies = VECTOR_GENERATORS[kind](rng, 6_001)
    users[0], users[1] = 0, -users[1]
    scores = users @ movies.T
    expected = np.argsort(
        -(scores if decimals is None else scores.round(decimals)), kind="stable"
    )[:, :20].tolist()
    users_table = make_vectors_table("user_id", users)
    movies_table = make_vectors_table("movie_id", movies).take(
        rng.permutation(len(movies))
    )
    single_block_result = top_k_movies(users_table, movies_table, 20, decimals, None)
    assert single_block_result["movie_ids"].to_pylist() == expected
    assert top_k_across_blocks(
        users_table, split_into_blocks(movies_table, 2_000), 20, decimals, None
    ).equals(single_block_result)


@pytest.mark.parametrize("coarse", [False, True])
@pytest.mark.parametrize(("movie_count", "count"), [(4, 10), (700, 1), (3000, 200)])
def test_year_and_exclusion_filters_apply_in_every_cell(movie_count, count, coarse):
    users, movies = make_users_and_movies(movie_count, movie_count, coarse)
    top_k = top_k_movies(
        pa.Table.from_pylist(users), pa.Table.from_pylist(movies), count, None, None
    ).to_pylist()
    actual = [
        (row["user_id"], rank, movie)
        for row in top_k
        for rank, movie in enumerate(row["movie_ids"], 1)
    ]
    assert actual == [
        row[:3] for row in brute_force(users, movies, count, restricted=True)
    ]


def measure_scored_movies(
    users: np.ndarray, movies: np.ndarray, monkeypatch
) -> tuple[float, float]:
    """Return the mean number of movies scored per user and the mean number that no norm bound could prune."""
    scored_counts = []
    original_hits = dense._CellSearcher._hits

    def counting_hits(searcher, approx_users, short, active, cell, rule_out):
        scored_counts.append(len(active) * (cell.stop - cell.start))
        return original_hits(searcher, approx_users, short, active, cell, rule_out)

    monkeypatch.setattr(dense._CellSearcher, "_hits", counting_hits)
    top_k = top_k_movies(
        make_vectors_table("user_id", users),
        make_vectors_table("movie_id", movies),
        10,
        None,
        None,
    )
    min_norms = np.array(top_k["scores"].to_pylist())[:, -1] / np.linalg.norm(
        users, axis=1
    )
    return sum(scored_counts) / len(users), (
        np.linalg.norm(movies, axis=1) >= min_norms[:, None]
    ).sum() / len(users)


def test_prunes_most_movies_when_norm_bound_is_loose(monkeypatch):
    """Scaling an axis up for users and down for movies changes their norms but preserves every dot product."""
    rng = np.random.default_rng(6)
    axis_scale = 3.0 ** (-1) ** np.arange(VECTOR_DIM)
    mean_scored, norm_baseline = measure_scored_movies(
        factors(rng, 200) * axis_scale, factors(rng, 50_000) / axis_scale, monkeypatch
    )
    assert mean_scored < 0.1 * norm_baseline


def test_pruning_is_comparable_to_norm_bound_when_norms_are_selective(monkeypatch):
    rng = np.random.default_rng(6)
    mean_scored, norm_baseline = measure_scored_movies(
        factors(rng, 100), factors(rng, 50_000), monkeypatch
    )
    assert mean_scored < norm_baseline + 4 * MOVIES_PER_CELL


def test_peak_memory_stays_below_full_score_matrix_for_near_duplicate_movies():
    rng = np.random.default_rng(7)
    users = make_vectors_table("user_id", rng.normal(size=(100, 4)))
    movies = make_vectors_table("movie_id", 1 + 1e-9 * rng.normal(size=(20_000, 4)))
    tracemalloc.start()
    try:
        top_k_movies(users, movies, 10, None, None)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(users) * len(movies)


def test_stores_full_catalog_with_largest_norms_first(spark):
    movies = spark.range(200).selectExpr(
        "id AS movie_id", "array(float(id), 1F) AS features"
    )
    stored_ids = unbundle(
        top_movies._store_largest_norms_first(movies, 4).coalesce(1).toArrow()
    )["movie_id"].to_pylist()
    assert sorted(stored_ids) == list(range(200))
    assert sorted(stored_ids[:50]) == list(range(150, 200))
