"""Tests for top-k maximum inner product search: comparison with brute force, and approximate variants."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelwise.kernels import bundles
from reelwise.kernels.bounds import L2_NORM_BOUND, SORTED_MAGNITUDE_BOUND
from reelwise.kernels.dense import top_k_movies
from reelwise.operators import top_movies
from reelwise.operators.top_movies import flatten, compute_top_k_lists
from reelwise.plans import saved_model, saved_model_sql
from tests.helpers import assert_rows_equal, count_shuffled_rows, fetch_sql_rows


def make_users_and_movies(
    seed: int, movie_count: int, coarse: bool
) -> tuple[list[dict], list[dict]]:
    """Generate users and movies with duplicate vectors, zero vectors and skewed norms. `coarse` rounds to cause ties."""
    rng = np.random.default_rng(seed)

    def make_vectors(count: int) -> list[list[float]]:
        values = rng.normal(size=(count, 6)) * rng.lognormal(size=(count, 1))
        values[::3], values[1] = values[0], 0
        return (values.round() if coarse else values).tolist()

    movie_ids = (rng.permutation(movie_count) * 2**33 - 5).tolist()
    movies = [
        {"movie_id": movie_id, "features": features, "year": int(rng.integers(5))}
        for movie_id, features in zip(movie_ids, make_vectors(movie_count))
    ]
    users = [
        {
            "user_id": n,
            "features": features,
            "max_year": n % 7 - 1,
            "excluded": [1, *movie_ids[n :: n % 4 + 1]],
        }
        for n, features in enumerate(make_vectors(40))
    ]
    return users, movies


def brute_force(
    users: list[dict], movies: list[dict], count: int, restricted: bool
) -> list[tuple]:
    rows = []
    for user in users:
        excluded = set(user["excluded"])
        scored = [
            (
                -sum(a * b for a, b in zip(user["features"], movie["features"])),
                movie["movie_id"],
            )
            for movie in movies
            if not restricted
            or (movie["year"] <= user["max_year"] and movie["movie_id"] not in excluded)
        ]
        rows += [
            (user["user_id"], rank, movie, -neg_score)
            for rank, (neg_score, movie) in enumerate(sorted(scored)[:count], 1)
        ]
    return rows


@pytest.mark.parametrize("restricted", [False, True])
@pytest.mark.parametrize("coarse", [False, True])
@pytest.mark.parametrize(
    ("movie_count", "count"), [(4, 10), (700, 1), (3000, 10), (3000, 200)]
)
@pytest.mark.parametrize("bound", [L2_NORM_BOUND, SORTED_MAGNITUDE_BOUND])
def test_single_block_search_matches_brute_force(
    movie_count, count, coarse, restricted, bound
):
    users, movies = make_users_and_movies(movie_count, movie_count, coarse)
    users_table = pa.Table.from_pylist(users).drop_columns(
        [] if restricted else ["max_year", "excluded"]
    )
    top_k = top_k_movies(
        users_table, pa.Table.from_pylist(movies), count, None, bound
    ).to_pylist()
    actual = [
        (row["user_id"], rank, movie)
        for row in top_k
        for rank, movie in enumerate(row["movie_ids"], 1)
    ]
    assert actual == [row[:3] for row in brute_force(users, movies, count, restricted)]


@pytest.mark.parametrize(("coarse", "restricted"), [(False, False), (True, True)])
@pytest.mark.parametrize("bound", [L2_NORM_BOUND, SORTED_MAGNITUDE_BOUND])
def test_multi_block_search_matches_brute_force(spark, coarse, restricted, bound):
    users, movies = make_users_and_movies(1, 200, coarse)
    users_df = spark.createDataFrame(pa.Table.from_pylist(users))
    top_k = compute_top_k_lists(
        users_df.select("user_id", "features", *(["max_year"] if restricted else [])),
        spark.createDataFrame(pa.Table.from_pylist(movies)),
        count=10,
        exclude=(
            users_df.selectExpr("user_id", "excluded AS movie_ids")
            if restricted
            else None
        ),
        movies_per_block=16,
        bound=bound,
    )
    assert_rows_equal(flatten(top_k), brute_force(users, movies, 10, restricted))


def test_multi_block_search_shuffles_each_vector_only_once(spark, monkeypatch):
    monkeypatch.setattr(top_movies, "MIN_USERS_PER_BLOCK", 10)
    monkeypatch.setattr(bundles, "ROWS_PER_BUNDLE", 4)
    users, movies = make_users_and_movies(3, 400, coarse=True)
    factor_dfs = [
        spark.createDataFrame(pa.Table.from_pylist(rows).select([0, 1])).coalesce(2)
        for rows in (users, movies)
    ]
    expected = brute_force(users, movies, 10, restricted=False)
    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: assert_rows_equal(
            flatten(compute_top_k_lists(*factor_dfs, 10, movies_per_block=50)), expected
        ),
    )
    assert shuffled_row_count <= len(users) + len(movies) + 10


def test_top_k_lists_are_merged_across_block_groups(spark, monkeypatch):
    monkeypatch.setattr(top_movies, "BLOCKS_PER_SHELF", 2)
    users, movies = make_users_and_movies(4, 200, coarse=True)
    users_df, movies_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (users, movies)
    )
    exclusions_df = users_df.selectExpr("user_id", "excluded AS movie_ids")
    top_k = compute_top_k_lists(
        users_df.drop("excluded"), movies_df, 10, exclusions_df, movies_per_block=50
    )
    assert_rows_equal(flatten(top_k), brute_force(users, movies, 10, restricted=True))


def test_early_termination_satisfies_error_bound():
    users, movies = (
        pa.Table.from_pylist(rows).select([0, 1])
        for rows in make_users_and_movies(2, 30_000, coarse=False)
    )
    bounds = L2_NORM_BOUND, replace(L2_NORM_BOUND, thoroughness=0.5)
    exact, approx = (
        top_k_movies(users, movies, 50, None, bound)["scores"].to_pylist()
        for bound in bounds
    )
    assert exact != approx
    assert all(
        approx_scores[-1] >= 0.5 * exact_scores[-1]
        for approx_scores, exact_scores in zip(approx, exact)
    )


def test_approximate_search_returns_exact_scores_with_high_recall(spark, data_dir):
    rows = saved_model.approx_recommend_all(spark, data_dir).collect()
    exact_rows = fetch_sql_rows(saved_model_sql.top_predictions_sql(10**6), data_dir)
    exact_scores = {
        (user, movie): predicted for user, movie, _, predicted in exact_rows
    }
    cutoff_by_user = {
        user: predicted for user, _, rank, predicted in exact_rows if rank == 10
    }
    assert (
        len({(row.user_id, row.movie_id) for row in rows})
        == len(rows)
        == 10 * len(cutoff_by_user)
    )
    assert all(
        row.predicted == pytest.approx(exact_scores[row.user_id, row.movie_id])
        for row in rows
    )
    assert (
        np.mean([row.predicted >= cutoff_by_user[row.user_id] - 1e-9 for row in rows])
        >= 0.95
    )


def test_prediction_quantiles(spark, data_dir):
    values = sorted(
        row[-1] for row in fetch_sql_rows(saved_model_sql.TOP_TEN, data_dir)
    )
    rows = sorted(saved_model.approx_prediction_quantiles(spark, data_dir).collect())
    assert [row.pct for row in rows] == [0, 25, 50, 75, 100]
    assert (rows[0].predicted, rows[-1].predicted) == (values[0], values[-1])
    for row in rows:
        assert abs(values.index(row.predicted) / len(values) - row.pct / 100) <= 0.01
        assert (row.value_count, row.mean_predicted) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
