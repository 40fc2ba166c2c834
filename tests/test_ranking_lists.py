"""Tests for ranking candidates stored as per-user arrays. All data is synthetic."""

import pytest

from reelwise.operators.content import MovieContent
from reelwise.operators.hybrid import HybridRanker, blend_signals
from reelwise.operators.user_histories import UserHistories
from reelwise.workspace import materialize
from tests.helpers import assert_rows_equal, make_df, count_shuffled_rows

NUM_USERS = 2_000


@pytest.fixture(scope="module")
def ranker(spark):
    metadata_exprs = [
        "'Echo' AS title",
        "'Drama' AS genres",
        "'slow' AS tag",
        "if(id = 4, 2030, 2000) AS year",
    ]
    ratings = spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "0L AS movie_id", "1500000000L AS rated_at"
    )
    content = MovieContent.of(
        spark.range(5).selectExpr("id AS movie_id", *metadata_exprs)
    )
    return HybridRanker(UserHistories.of(ratings), content)


def test_ranking_shuffles_each_candidate_list_and_history_once(spark, ranker):
    candidates = spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "sequence(0L, 4L) movie_ids", "array_repeat(1D, 5) scores"
    )
    candidates = materialize(candidates, "candidates")
    assert (
        count_shuffled_rows(
            spark, lambda: blend_signals(ranker.signals(candidates)).toArrow()
        )
        < 2.5 * NUM_USERS
    )


def test_multiple_candidate_lists_per_user_are_ranked_together(spark, ranker):
    rows = [
        (1, [4, 3, 99], [9.0, 2.0, 8.0]),
        (2, [4], [1.0]),
        (1, [2, 1], [4.0, 2.0]),
        (3, [], []),
        (-1, [1], [1.0]),
    ]
    ranked_df = blend_signals(
        ranker.signals(
            make_df(
                spark, rows, "user_id long, movie_ids array<long>, scores array<double>"
            )
        )
    )
    expected = [(1, 1, 2, 1.0), (1, 2, 1, 0.5), (1, 3, 3, 0.5)]
    assert_rows_equal(
        ranked_df.select("user_id", "rank", "movie_id", "norm_rating"), expected
    )
