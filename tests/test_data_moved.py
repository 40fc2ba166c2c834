"""Tests for the recommender's shuffle and write volume. All data is synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from reelwise.kernels import bundles
from reelwise.kernels.dense import merge_exclusions
from reelwise.operators.content import MovieContent
from reelwise.operators.top_movies import compute_top_k_lists
from reelwise.operators.user_histories import UserHistories
from reelwise.session import changed_settings
from reelwise.workspace import materialize
from tests.helpers import assert_rows_equal, count_shuffled_rows, table


def test_candidates_and_histories_are_shuffled_in_bundles(spark):
    users = spark.range(2_000).toDF("user_id")
    histories = UserHistories.of(
        users.selectExpr("*", "0L AS movie_id", "1500000000L AS rated_at")
    )
    catalog = spark.range(3).selectExpr(
        "id movie_id", "'Echo' title", "'Drama' genres", "'slow' tag", "2000 AS year"
    )
    candidates = users.selectExpr(
        "*", "array(1L, 2L) AS movie_ids", "array(2D, 1D) AS scores"
    )
    enriched_df = MovieContent.of(catalog).describe(candidates, histories, 2)
    assert count_shuffled_rows(spark, enriched_df.toArrow) < 500


def test_bundling_groups_by_block_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(bundles, "BYTES_PER_DEAL", 500)
    monkeypatch.setattr(bundles, "ROWS_PER_BUNDLE", 4)
    rows = pa.table(
        {
            "id": range(99),
            "block": [n % 3 * 2 for n in range(99)],
            "ids": [[1, 2], None, []] * 33,
        }
    )
    bundled = pa.Table.from_batches(bundles.bundles_by_block(iter(rows.to_batches(7))))
    for index, block in enumerate(bundled["block"].to_pylist()):
        assert set(bundles.unbundle(bundled.slice(index, 1))["block"].to_pylist()) == {
            block
        }
    assert bundles.unbundle(bundled).sort_by("id").equals(rows)


def test_exclusions_are_applied_without_a_join(spark):
    users = spark.range(2_000).selectExpr("id AS user_id", "array(1F) AS features")
    movies = spark.range(3).selectExpr("id AS movie_id", "array(float(id)) AS features")
    top_k = compute_top_k_lists(
        users, movies, 1, exclude=users.selectExpr("user_id", "array(2L) AS movie_ids")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert {tuple(row.movie_ids) for row in top_k.collect()} == {(1,)}
        assert "Join" not in top_k._jdf.queryExecution().executedPlan().toString()


def test_exclusions_are_merged_per_user():
    rows = pa.table(
        {
            "user_id": [7, 5, 9, 7, 7, None, None],
            "excluded": [[1], None, [4], None, [2, 3], [6], None],
        }
    )
    assert merge_exclusions(rows).to_pydict() == {
        "user_id": [5, 7, None],
        "excluded": [[], [1, 2, 3], []],
    }
    assert merge_exclusions(rows.slice(1, 1)).to_pydict() == {
        "user_id": [5],
        "excluded": [[]],
    }
    assert len(merge_exclusions(rows.slice(0, 1))) == 0


def test_materialize_compresses_closely_spaced_ids_to_under_one_byte_each(spark):
    materialized_df = materialize(spark.range(0, 700_000, 7, 1), "ids")
    assert (
        sum(
            Path(uri.removeprefix("file:")).stat().st_size
            for uri in materialized_df.inputFiles()
        )
        < 100_000
    )


def test_top_k_search_shuffles_users_in_bundles(spark):
    users = spark.range(0, 2_000, 1, 2).selectExpr(
        "id AS user_id", "array(1F) AS features"
    )
    top_k = compute_top_k_lists(
        users,
        spark.range(3).selectExpr("id AS movie_id", "array(float(id)) AS features"),
        1,
    )
    assert count_shuffled_rows(spark, top_k.toArrow) < 500


def test_history_filtering_and_aggregation_share_one_shuffle(spark):
    user_id_expr = "if(id < 3000, id % 30, id % 2 + 30) AS user_id"
    ratings = spark.range(0, 4_000, 1, 2).selectExpr(
        user_id_expr, "id AS movie_id", "id AS rated_at"
    )
    users = spark.range(1, 31).toDF("user_id")
    results = []
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                spark,
                lambda: results.append(
                    UserHistories.of(ratings, hot_above=200, only=users)
                ),
            )
            < 5_500
        )
    history_sizes = results[0].users.selectExpr("user_id", "size(rated_movies)")
    assert_rows_equal(history_sizes, [*((user, 100) for user in range(1, 30)), (30, 0)])
    assert_rows_equal(results[0].hot_pairs.groupBy("user_id").count(), [(30, 500)])
    assert (results[0].user_count, results[0].row_count) == (30, 2_900)
