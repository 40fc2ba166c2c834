"""Tests for shuffle volume and executor disk cleanup in long-running jobs. All data is synthetic."""

import numpy as np
import pytest

from reelwise.operators import communities
from reelwise.operators.content import MovieContent
from reelwise.operators.hybrid import HybridRanker, blend_signals
from reelwise.operators.user_histories import UserHistories
from reelwise.session import changed_settings
from reelwise.sources.models import FactorModel
from reelwise.workspace import materialize
from tests.helpers import assert_rows_equal, make_df, count_shuffled_rows, table


def spy_on_shuffle_cleanup(spark, monkeypatch, target, func_name: str) -> list[bool]:
    """Patch a function to record, for each call, whether Spark deletes shuffle files without waiting for GC."""
    cleanup_flags = []
    original = getattr(target, func_name)

    def spy(*args, **kwargs):
        cleanup_flags.append(
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        return original(*args, **kwargs)

    monkeypatch.setattr(target, func_name, spy)
    return cleanup_flags


@pytest.fixture(scope="module")
def ratings(spark):
    return table(
        spark,
        "ratings",
        [(n % 23, n % 31, 1.0 + n % 5, 1_500_000_000 + n) for n in range(400)],
    )


@pytest.fixture(scope="module")
def model(spark):
    vectors = np.random.default_rng(1).random((2, 31, 4)).tolist()
    return FactorModel(
        *(
            table(spark, f"{entity}_factors", enumerate(v))
            for entity, v in zip(("user", "movie"), vectors)
        )
    )


@pytest.fixture(scope="module")
def catalog(spark):
    metadata_exprs = [
        "concat('Echo ', id) AS title",
        "'Drama' AS genres",
        "'slow' AS tag",
        "2000 AS year",
    ]
    return spark.range(100).selectExpr("id AS movie_id", *metadata_exprs)


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        changed_settings(spark, {"reelwise.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("reelwise.example", None) == "on"
    assert spark.conf.get("reelwise.example", None) is None


def test_skewed_user_does_not_force_row_level_shuffle_of_all_candidates(spark, catalog):
    ratings_df = spark.range(5_300).selectExpr(
        "greatest(id - 5000, 0) AS user_id", "id AS movie_id", "2e9 + id AS rated_at"
    )
    histories = UserHistories.of(
        ratings_df.withColumn("rated_at", ratings_df["rated_at"].cast("bigint")),
        hot_above=100,
    )
    ranker = HybridRanker(histories, MovieContent.of(catalog))
    candidates = spark.range(300).selectExpr(
        "id AS user_id", "sequence(0L, 99L) movie_ids", "array_repeat(1D, 100) scores"
    )
    candidates = materialize(candidates, "candidates")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert (
            count_shuffled_rows(
                spark, lambda: blend_signals(ranker.signals(candidates)).toArrow()
            )
            < 300 * 100
        )


def test_community_detection_joins_sketches_in_slices_with_shuffle_cleanup(
    spark, monkeypatch
):
    pairs = [(1, 2), (1, 3), (2, 3), (4, 5), (4, 6), (5, 6), (3, 4)]
    edges = make_df(
        spark,
        [(*pair, 0.8) for pair in pairs],
        "source_movie long, target_movie long, similarity double",
    )
    monkeypatch.setattr(communities, "EDGES_PER_SLICE", 4)
    cleanup_flags = spy_on_shuffle_cleanup(
        spark, monkeypatch, communities, "spread_join"
    )
    assert_rows_equal(
        communities.find_communities(edges),
        [(node, 1 if node <= 3 else 4, 3, 5 / 14) for node in range(1, 7)],
    )
    assert cleanup_flags == [True] * 4
