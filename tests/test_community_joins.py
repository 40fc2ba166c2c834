"""Tests for shuffle volume and join strategies in community detection on a dense synthetic graph."""

import pytest

from reelwise.operators import communities, skew
from reelwise.session import changed_settings
from reelwise.workspace import materialize
from tests.helpers import assert_rows_equal, make_df, count_shuffled_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
CLIQUE_SIZE = 150
EDGES_PER_CLIQUE = CLIQUE_SIZE * (CLIQUE_SIZE - 1) // 2


@pytest.fixture(scope="module")
def edges(spark):
    """Build two cliques, with each movie also linked to its counterpart in the other clique."""
    pairs_df = spark.range(4 * CLIQUE_SIZE**2).selectExpr(
        f"id DIV {2 * CLIQUE_SIZE} a",
        f"id % {2 * CLIQUE_SIZE} b",
        "0.7 + id % 97 / 1e3",
    )
    edges_df = pairs_df.filter(
        f"a < b AND (a DIV {CLIQUE_SIZE} = b DIV {CLIQUE_SIZE} OR b = a + {CLIQUE_SIZE})"
    )
    return materialize(
        edges_df.toDF("source_movie", "target_movie", "similarity").coalesce(1), "edges"
    )


def test_community_summary_does_not_shuffle_edges(spark, edges):
    members = spark.range(2 * CLIQUE_SIZE).selectExpr(
        "id AS movie_id", f"id - id % {CLIQUE_SIZE} AS community_id"
    )
    expected = [
        (community_id, CLIQUE_SIZE, EDGES_PER_CLIQUE, CLIQUE_SIZE, community_id, None)
        for community_id in (0, CLIQUE_SIZE)
    ]
    with changed_settings(spark, NO_BROADCAST_CONF):
        summary = communities.summarise_communities(
            members, edges, make_df(spark, [], "movie_id long, title string")
        )
        assert (
            count_shuffled_rows(spark, lambda: assert_rows_equal(summary, expected))
            < EDGES_PER_CLIQUE
        )


def test_broadcast_and_salted_joins_find_the_same_communities(edges, monkeypatch):
    sampled_edges = edges.filter("pmod(hash(source_movie, target_movie), 25) = 0")
    monkeypatch.setattr(communities, "MAX_SORTED_EDGES", 0)
    monkeypatch.setattr(communities, "NODES_PER_SLICE", CLIQUE_SIZE)
    expected = communities.find_communities(sampled_edges, is_stored=True).collect()
    monkeypatch.undo()
    monkeypatch.setattr(communities, "MAX_BROADCAST_LABELS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 5)
    assert_rows_equal(communities.find_communities(sampled_edges), expected)
