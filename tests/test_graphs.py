"""Tests comparing clustering and community detection with sequential reference implementations."""

import random
from collections import Counter

import pytest

from reelwise.operators import skew
from reelwise.operators.clusters import find_movie_clusters
from reelwise.operators.communities import find_communities, summarise_communities
from tests.helpers import assert_rows_equal, make_df

EDGE_SCHEMA = "source_movie long, target_movie long, similarity double"


def connected_components(edges: list[tuple]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge[:2]}
    for a, b, _ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def community_degrees(edges: list[tuple], labels: dict[int, int]) -> Counter:
    return Counter(labels[node] for edge in edges for node in edge[:2])


def modularity(edges: list[tuple], labels: dict[int, int]) -> float:
    internal_edge_count = sum(labels[a] == labels[b] for a, b, _ in edges)
    return internal_edge_count / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2
        for degree in community_degrees(edges, labels).values()
    )


def find_best_merge(
    edges: list[tuple], labels: dict[int, int]
) -> tuple[int, int] | None:
    degrees = community_degrees(edges, labels)
    cross_edge_counts = Counter(
        tuple(sorted((labels[a], labels[b])))
        for a, b, _ in edges
        if labels[a] != labels[b]
    )
    gains = {
        (a, b): 2 * len(edges) * count - degrees[a] * degrees[b]
        for (a, b), count in cross_edge_counts.items()
    }
    return max(
        (pair for pair, gain in gains.items() if gain > 0), key=gains.get, default=None
    )


def greedy_modularity(edges: list[tuple]) -> float:
    labels = {node: node for edge in edges for node in edge[:2]}
    while pair := find_best_merge(edges, labels):
        labels = {
            node: pair[0] if label == pair[1] else label
            for node, label in labels.items()
        }
    return modularity(edges, labels)


def assert_good_communities(rows: list, edges: list[tuple]) -> None:
    labels = {row.movie_id: row.community_id for row in rows}
    assert len(labels) == len(rows)
    self_loops = [(node, node, 1.0) for edge in edges for node in edge[:2]]
    assert (
        connected_components(
            [edge for edge in edges if labels[edge[0]] == labels[edge[1]]] + self_loops
        )
        == labels
    )
    sizes = Counter(labels.values())
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert find_best_merge(edges, labels) is None
    assert [*{row.modularity for row in rows}] == [
        pytest.approx(modularity(edges, labels))
    ]
    assert modularity(edges, labels) >= greedy_modularity(edges) - 0.05


def test_clusters_match_connected_components_for_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    pairs = {(n, n + 1) for n in range(-50, 250)} | {
        (n, 2**40) for n in range(1000, 1200)
    }
    pairs |= {tuple(sorted(rng.sample(range(2000, 2300), 2))) for _ in range(150)}
    edges = [(a, b, 0.7) for a, b in pairs]
    labels = connected_components(edges)
    sizes = Counter(labels.values())
    edge_counts = Counter(labels[a] for a, _ in pairs)
    expected = [
        (node, label, sizes[label], edge_counts[label])
        for node, label in labels.items()
    ]
    assert_rows_equal(
        find_movie_clusters(make_df(spark, edges, EDGE_SCHEMA), edges_per_block=100),
        expected,
    )


def test_two_triangles_are_two_communities(spark):
    edges = [
        (1, 2, 0.9),
        (1, 3, 0.9),
        (2, 3, 0.9),
        (4, 5, 0.8),
        (4, 6, 0.8),
        (5, 6, 0.8),
        (3, 4, 0.7),
    ]
    expected = [(node, 1 if node <= 3 else 4, 3, 5 / 14) for node in range(1, 7)]
    assert_rows_equal(find_communities(make_df(spark, edges, EDGE_SCHEMA)), expected)


def test_community_summary(spark):
    edges = make_df(
        spark,
        [(a, b, 0.9) for a, b in [(1, 2), (2, 3), (4, 5), (3, 4), (3, 5)]],
        EDGE_SCHEMA,
    )
    members = make_df(
        spark,
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)],
        "movie_id long, community_id long",
    )
    titles = make_df(spark, [(2, "Echo")], "movie_id long, title string")
    assert_rows_equal(
        summarise_communities(members, edges, titles),
        [(1, 3, 2, 2, 2, "Echo"), (4, 2, 1, 2, 4, None)],
    )


def test_high_similarity_bridge_does_not_merge_two_triangles(spark):
    edges = [
        (1, 2, 0.7),
        (1, 3, 0.8),
        (2, 3, 0.8),
        (4, 5, 0.8),
        (4, 6, 0.8),
        (5, 6, 0.7),
        (3, 4, 0.99),
    ]
    assert_good_communities(
        find_communities(make_df(spark, edges, EDGE_SCHEMA)).collect(), edges
    )


def test_finds_planted_communities_regardless_of_row_order_and_salting(
    spark, monkeypatch
):
    rng = random.Random(2)
    pairs = [
        (a, b)
        for b in range(90)
        for a in range(b)
        if rng.random() < (0.5 if a % 6 == b % 6 else 0.01)
    ]
    edges = [
        (a, b, rng.uniform(0.6, 1))
        for a, b in pairs + [(100, leaf) for leaf in range(101, 140)]
    ]
    rows = find_communities(make_df(spark, edges, EDGE_SCHEMA)).collect()
    assert_good_communities(rows, edges)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 5)
    assert_rows_equal(
        find_communities(make_df(spark, edges[::-1], EDGE_SCHEMA).repartition(3)), rows
    )


@pytest.mark.parametrize(
    ("nodes", "groups", "inside", "outside"), [(120, 4, 0.12, 0.01), (60, 3, 0.2, 0.02)]
)
def test_sparse_graphs_with_few_triangles_and_random_weights(
    spark, nodes, groups, inside, outside
):
    rng = random.Random(nodes)
    edge_probs = {
        (a, b): inside if a % groups == b % groups else outside
        for b in range(nodes)
        for a in range(b)
    }
    edges = [
        (a, b, rng.uniform(0.6, 1))
        for (a, b), prob in edge_probs.items()
        if rng.random() < prob
    ]
    assert_good_communities(
        find_communities(make_df(spark, edges, EDGE_SCHEMA)).collect(), edges
    )


def test_empty_graph_has_no_communities_or_clusters(spark):
    assert find_communities(make_df(spark, [], EDGE_SCHEMA)).isEmpty()
    assert find_movie_clusters(make_df(spark, [], EDGE_SCHEMA)).isEmpty()
