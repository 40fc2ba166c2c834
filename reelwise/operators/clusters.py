"""Connected components of the movie graph, computed by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelwise.kernels.graphs import local_roots
from reelwise.operators.blocks import block_count, group_by_block
from reelwise.operators.skew import spread_join
from reelwise.workspace import materialize

LABELS_SCHEMA = "node bigint, label bigint"
MIN_EDGES_PER_BLOCK = 20_000
MAX_EDGES_PER_BLOCK = 2_000_000


def _resolve_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose successive label mappings to get the final ``label`` of each ``node`` in the first mapping."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        relabelled = spread_join(
            mapping, labels.toDF("label", "later"), "label", "node", "left"
        )
        labels = relabelled.selectExpr("node", "coalesce(later, label) AS label")
    return labels


def label_connected_components(
    edges: DataFrame, edges_per_block: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Assign a connected component ``label`` to every ``node`` in the materialized ``(a, b)`` edge list.

    Each block of edges is reduced to star graphs. A node that appears in several blocks connects their roots,
    and those edges form the next, smaller graph. Edges are hash-partitioned on both endpoints, so high-degree
    nodes cause no skew. The iteration count grows with the logarithm of the graph's size, not its longest path.
    """
    label_mappings = []
    while True:
        num_blocks = block_count(
            edges.sparkSession, edges.count(), MIN_EDGES_PER_BLOCK, edges_per_block
        )
        grouped_edges = group_by_block(
            edges.selectExpr("a", "b", f"pmod(hash(a, b), {num_blocks}) AS block"),
            num_blocks,
        )
        local_labels = grouped_edges.applyInArrow(local_roots, LABELS_SCHEMA)
        if num_blocks == 1:
            return _resolve_labels([*label_mappings, local_labels])
        local_labels = materialize(local_labels, "stars")
        label_mappings.append(
            local_labels.groupBy("node").agg(expr("min(label) AS label"))
        )
        root_edges = local_labels.join(
            label_mappings[-1].toDF("node", "a"), "node"
        ).filter("a != label")
        edges = materialize(
            root_edges.selectExpr("a", "label AS b").distinct(), "links"
        )


def find_movie_clusters(
    edges: DataFrame, edges_per_block: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Return each movie that has an edge, with its cluster's ID (the minimum movie ID), size and edge count."""
    links = materialize(
        edges.selectExpr("source_movie AS a", "target_movie AS b"), "links"
    )
    out_degrees = links.groupBy(expr("a AS node")).count()
    members = materialize(
        label_connected_components(links, edges_per_block).join(
            out_degrees, "node", "left"
        ),
        "members",
    )
    cluster_stats = members.groupBy("label").agg(
        expr("min(node) AS cluster_id"),
        expr("count(*) AS cluster_size"),
        expr("sum(count) AS cluster_edges"),
    )
    members_with_stats = spread_join(members, cluster_stats, "label", spread_by="node")
    return members_with_stats.selectExpr(
        "node AS movie_id", "cluster_id", "cluster_size", "cluster_edges"
    )
