"""Modularity-based community detection using parallel greedy merging and local node moves.

Merging two communities with e edges between them and degree sums d1 and d2 increases modularity by an
amount proportional to 2m * e - d1 * d2, where m is the total edge count (Clauset, Newman and Moore, 2004).
Instead of merging one pair at a time, each pass lets every community propose a merge with its best
neighbour, roughly halving the number of communities. Early merges can be suboptimal, so individual nodes
then move to their best community, disconnected communities are split, and merging resumes until no merge
improves modularity (Traag, Waltman and van Eck, 2019). The same steps run regardless of graph size.

Every table stores the degree alongside each node or community. The degree bounds the row count for that key,
so joins can be salted without a counting pass. ``links`` holds ``a``, ``b``, their degrees and the number of
``edges`` between them; ``members`` holds ``node``, ``degree``, ``label`` and ``label_degree``.

Edges can outnumber nodes a hundredfold, so node data is broadcast where possible: sketches in bounded
slices, and labels up to ``MAX_BROADCAST_LABELS``. This affects only the join strategy, never the result.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, struct

from reelwise.operators.blocks import row_counts
from reelwise.operators.clusters import label_connected_components
from reelwise.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_join_by_size,
    spread_join,
)
from reelwise.session import changed_settings, eager_shuffle_cleanup, run_concurrently
from reelwise.sources.tables import replace_table
from reelwise.workspace import materialize, new_scratch_path, scratch_scope

SKETCH_SIZE = 32
# Sketches are joined in slices to bound both the edges per shuffle and the sketches per broadcast.
EDGES_PER_SLICE = 25_000_000
NODES_PER_SLICE = 100_000
# Each label takes three numbers. Above this many labels, use a salted shuffle join instead of a broadcast.
MAX_BROADCAST_LABELS = 2_000_000
# Selecting each node's best link requires a sort. Above this many links, prefilter them to avoid spilling.
MAX_SORTED_EDGES = 2_000_000
# Use small input partitions, since a link is several times larger in a task's hash table than on disk.
SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "48m"}
SIMILARITY_SHARE = 0.3
MEMBER = ["node", "degree", "label", "label_degree"]
BOTH_WAYS = f"stack(2, a, a_degree, b, b_degree, b, b_degree, a, a_degree) AS ({', '.join(MEMBER)})"


def _relabel_endpoint(
    rows: DataFrame,
    end: str,
    members: DataFrame,
    spread_by: str,
    is_small: bool = False,
) -> DataFrame:
    """Replace column ``end`` and its degree with the matching label and label degree in ``members``, if any."""
    degree_col = f"{end}_degree"
    labels = members.select(MEMBER).toDF(end, degree_col, "new", "new_degree")
    joined = salted_join_by_size(
        rows, labels, end, degree_col, spread_by, "left", is_small
    )
    replacements = {
        end: f"coalesce(new, {end}) AS {end}",
        degree_col: f"coalesce(new_degree, {degree_col}) AS {degree_col}",
    }
    return joined.selectExpr(*[replacements.get(name, name) for name in rows.columns])


def _relabel_both_endpoints(
    links: DataFrame, members: DataFrame, is_small: bool
) -> DataFrame:
    salted = links.selectExpr("*", "xxhash64(a, b) AS salt")
    return _relabel_endpoint(
        _relabel_endpoint(salted, "a", members, "salt", is_small),
        "b",
        members,
        "salt",
        is_small,
    )


def _contract_graph(links: DataFrame, members: DataFrame, is_small: bool) -> DataFrame:
    """Contract each community into a single node and sum the edges between each pair of communities."""
    external_links = _relabel_both_endpoints(links, members, is_small).filter("a != b")
    canonical_links = external_links.selectExpr(
        "least(a, b)",
        "greatest(a, b)",
        "if(a < b, a_degree, b_degree)",
        "if(a < b, b_degree, a_degree)",
        "edges",
    )
    endpoint_cols = ["a", "b", "a_degree", "b_degree"]
    return (
        canonical_links.toDF(*endpoint_cols, "edges")
        .groupBy(endpoint_cols)
        .agg(expr("sum(edges) AS edges"))
    )


def _propose_merges(candidate_links: DataFrame, prefilter: bool) -> DataFrame:
    """Propose merging communities into their preferred neighbours, as membership rows with an ``edges`` count.

    The target of a proposal makes none itself. If two communities choose each other, only the smaller proposes.
    With ``prefilter``, each community's maximum preference is broadcast to filter the links first.
    """
    directed_edges = candidate_links.selectExpr(
        BOTH_WAYS, "edges", "preference", "xxhash64(a, b) AS lot"
    )
    if prefilter:
        max_preferences = directed_edges.groupBy("node").agg(
            expr("max(preference) AS greatest")
        )
        directed_edges = directed_edges.join(broadcast(max_preferences), "node").filter(
            "(preference < greatest) IS NOT TRUE"
        )
    best_link = F.max(struct("preference", "lot", "edges", *MEMBER)).alias("choice")
    endpoints = (
        directed_edges.groupBy("node")
        .agg(best_link)
        .selectExpr("explode(array(node, choice.label)) AS party", "*")
    )
    proposal_stats = endpoints.groupBy("party").agg(
        expr("max(choice) FILTER (WHERE node = party) AS own"),
        expr("count_if(node != party) AS suitors"),
        expr("max(node) FILTER (WHERE node != party) AS suitor"),
    )
    is_smaller = "array(own.degree, party) < array(own.label_degree, own.label)"
    return proposal_stats.filter(
        f"suitors = 0 OR suitors = 1 AND suitor = own.label AND {is_smaller}"
    ).select("own.*")


def _with_community_totals(assignments: DataFrame) -> DataFrame:
    """Relabel each community in the materialized ``assignments`` by its minimum node ID, adding its degree sum and ``size``.

    The input ``label_degree`` is only used to size the salt, so it may predate a move or split.
    """
    assignments = assignments.selectExpr(
        "node", "degree", "label AS given", "label_degree AS bound"
    )
    totals = assignments.groupBy("given", "bound").agg(
        expr("min(node) AS label"),
        expr("sum(degree) AS label_degree"),
        expr("count(*) AS size"),
    )
    return salted_join_by_size(assignments, totals, "given", "bound", "node").drop(
        "given", "bound"
    )


@dataclass(frozen=True)
class _Graph:
    """A graph of ``nodes`` with their degrees and ``links`` (edges) with a ``closeness`` score."""

    nodes: DataFrame
    links: DataFrame
    edge_count: int
    has_few_nodes: bool

    @classmethod
    def of(cls, edges: DataFrame, is_stored: bool) -> "_Graph":
        """Build a graph whose closeness scores combine endpoint similarity with MinHash-estimated neighbour overlap."""
        pairs = edges.selectExpr("source_movie AS a", "target_movie AS b", "similarity")
        pairs = pairs if is_stored else materialize(pairs, "edges")
        minhash_exprs = ", ".join(
            f"min(least(hash(a, {seed}), hash(b, {seed})))"
            for seed in range(SKETCH_SIZE)
        )
        edges_by_node = pairs.selectExpr("explode(array(a, b)) AS node", "*").groupBy(
            "node"
        )
        nodes = materialize(
            edges_by_node.agg(
                expr("count(*) AS degree"), expr(f"array({minhash_exprs}) AS sketch")
            ),
            "nodes",
        )
        closeness_expr = f"size(array_intersect(a_sketch, b_sketch)) / {SKETCH_SIZE} + {SIMILARITY_SHARE}D * similarity"
        edge_count, node_count = row_counts(pairs, nodes)
        num_slices = max(
            1,
            math.ceil(edge_count / EDGES_PER_SLICE),
            math.ceil(node_count / NODES_PER_SLICE),
        )
        sources, targets = (
            nodes.toDF(end, f"{end}_degree", f"{end}_sketch") for end in "ab"
        )
        hot_keys = find_hot_keys_from_counts(
            nodes.select("node", "degree").toDF("b", "count"), "b"
        )

        links_path = new_scratch_path(edges.sparkSession, "links")
        for slice_index in range(num_slices):
            # A sketch makes an edge row several times larger, so avoid shuffling edges after attaching one.
            in_slice = f"pmod(xxhash64(a, 'slice'), {num_slices}) = {slice_index}"
            with_sketches = spread_join(
                pairs.filter(in_slice), targets, "b", "a", hot=hot_keys
            )
            with_sketches = spread_join(
                with_sketches, sources.filter(in_slice), "a", "b", is_small=True
            )
            links = with_sketches.selectExpr(
                "a",
                "b",
                "a_degree",
                "b_degree",
                "1L AS edges",
                f"{closeness_expr} AS closeness",
            )
            links.write.parquet(links_path, mode="append")

        links = edges.sparkSession.read.schema(links.schema).parquet(links_path)
        return cls(
            nodes.drop("sketch"), links, edge_count, node_count <= MAX_BROADCAST_LABELS
        )

    def _gain(self, edges: str, degree: str, other_degree: str) -> str:
        return (
            f"({2 * self.edge_count}D * {edges} - double({degree}) * ({other_degree}))"
        )

    def _merges(self, candidate_links: DataFrame) -> DataFrame:
        """Run one merge pass and return membership rows for the merging communities and their targets.

        A proposal is accepted if its gain stays positive when all other proposals to its target are accepted, or if it has
        the most edges per degree. Every pass therefore increases modularity and merges at least one pair if any can gain.
        """
        proposals = materialize(
            _propose_merges(
                candidate_links,
                self.has_few_nodes and self.edge_count > MAX_SORTED_EDGES,
            ),
            "offers",
        )
        totals = proposals.groupBy("label", "label_degree").agg(
            expr("sum(degree) AS offered"),
            expr("max(struct(edges / degree, node)).node AS favourite"),
        )
        has_positive_gain = (
            self._gain("edges", "degree", "label_degree + offered - degree") + " > 0"
        )
        proposals_with_totals = salted_join_by_size(
            proposals, totals, "label", "label_degree", "node"
        )
        # The top-ranked proposal also emits the row for its target community.
        source_and_target = (
            "array(struct(node, degree), struct(label AS node, label_degree AS degree))"
        )
        accepted = proposals_with_totals.filter(
            f"node = favourite OR {has_positive_gain}"
        ).selectExpr(
            f"inline(slice({source_and_target}, 1, if(node = favourite, 2, 1)))",
            "label",
            "label_degree",
        )
        merged_degrees = accepted.groupBy("label", "label_degree").agg(
            expr("sum(degree) AS grown")
        )
        merges = salted_join_by_size(
            accepted, merged_degrees, "label", "label_degree", "node"
        ).select("node", "degree", "label", "grown")
        return materialize(merges.toDF(*MEMBER), "merges")

    def merged(
        self, members: DataFrame, links: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge communities until modularity stops improving, and return the resulting members and links.

        Modularity gain is a weak signal between single movies, so links are ranked by closeness when it is available.
        """
        scratch_path = new_scratch_path(links.sparkSession, "passes")
        gain_expr = self._gain("edges", "a_degree", "b_degree")
        for iteration in count():
            preference_expr = "closeness" if "closeness" in links.columns else gain_expr
            candidate_links = links.filter(f"{gain_expr} > 0").selectExpr(
                "*", f"{preference_expr} AS preference"
            )
            if candidate_links.isEmpty():
                return members, links
            with scratch_scope(links.sparkSession):
                merges = self._merges(candidate_links)
                outputs = {
                    "members": _relabel_endpoint(members, "label", merges, "node"),
                    "links": _contract_graph(links, merges, self.has_few_nodes),
                }
                writes = [
                    partial(replace_table, df, f"{scratch_path}/{name}-{iteration % 2}")
                    for name, df in outputs.items()
                ]
                members, links = run_concurrently(links.sparkSession, *writes)

    def moved(self, members: DataFrame, upward: bool) -> DataFrame:
        """Move each node to the neighbouring community that improves modularity most, if any.

        Moves are restricted to one direction in the hash order of the labels, so neighbours cannot swap communities.
        """
        directed_edges = self.links.selectExpr(BOTH_WAYS, "1 AS edges")
        neighbour_labels = _relabel_endpoint(
            directed_edges, "label", members, "node", self.has_few_nodes
        )
        candidates = (
            neighbour_labels.union(members.selectExpr(*MEMBER, "0"))
            .groupBy(MEMBER)
            .agg(expr("sum(edges) AS edges"))
        )
        current_labels = members.selectExpr("node", "degree", "label AS home")
        allowed_moves = salted_join_by_size(
            candidates, current_labels, "node", "degree", "label"
        ).filter(f"label = home OR (xxhash64(label) > xxhash64(home)) = {upward}")
        gain_expr = self._gain(
            "edges", "degree", "label_degree - if(label = home, degree, 0)"
        )
        best_move = expr(
            f"max(struct({gain_expr}, label = home, label, label_degree)) AS best"
        )
        assignments = (
            allowed_moves.groupBy("node", "degree")
            .agg(best_move)
            .select("node", "degree", "best.label", "best.label_degree")
        )
        return materialize(
            _with_community_totals(materialize(assignments, "moves")), "members"
        )

    def split(self, members: DataFrame) -> DataFrame:
        """Split each community into its connected components."""
        edges = self.links.selectExpr(
            "a", "b", "a_degree", "b_degree", "a AS source", "b AS target"
        )
        internal_edges = _relabel_both_endpoints(
            edges, members, self.has_few_nodes
        ).filter("a = b")
        components = label_connected_components(
            materialize(
                internal_edges.selectExpr("source AS a", "target AS b"), "inner-edges"
            )
        )
        assignments = (
            members.drop("label")
            .join(components, "node", "left")
            .withColumn("label", coalesce("label", "node"))
        )
        return materialize(
            _with_community_totals(materialize(assignments.select(MEMBER), "parts")),
            "members",
        )


def find_communities(edges: DataFrame, is_stored: bool = False) -> DataFrame:
    """Return each movie that has an edge, with its community's ID (the minimum movie ID) and size, and the overall modularity.

    Modularity is computed on the unweighted graph. Every community is connected, and no pairwise merge improves modularity.
    Shuffle files are cleaned up after each step, so disk usage does not grow with the number of passes.
    Set ``is_stored`` if ``edges`` is already materialized, to avoid copying it.
    """
    output_path = new_scratch_path(edges.sparkSession, "communities")
    with scratch_scope(edges.sparkSession), eager_shuffle_cleanup(edges.sparkSession):
        graph = _Graph.of(edges, is_stored)
        with changed_settings(edges.sparkSession, SMALL_SCANS):
            members, _ = graph.merged(
                graph.nodes.select("*", "*").toDF(*MEMBER), graph.links
            )
            members = graph.split(
                graph.moved(graph.moved(members, upward=False), upward=True)
            )
            links = materialize(
                _contract_graph(graph.links, members, graph.has_few_nodes), "links"
            )
            members, links = graph.merged(members, links)

        external_fraction = links.selectExpr(
            f"try_divide(coalesce(sum(edges), 0), {graph.edge_count})"
        ).scalar()
        expected_internal_fraction = members.selectExpr(
            f"sum(double(degree) * label_degree / pow({2 * graph.edge_count}, 2))"
        ).scalar()
        communities = _with_community_totals(members).selectExpr(
            "node AS movie_id", "label AS community_id", "size AS community_size"
        )
        return replace_table(
            communities.withColumn(
                "modularity", 1 - external_fraction - expected_internal_fraction
            ),
            output_path,
        )


def summarise_communities(
    members: DataFrame, edges: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return each community's size, internal and external edge counts, and the movie with the highest internal degree."""
    labelled_edges = edges
    is_small = members.count() <= MAX_BROADCAST_LABELS
    for end, other_end in [("source", "target"), ("target", "source")]:
        labels = members.selectExpr(
            f"movie_id AS {end}_movie", f"community_id AS {end}_community"
        )
        hot_keys = find_hot_keys(edges, f"{end}_movie")
        labelled_edges = spread_join(
            labelled_edges,
            labels,
            f"{end}_movie",
            f"{other_end}_movie",
            hot=hot_keys,
            is_small=is_small,
        )
    endpoints = labelled_edges.selectExpr(
        "stack(2, source_movie, source_community, target_movie, target_community) AS (movie_id, community_id)",
        "source_community = target_community AS is_inner",
    )
    movie_degrees = endpoints.groupBy("community_id", "movie_id").agg(
        expr("count_if(is_inner) AS inner_ends"),
        expr("count_if(NOT is_inner) AS outer_ends"),
    )
    summaries = movie_degrees.groupBy("community_id").agg(
        expr("count(*) AS community_size"),
        expr("sum(inner_ends) DIV 2 AS inner_edges"),
        expr("sum(outer_ends) AS outer_edges"),
        expr("min(struct(-inner_ends, movie_id)).movie_id AS central_movie"),
    )
    with_titles = summaries.join(
        titles.toDF("central_movie", "central_title"), "central_movie", "left"
    )
    return with_titles.select(*summaries.columns, "central_title")
