"""Find each movie's nearest neighbours by cosine similarity, without comparing all pairs.

Duplicate vectors are searched once. The first pass compares each vector with the *head* of each of its terms'
posting lists: the vectors with the highest reach, as defined in ``tiles``. This gives each vector a similarity
threshold (``floor``). The second pass groups the remaining postings into bands by reach and scores only the
bands whose upper bound meets that threshold.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, desc, expr

from reelwise.functions.scores import SCORE_DECIMALS, score_sort_key
from reelwise.kernels.sparse import QUERY, TARGET, nearest_targets
from reelwise.operators.skew import top_n_per_group, spread_join
from reelwise.operators.tiles import SLACK, TILE_SIDE, score_in_tiles, unit_vectors
from reelwise.workspace import materialize

NUM_NEIGHBOURS = 10
HEAD_SIZE = 128
REACH_BANDS = 8


@dataclass(frozen=True)
class _NeighbourSearch:
    """Two-pass search for the top ``wanted`` matches in ``vectors``, using the rows with ``copy = 1`` as queries."""

    vectors: DataFrame
    wanted: int
    head_size: int
    tile_side: int

    @property
    def _postings(self) -> DataFrame:
        return self.vectors.selectExpr("id", "copy", "inline(entries)")

    @cached_property
    def _heads(self) -> DataFrame:
        postings = self._postings.select("term", "id", "reach")
        return materialize(
            top_n_per_group(postings, ["term"], [desc("reach"), "id"], self.head_size),
            "heads",
        )

    def _compare(
        self, queries: DataFrame, targets: DataFrame, key_expr: str
    ) -> DataFrame:
        members = queries.selectExpr(
            f"{key_expr} AS key", "id", f"{QUERY} AS role", "floor"
        )
        members = materialize(
            members.union(targets.selectExpr(key_expr, "id", f"{TARGET}", "0D")),
            "members",
        )
        kernel = partial(nearest_targets, count=self.wanted, decimals=SCORE_DECIMALS)
        return score_in_tiles(
            members.selectExpr("*", "0 AS skip"), self.vectors, kernel, self.tile_side
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        """Return the top ``wanted`` distinct targets for each query.

        A pair scored in several tiles can differ by floating-point error and occupy two ranks in the pre-filter.
        """
        order_by = [score_sort_key("similarity").desc(), "other"]
        ranked = matches.withColumn(
            "place", dense_rank().over(Window.partitionBy("id").orderBy(*order_by))
        )
        pairs = ranked.filter(f"place <= {2 * self.wanted}").groupBy("id", "other")
        return top_n_per_group(
            pairs.agg(expr("max(similarity) AS similarity")),
            ["id"],
            order_by,
            self.wanted,
        )

    def first_pass(self) -> DataFrame:
        queries = self._postings.filter("copy = 1").selectExpr("*", "0D AS floor")
        return materialize(
            self._best(self._compare(queries, self._heads, "xxhash64(term)")),
            "early-matches",
        )

    def second_pass(self, initial_matches: DataFrame, thoroughness: float) -> DataFrame:
        frequent_postings = self._postings.filter(f"df > {self.head_size}")
        tail_postings = frequent_postings.join(self._heads, ["term", "id"], "left_anti")
        banded = tail_postings.selectExpr("*", f"ceil(reach * {REACH_BANDS}) AS band")
        upper_bound = expr(
            f"max(reach) * if(band < {REACH_BANDS}, {thoroughness}D, 1) AS band_reach"
        )
        bands = banded.groupBy("term", "band").agg(upper_bound)

        thresholds = initial_matches.filter(f"rank = {self.wanted}").selectExpr(
            "id", "similarity AS floor"
        )
        queries = (
            frequent_postings.filter("copy = 1")
            .join(thresholds, "id", "left")
            .fillna(0, ["floor"])
        )
        candidates = spread_join(queries, bands, "term", spread_by="id").filter(
            f"reach * band_reach >= floor - {SLACK}D"
        )
        return self._best(
            initial_matches.drop("rank").union(
                self._compare(candidates, banded, "xxhash64(term, band)")
            )
        )


def find_nearest_movies(
    weights: DataFrame,
    count: int = NUM_NEIGHBOURS,
    thoroughness: float = 1.0,
    head_size: int = HEAD_SIZE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find each movie's ``count`` nearest other movies with cosine similarity above 0, breaking ties by lowest id.

    The result is exact when ``thoroughness`` is 1. A lower value scales down the upper bounds of all but a
    term's highest band (Broder et al., CIKM 2003). The lower bands contain most of a frequent term's vectors
    but rarely a neighbour. A neighbour can then be missed only if its similarity is less than that of the last
    neighbour returned, divided by ``thoroughness``.
    """
    # Fetch one extra match so that duplicate vectors can share a list and still have enough after dropping self-matches.
    num_matches = count + 1
    vector_hash = "struct(xxhash64(entries), xxhash64(1, entries)) AS shape"
    movies = materialize(
        unit_vectors(weights).selectExpr("*", vector_hash), "unit-vectors"
    )
    vectors = materialize(
        top_n_per_group(movies, ["shape"], ["id"], num_matches, "copy"),
        "distinct-vectors",
    )
    search = _NeighbourSearch(vectors, num_matches, head_size, tile_side)
    matches = search.second_pass(search.first_pass(), thoroughness)

    matches_by_hash = matches.join(vectors.select("id", "shape"), "id").select(
        "shape", "other", "similarity"
    )
    neighbours = spread_join(
        movies.select("id", "shape"), matches_by_hash, "shape", spread_by="id"
    ).filter("other != id")
    ranked = top_n_per_group(
        neighbours, ["id"], [score_sort_key("similarity").desc(), "other"], count
    )
    return ranked.selectExpr(
        "id AS movie_id", "rank", "other AS similar_movie_id", "similarity"
    )


def collect_neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """Collect ``find_nearest_movies`` output into one row per movie, with parallel id and score arrays in rank order."""
    entries = expr(
        "sort_array(collect_list(struct(rank, similar_movie_id, similarity))) AS entries"
    )
    return (
        neighbours.groupBy("movie_id")
        .agg(entries)
        .selectExpr(
            "movie_id",
            "entries.similar_movie_id AS similar_movies",
            "entries.similarity AS similarity_scores",
        )
    )


def explode_neighbour_lists(neighbour_lists: DataFrame) -> DataFrame:
    """Explode the arrays into one row per neighbour; the inverse of ``collect_neighbour_lists``."""
    exploded = neighbour_lists.selectExpr(
        "*", "posexplode(similar_movies) AS (place, similar_movie_id)"
    )
    return exploded.selectExpr(
        "movie_id",
        "place + 1 AS rank",
        "similar_movie_id",
        "similarity_scores[place] AS similarity",
    )
