"""Compute each user's exact top-k movies by dot product.

Users and movies are partitioned into blocks of bounded size. Each task multiplies one user block by one movie
block and returns only each user's top-k list, so user-movie pairs are never materialized as rows, and
no vectors are collected or broadcast.

A catalog that spans several blocks is materialized once. Each task scans a shard (a "shelf" of blocks) sequentially
and keeps only its users' running top-k lists, which avoids shuffling replicated vectors or per-block lists. A dot
product has an upper bound, such as the product of the two norms, so movies that cannot improve a user's list are
pruned (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). A shard's largest-norm vectors are scanned first, after which
the lists are nearly final and most of the remaining movies are pruned.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, expr, lit

from reelwise.functions.scores import score_sort_key
from reelwise.functions.vectors import dot
from reelwise.kernels.bounds import DotProductBound
from reelwise.kernels.bundles import unbundle
from reelwise.kernels.dense import top_k_movies, top_k_across_blocks, merge_exclusions
from reelwise.operators.blocks import (
    block_count,
    group_by_block,
    replicate_to_blocks,
    pack_bundles,
    row_counts,
    block_nested_loop_scan,
    materialize_bundles,
)
from reelwise.operators.skew import top_n_per_group

LISTS = "user_id bigint, movie_ids array<bigint>, scores array<double>"
MOVIES_PER_BLOCK = 100_000
BLOCKS_PER_SHELF = 50
MIN_USERS_PER_BLOCK = 250
MAX_USERS_PER_BLOCK = 50_000


def _assign_user_blocks(
    users: DataFrame, exclude: DataFrame | None, num_blocks: int
) -> DataFrame:
    """Hash users and their ``excluded`` movie rows to the same ``block``, using a union to avoid a join's shuffles."""
    if exclude is not None:
        excluded = exclude.filter("movie_ids IS NOT NULL").selectExpr(
            "user_id", "movie_ids AS excluded"
        )
        users = users.unionByName(excluded, allowMissingColumns=True)
    return users.selectExpr("*", f"int(pmod(xxhash64(user_id), {num_blocks})) AS block")


def _merge_top_lists(
    shard_lists: DataFrame, count: int, decimals: int | None
) -> DataFrame:
    sort_key = col("score") if decimals is None else score_sort_key("score", decimals)
    top_k = top_n_per_group(
        flatten(shard_lists.repartition("user_id"), "score"),
        ["user_id"],
        [sort_key.desc(), "movie_id"],
        count,
    )
    entries = top_k.groupBy("user_id").agg(
        expr("sort_array(collect_list(struct(rank, movie_id, score))) AS best")
    )
    return entries.selectExpr(
        "user_id", "best.movie_id AS movie_ids", "best.score AS scores"
    )


def _store_largest_norms_first(movies: DataFrame, num_blocks: int) -> DataFrame:
    """Run ``materialize_bundles`` with about one block of the largest-norm vectors first. Order does not affect results."""
    squared_norm = dot("features", "features")
    threshold = movies.select(
        approx_percentile(squared_norm, 1 - 1 / num_blocks)
    ).first()[0]
    has_large_norm = (squared_norm > lit(threshold)).eqNullSafe(True)
    large_norm_bundles = materialize_bundles(
        movies.filter(has_large_norm), "movie_id", 1
    )
    return large_norm_bundles.union(
        materialize_bundles(movies.filter(~has_large_norm), "movie_id", num_blocks)
    )


def compute_top_k_lists(
    users: DataFrame,
    movies: DataFrame,
    count: int,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
    movies_per_block: int = MOVIES_PER_BLOCK,
    bound: DotProductBound | None = None,
) -> DataFrame:
    """Return one row per user with the parallel arrays ``movie_ids`` and ``scores``, highest score first.

    ``users`` has ``user_id`` and ``features``; ``movies`` has ``movie_id`` and ``features``. If
    ``users`` also has ``max_year``, only movies with ``year <= max_year`` are eligible. ``exclude`` has any
    number of rows per user with the ``movie_ids`` to exclude. Ties are broken by lowest movie id; if
    ``decimals`` is set, scores are compared at that precision. ``bound`` is used to prune movies before scoring;
    if omitted, bounds are fitted to the vectors of each block (``kernels.cells``).
    """
    user_count, movie_count = row_counts(users, movies)
    num_user_blocks = block_count(
        users.sparkSession, user_count, MIN_USERS_PER_BLOCK, MAX_USERS_PER_BLOCK
    )
    if movie_count <= movies_per_block:

        def search_block(bundles: pa.Table, movie_rows: pa.Table) -> pa.Table:
            if not len(bundles):
                return pa.table({})
            return top_k_movies(
                merge_exclusions(unbundle(bundles)), movie_rows, count, decimals, bound
            )

        replicated_movies = group_by_block(
            replicate_to_blocks(movies, "movie_id", num_user_blocks), num_user_blocks
        )
        user_bundles = pack_bundles(
            _assign_user_blocks(users, exclude, num_user_blocks)
        )
        return (
            group_by_block(user_bundles, num_user_blocks)
            .cogroup(replicated_movies)
            .applyInArrow(search_block, LISTS)
        )

    num_shards = math.ceil(movie_count / (movies_per_block * BLOCKS_PER_SHELF))

    def kernel(user_rows: pa.Table, movie_blocks: Iterator[pa.Table]) -> pa.Table:
        return top_k_across_blocks(
            merge_exclusions(user_rows), movie_blocks, count, decimals, bound
        )

    def search_shard(shard: int) -> DataFrame:
        is_in_shard = f"pmod(xxhash64(bigint(movie_id)), {num_shards}) = {shard}"
        num_blocks = math.ceil(movie_count / (num_shards * movies_per_block))
        shard_movies = movies.filter(is_in_shard)
        movie_bundles = (
            materialize_bundles(shard_movies, "movie_id", num_blocks)
            if bound
            else _store_largest_norms_first(shard_movies, num_blocks)
        )
        # Filtering exclusions per shard bounds their size, even for a user who has rated the whole catalog.
        shard_exclusions = f"filter(movie_ids, movie_id -> {is_in_shard}) AS movie_ids"
        user_blocks = _assign_user_blocks(
            users,
            (
                None
                if exclude is None
                else exclude.selectExpr("user_id", shard_exclusions)
            ),
            num_user_blocks,
        )
        return block_nested_loop_scan(
            user_blocks, num_user_blocks, movie_bundles, movies_per_block, kernel, LISTS
        )

    shard_lists = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    return (
        shard_lists
        if num_shards == 1
        else _merge_top_lists(shard_lists, count, decimals)
    )


def flatten(top_k_lists: DataFrame, score: str = "predicted") -> DataFrame:
    """Explode top-k lists into one row per user and movie, with ``rank`` from 1. ``score`` names the score column."""
    other_cols = [
        name for name in top_k_lists.columns if name not in ("movie_ids", "scores")
    ]
    exploded = top_k_lists.selectExpr("*", "posexplode(movie_ids) AS (place, movie_id)")
    return exploded.selectExpr(
        *other_cols, "place + 1 AS rank", "movie_id", f"scores[place] AS {score}"
    )
