"""Hashed TF-IDF movie vectors, user profiles, and the similarity between them."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelwise.functions.vectors import sparse_to_dense, l2_normalize
from reelwise.kernels.bundles import unbundle
from reelwise.kernels.profiles import (
    candidate_facts,
    filter_referenced_movies,
    summed_profiles,
    with_candidates,
)
from reelwise.operators.blocks import (
    block_count,
    group_by_block,
    replicate_to_blocks,
    pack_bundles,
    block_nested_loop_scan,
    materialize_bundles,
)
from reelwise.operators.features import (
    TokenizerConfig,
    hash_tokens,
    with_content_tokens,
)
from reelwise.operators.user_histories import UserHistories
from reelwise.workspace import materialize

CONTENT_BUCKETS = 100

# Catalogs with at most this many vector entries are replicated to every user block.
SMALL_CATALOG_THRESHOLD = 2_000_000
# Up to this multiple of the threshold (about twice the entries a full block references), each block scans for its movies.
SCANNED_CATALOGS = 32
MOVIES_PER_PART = 250_000
MIN_IDS_PER_BLOCK = 30_000
MAX_IDS_PER_BLOCK = 3_000_000


@dataclass(frozen=True)
class MovieContent:
    """Sparse TF-IDF vectors: one row per catalog movie, with ``year`` and parallel ``buckets``, ``counts`` and ``weights`` arrays."""

    rows: DataFrame
    movies_per_bucket: list[int]
    small_catalog: int = SMALL_CATALOG_THRESHOLD

    @classmethod
    def of(
        cls,
        catalog: DataFrame,
        num_buckets: int = CONTENT_BUCKETS,
        config: TokenizerConfig = TokenizerConfig(),
    ) -> "MovieContent":
        """Compute hashed TF-IDF vectors for a catalog. Only one document frequency per bucket is collected to the driver."""
        tokens = with_content_tokens(catalog, config).select(
            "movie_id", "year", "tokens"
        )
        term_counts = materialize(hash_tokens(tokens, num_buckets), "bucket-counts")
        sentinel_bucket = -1
        occurrences = term_counts.selectExpr(
            f"explode(array_append(buckets, {sentinel_bucket})) AS bucket"
        )
        doc_freqs = dict(occurrences.groupBy("bucket").count().collect())
        movies_per_bucket = [doc_freqs.get(bucket, 0) for bucket in range(num_buckets)]
        idf_literals = ", ".join(
            f"{math.log((doc_freqs.get(sentinel_bucket, 0) + 1) / (doc_freq + 1))!r}D"
            for doc_freq in movies_per_bucket
        )
        weights_expr = f"zip_with(buckets, counts, (bucket, tf) -> tf * array({idf_literals})[bucket]) AS weights"
        return cls(term_counts.selectExpr("*", weights_expr), movies_per_bucket)

    @property
    def width(self) -> int:
        return len(self.movies_per_bucket)

    def weights(self) -> DataFrame:
        """Return one TF-IDF row per movie and non-empty bucket, with the bucket index as ``term``."""
        entries = self.rows.selectExpr(
            "movie_id",
            "inline(arrays_zip(buckets, counts, weights)) AS (term, tf, weight)",
        )
        doc_freq_expr = f"array({', '.join(f'{count}L' for count in self.movies_per_bucket)})[term] AS df"
        return entries.selectExpr(
            "movie_id", "term", "bigint(tf) AS tf", doc_freq_expr, "weight"
        )

    def unit_vectors(self) -> DataFrame:
        """Return each movie's ``year`` and its dense, L2-normalised ``features`` vector."""
        return self.rows.select(
            "movie_id",
            "year",
            l2_normalize(sparse_to_dense("buckets", "weights", self.width)).alias(
                "features"
            ),
        )

    def _with_hot_sums(self, histories: UserHistories) -> DataFrame:
        """Return all users, adding the ``summed`` vector and ``summed_rows`` for hot users, whose history is stored separately."""
        if histories.hot_pairs is None:
            return histories.users.selectExpr(
                "*", "cast(NULL AS array<double>) AS summed", "0L AS summed_rows"
            )
        rated_vectors = histories.hot_pairs.join(self.rows, "movie_id")
        entries = rated_vectors.selectExpr(
            "*", "posexplode_outer(buckets) AS (place, bucket)"
        )
        bucket_totals = entries.groupBy("user_id", "bucket").agg(
            expr("sum(history_rows * weights[place]) AS total"),
            expr(
                "sum(history_rows) FILTER (WHERE coalesce(place, 0) = 0) AS first_entries"
            ),
        )
        sparse_sums = bucket_totals.groupBy("user_id").agg(
            expr(
                "collect_list(struct(bucket, total)) FILTER (WHERE bucket IS NOT NULL) AS cells"
            ),
            expr("sum(first_entries) AS summed_rows"),
        )
        dense_sums = sparse_sums.select(
            "user_id",
            sparse_to_dense("cells.bucket", "cells.total", self.width).alias("summed"),
            "summed_rows",
        )
        return histories.users.join(
            materialize(dense_sums, "hot-sums"), "user_id", "left"
        ).fillna(0, ["summed_rows"])

    def _per_block(
        self,
        users: DataFrame,
        named: list[str],
        id_count: int,
        kernel: Callable,
        kept: list[str],
        added: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each block of ``users`` and the movie vectors referenced by the array columns in ``named``.

        ``id_count`` is the total length of those arrays. ``kept`` lists the pass-through columns of ``users``, and ``added``
        is the DDL schema of the kernel's output. Rows with ``movie_ids`` are first joined to their user's row.
        """
        num_blocks = block_count(
            users.sparkSession, id_count, MIN_IDS_PER_BLOCK, MAX_IDS_PER_BLOCK
        )
        width = self.width
        # ``UserStore`` uses the same hash, so each block's users span only a few of its buckets.
        users = users.selectExpr("*", f"pmod(hash(user_id), {num_blocks}) AS block")
        dtypes = dict(users.dtypes)
        catalog = self.rows.drop("counts")
        num_entries = sum(self.movies_per_bucket)
        schema = ", ".join([*(f"{name} {dtypes[name]}" for name in kept), added])

        def apply_kernel(user_rows: pa.Table, movie_rows: pa.Table) -> pa.Table:
            user_rows = (
                with_candidates(user_rows) if "movie_ids" in named else user_rows
            )
            return pa.table(
                {name: user_rows[name] for name in kept}
                | kernel(user_rows, movie_rows, width)
            )

        def apply_to_bundles(bundles: pa.Table, movie_rows: pa.Table) -> pa.Table:
            return (
                apply_kernel(unbundle(bundles), movie_rows)
                if len(bundles)
                else pa.table({})
            )

        def apply_to_scan(
            user_rows: pa.Table, movie_batches: Iterator[pa.Table]
        ) -> pa.Table:
            return apply_kernel(
                user_rows, filter_referenced_movies(user_rows, named, movie_batches)
            )

        if num_entries <= self.small_catalog:
            movies = replicate_to_blocks(catalog, "movie_id", num_blocks)
        elif num_entries <= SCANNED_CATALOGS * self.small_catalog:
            catalog_bundles = materialize_bundles(
                catalog, "movie_id", math.ceil(catalog.count() / MOVIES_PER_PART)
            )
            return block_nested_loop_scan(
                users,
                num_blocks,
                catalog_bundles,
                MOVIES_PER_PART,
                apply_to_scan,
                schema,
            )
        else:
            id_array_exprs = ", ".join(f"coalesce({name}, array())" for name in named)
            referenced_movies = users.selectExpr(
                "block", f"explode(concat({id_array_exprs}))"
            ).toDF("block", "movie_id")
            movies = referenced_movies.distinct().join(catalog, "movie_id")
        return (
            group_by_block(pack_bundles(users), num_blocks)
            .cogroup(group_by_block(movies, num_blocks))
            .applyInArrow(apply_to_bundles, schema)
        )

    def profiles(self, histories: UserHistories) -> DataFrame:
        """Return each user's dense vector sum (``total``) and row count (``history_rows``) over their history of catalog movies."""
        users = self._with_hot_sums(histories).drop("rated_times")
        kernel_schema = "total array<double>, listed_rows bigint"
        passthrough_cols = ["user_id", "last_year", "summed_rows"]
        sums = self._per_block(
            users,
            ["rated_movies"],
            histories.row_count,
            summed_profiles,
            passthrough_cols,
            kernel_schema,
        )
        return sums.selectExpr(
            "user_id", "last_year", "listed_rows + summed_rows AS history_rows", "total"
        )

    def describe(
        self, candidates: DataFrame, histories: UserHistories, candidates_per_user: int
    ) -> DataFrame:
        """Enrich materialized lists of about ``candidates_per_user`` movies, returning one row per user with their last activity.

        ``entries`` holds each candidate found in the catalog, with the movie's ``year``, its ``similarity`` to the
        user's profile, and ``rated_at``, the time the user last rated it.
        """
        # Candidate lists and histories are matched within each block, which avoids shuffling both for a join.
        candidate_lists = candidates.select("user_id", "movie_ids", "scores").filter(
            "movie_ids IS NOT NULL"
        )
        enriched = self._per_block(
            candidate_lists.unionByName(
                self._with_hot_sums(histories), allowMissingColumns=True
            ),
            named=["movie_ids", "rated_movies"],
            id_count=histories.row_count + candidates_per_user * histories.user_count,
            kernel=candidate_facts,
            kept=["user_id", "last_rated_at", "last_year", "movie_ids", "scores"],
            added="years array<int>, similarities array<double>, times array<bigint>",
        )
        entry_schema = "movie_id: bigint, predicted: double, year: int, similarity: double, rated_at: bigint"
        entries_expr = f"cast(arrays_zip(movie_ids, scores, years, similarities, times) AS array<struct<{entry_schema}>>)"
        return histories.with_hot_times(enriched, candidates).selectExpr(
            "user_id",
            "last_rated_at",
            "last_year",
            f"filter({entries_expr}, entry -> entry.similarity IS NOT NULL) entries",
        )


def profile_weights(profiles: DataFrame) -> DataFrame:
    """Return the mean profile vectors as one row per user and bucket with a positive weight."""
    entries = profiles.selectExpr(
        "user_id", "posexplode(total) AS (bucket, total)", "history_rows"
    ).filter("total > 0")
    return entries.selectExpr(
        "user_id", "bucket", "total / history_rows AS weight", "history_rows"
    )
