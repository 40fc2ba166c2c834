"""Rating histories aggregated per user for ranking."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reelwise.operators.history import (
    USER_MOVIE_KEY,
    get_last_activity,
    aggregate_user_movie_pairs,
)
from reelwise.operators.skew import ROWS_PER_SHARD, Census
from reelwise.session import run_concurrently
from reelwise.workspace import materialize


@dataclass(frozen=True)
class UserHistories:
    """Rating history grouped by user.

    ``users`` has one row per user: their last activity, and the parallel arrays ``rated_movies`` and
    ``rated_times``, latest first. Ratings of hot users (those with very many rows) are never collected into
    arrays. Their arrays are empty, and ``hot_pairs`` holds their ``aggregate_user_movie_pairs`` output;
    it is None if there are no hot users.
    """

    users: DataFrame
    hot_pairs: DataFrame | None
    user_count: int
    row_count: int

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        is_distinct: bool = False,
        hot_above: int = ROWS_PER_SHARD,
        only: DataFrame | None = None,
    ) -> "UserHistories":
        """Group ``ratings`` by user, dropping exact duplicates unless ``is_distinct`` indicates there are none.

        ``only`` is a materialized table of the users to keep. Filtering and aggregating their rows share one shuffle.
        """
        key_stats = Census.of(ratings, "user_id", hot_above)
        regular_rows, hot_rows = key_stats.split(ratings)
        if only is None:
            regular_rows = regular_rows.repartition("user_id")
        else:
            regular_rows = regular_rows.join(only, "user_id", "left_semi")
            if hot_rows is not None:
                hot_rows = hot_rows.join(
                    broadcast(key_stats.split(only.select("user_id"))[1]),
                    "user_id",
                    "left_semi",
                )

        def deduplicate(df: DataFrame) -> DataFrame:
            return df if is_distinct else df.distinct()

        rated_expr = expr(
            "sort_array(collect_list(struct(rated_at, movie_id)), false) AS rated"
        )
        regular_users = get_last_activity(
            deduplicate(regular_rows), rated_expr
        ).selectExpr(
            "* EXCEPT (rated)",
            "rated.movie_id AS rated_movies",
            "rated.rated_at AS rated_times",
        )
        if hot_rows is None:
            users = materialize(regular_users, "histories")
            hot_pairs = None
        else:
            hot_users = get_last_activity(hot_rows).selectExpr(
                "*", "array()", "array()"
            )
            users, hot_pairs = run_concurrently(
                ratings.sparkSession,
                lambda: materialize(regular_users.union(hot_users), "histories"),
                lambda: materialize(
                    aggregate_user_movie_pairs(deduplicate(hot_rows)), "hot-pairs"
                ),
            )
        if only is None:
            return cls(users, hot_pairs, key_stats.key_count, key_stats.row_count)
        return cls(
            users,
            hot_pairs,
            *users.selectExpr(
                "count(*)", "coalesce(sum(size(rated_movies)), 0)"
            ).first(),
        )

    def rated_lists(self) -> DataFrame:
        """Return all rated movies as ``user_id`` and ``movie_ids``, with any number of rows per user."""
        rated_movies = self.users.selectExpr("user_id", "rated_movies AS movie_ids")
        return (
            rated_movies
            if self.hot_pairs is None
            else rated_movies.union(
                self.hot_pairs.selectExpr("user_id", "array(movie_id)")
            )
        )

    def pairs(self) -> DataFrame:
        """Return the distinct rated user-movie pairs, without a shuffle."""
        pairs = self.users.selectExpr(
            "user_id", "explode(array_distinct(rated_movies)) AS movie_id"
        )
        return (
            pairs
            if self.hot_pairs is None
            else pairs.union(self.hot_pairs.select(USER_MOVIE_KEY))
        )

    def mark_rated(self, df: DataFrame) -> DataFrame:
        """Add ``has_rated``, which flags movies in the user's history. Assumes ``df`` has few rows per user."""
        joined = df.join(
            self.users.select("user_id", "rated_movies"), "user_id", "left"
        )
        is_rated = "array_contains(rated_movies, movie_id)"
        if self.hot_pairs is not None:
            joined = joined.join(
                self.hot_pairs.selectExpr(*USER_MOVIE_KEY, "true AS is_hot_pair"),
                USER_MOVIE_KEY,
                "left",
            )
            is_rated += " OR is_hot_pair"
        return joined.selectExpr(*df.columns, f"({is_rated}) IS TRUE AS has_rated")

    def with_hot_times(self, df: DataFrame, movie_lists: DataFrame) -> DataFrame:
        """Fill in timestamps from ``hot_pairs`` in ``df``, which has the parallel arrays ``movie_ids`` and ``times``.

        The materialized ``movie_lists`` must cover every pair to look up in its ``movie_ids``. Few pairs are hot, so
        once their timestamps are materialized, Spark can broadcast them and avoid shuffling ``df``.
        """
        if self.hot_pairs is None:
            return df
        hot_users = broadcast(
            self.users.filter("size(rated_movies) = 0").select("user_id")
        )
        lookup_keys = movie_lists.join(hot_users, "user_id", "left_semi").selectExpr(
            "user_id", "explode(movie_ids) AS movie_id"
        )
        times_by_movie = expr(
            "map_from_entries(collect_list(struct(movie_id, rated_at))) AS hot_times"
        )
        hot_times = (
            self.hot_pairs.join(lookup_keys, USER_MOVIE_KEY, "left_semi")
            .groupBy("user_id")
            .agg(times_by_movie)
        )
        joined = df.join(materialize(hot_times, "hot-times"), "user_id", "left")
        times_expr = "if(hot_times IS NULL, times, transform(movie_ids, movie_id -> try_element_at(hot_times, movie_id)))"
        return joined.withColumn("times", expr(times_expr)).drop("hot_times")
