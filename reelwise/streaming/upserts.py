"""Streaming jobs that upsert into stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelwise.operators.blocks import ensure_min_partitions
from reelwise.operators.catalog import aggregate_phrases, explode_tag_phrases
from reelwise.operators.history import USER_MOVIE_KEY
from reelwise.operators.live_ratings import (
    current_ratings,
    from_events,
    from_history,
    is_valid_event,
    filter_valid_events,
)
from reelwise.operators.users import RATING_ORDER, with_title
from reelwise.sources.messages import decode_movies
from reelwise.sources.tables import SCHEMAS
from reelwise.streaming.history import JobWithHistory
from reelwise.streaming.job import StreamJob
from reelwise.streaming.tables import BatchLog, UpsertTable, greatest_per_key
from reelwise.workspace import cached, materialize


@dataclass
class RatingUpsert(StreamJob):
    """Upserts rating events into a table of the latest rating per user and movie, initialized from ``ratings``."""

    ratings: DataFrame

    @property
    def table(self) -> UpsertTable:
        schema = f"{SCHEMAS['ratings']}, origin string"
        return UpsertTable(
            self.spark,
            f"{self.folder}/ratings",
            schema,
            USER_MOVIE_KEY,
            current_ratings,
        )

    @property
    def rejected(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/rejected", SCHEMAS["rating_events"])

    def prepare(self) -> None:
        self.table.create(current_ratings(from_history(self.ratings)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rejected.write(batch.filter(~is_valid_event()), batch_id)
        self.table.upsert(from_events(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class MovieUpsert(StreamJob):
    """Upserts messages into the raw movie table, keeping the highest offset per movie. Movies are never deleted."""

    movies: DataFrame

    @property
    def table(self) -> UpsertTable:
        schema = f"{SCHEMAS['movies']}, last_offset bigint"
        keep_highest_offset = greatest_per_key("movie_id", "last_offset")
        return UpsertTable(
            self.spark,
            f"{self.folder}/movies",
            schema,
            ["movie_id"],
            keep_highest_offset,
        )

    @property
    def rejected(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.folder}/rejected",
            f"{SCHEMAS['movie_messages']}, status string",
        )

    def prepare(self) -> None:
        self.table.create(self.movies.selectExpr("*", "bigint(NULL) AS last_offset"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(decode_movies(ensure_min_partitions(batch))) as messages:
            self.rejected.write(
                messages.filter("status != 'ok'").select(*batch.columns, "status"),
                batch_id,
            )
            valid_df = messages.filter("status = 'ok'")
            self.table.upsert(
                valid_df.selectExpr(
                    "movie_id", "title", "genres", "msg_offset AS last_offset"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read()


class TagRollup(StreamJob):
    """Aggregates each movie's distinct tag phrases in streaming state and upserts the movies that change."""

    @property
    def table(self) -> UpsertTable:
        schema = "movie_id bigint, tag string, phrase_count bigint"
        keep_latest = greatest_per_key("movie_id", "batch_id")
        return UpsertTable(
            self.spark, f"{self.folder}/tags", schema, ["movie_id"], keep_latest
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_phrases(explode_tag_phrases(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _merge_user_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        expr("sum(rated_movies) AS rated_movies"),
        expr("max(last_rated_at) AS last_rated_at"),
        expr("max(top) AS top"),
    )


def _get_first_batch_per_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy(USER_MOVIE_KEY).agg(expr("min(first_batch) AS first_batch"))


def _aggregate_pair_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*USER_MOVIE_KEY).agg(
        expr("max(rated_at) AS last_rated_at"), expr(f"max({RATING_ORDER}) AS top")
    )


@dataclass
class UserStats(JobWithHistory):
    """Incrementally updates each user's rated movie count, last rating time and highest rating.

    A batch increments the count only for user-movie pairs not found in ``ratings`` or an earlier batch.
    This lookup reads only the buckets containing the batch's users.
    """

    movies: DataFrame

    @property
    def table(self) -> UpsertTable:
        top_rating_type = "struct<rating: double, rated_at: bigint, movie_key: bigint>"
        schema = f"user_id bigint, rated_movies bigint, last_rated_at bigint, top {top_rating_type}"
        return UpsertTable(
            self.spark, f"{self.folder}/users", schema, ["user_id"], _merge_user_stats
        )

    @property
    def live_pairs(self) -> UpsertTable:
        schema = "user_id bigint, movie_id bigint, first_batch bigint"
        path = f"{self.folder}/live_pairs"
        return UpsertTable(
            self.spark,
            path,
            schema,
            USER_MOVIE_KEY,
            _get_first_batch_per_pair,
            user_buckets=self.history.buckets,
        )

    def prepare(self) -> None:
        super().prepare()
        self.table.create(
            _merge_user_stats(
                _aggregate_pair_stats(self.ratings).selectExpr(
                    "*", "1L AS rated_movies"
                )
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        pair_stats = materialize(
            _aggregate_pair_stats(batch), "pair-records", reader=self.spark
        )
        prior_live_pairs = self.live_pairs.read(pair_stats).filter(
            f"first_batch < {batch_id}"
        )
        prior_pairs = prior_live_pairs.select(USER_MOVIE_KEY).union(
            self.history.rows_near(pair_stats).select(USER_MOVIE_KEY)
        )
        seen_pairs = (
            prior_pairs.distinct()
            .join(pair_stats, USER_MOVIE_KEY, "left_semi")
            .selectExpr("*", "0L AS rated_movies")
        )
        self.table.upsert(
            pair_stats.join(seen_pairs, USER_MOVIE_KEY, "left").fillna(
                1, ["rated_movies"]
            ),
            batch_id,
        )
        self.live_pairs.upsert(
            pair_stats.selectExpr(*USER_MOVIE_KEY, f"{batch_id}L AS first_batch"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return with_title(
            self.table.read(), self.movies, "top", "max_rating_movie"
        ).selectExpr(
            "user_id",
            "rated_movies",
            "last_rated_at",
            "top.rating AS max_rating",
            "top.rated_at AS max_rating_at",
            "max_rating_movie",
        )
