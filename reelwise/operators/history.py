"""User rating history: deduplication, train/test split, last activity and recency."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from reelwise.functions.epochs import SECONDS_PER_DAY, utc_year
from reelwise.operators.skew import (
    ROWS_PER_SHARD,
    Census,
    find_hot_keys,
    add_row_numbers,
    spread_join,
)

USER_MOVIE_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
TIME_ORDER = ["rated_at", "movie_id", "rating"]
TRAIN_SHARE = Fraction(4, 5)
DECAY_PER_DAY = 0.003


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Drop exact duplicate ratings. Re-ratings with a different value or timestamp are kept."""
    return ratings.select(*RATING_COLUMNS).distinct()


def split_chronologically(
    ratings: DataFrame,
    train_fraction: Fraction = TRAIN_SHARE,
    hot_key_threshold: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Number each user's distinct ratings chronologically and mark the earliest ``train_fraction`` as training rows.

    Regular users need one shuffle and a window. Users with more than ``hot_key_threshold`` rows are numbered
    using a distributed sort.
    """
    regular_ratings, hot_ratings = Census.of(
        ratings, "user_id", hot_key_threshold
    ).split(ratings)
    window_spec = f"PARTITION BY user_id ORDER BY {', '.join(TIME_ORDER)}"
    numbered = deduplicate_ratings(regular_ratings.repartition("user_id")).selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_spec})) AS seq",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_size",
    )
    if hot_ratings is not None:
        numbered = numbered.union(
            add_row_numbers(deduplicate_ratings(hot_ratings), ["user_id"], TIME_ORDER)
        )
    is_train = f"seq <= group_size * {train_fraction.numerator} DIV {train_fraction.denominator}"
    return numbered.selectExpr(
        "user_id", "seq", "movie_id", "rating", "rated_at", f"{is_train} AS is_train"
    )


def get_training_rows(split: DataFrame) -> DataFrame:
    """Return the training rows that have a non-null rating."""
    return split.filter("is_train AND rating IS NOT NULL")


def get_held_out_rows(split: DataFrame) -> DataFrame:
    return split.filter("NOT is_train")


def aggregate_user_movie_pairs(history: DataFrame) -> DataFrame:
    """Return the row count and latest rating timestamp for each user-movie pair."""
    return history.groupBy("user_id", "movie_id").agg(
        expr("count(*) AS history_rows"), expr("max(rated_at) AS rated_at")
    )


def get_last_activity(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's latest rating timestamp, its UTC year, and any ``extra_aggs``."""
    latest = history.groupBy("user_id").agg(
        expr("max(rated_at) AS last_rated_at"), *extra_aggs
    )
    return latest.withColumn("last_year", utc_year("last_rated_at"))


def recency(
    decay_per_day: float = DECAY_PER_DAY, rated_at: Column | None = None
) -> Column:
    """Score ``rated_at`` by exponential decay from 1 at the user's ``last_rated_at``. Null timestamps score 0."""
    rated_at = col("rated_at") if rated_at is None else rated_at
    age_days = (
        col("last_rated_at").cast("double") - rated_at.cast("double")
    ) / SECONDS_PER_DAY
    return coalesce(exp(-decay_per_day * age_days), lit(0.0))


def compute_recency_scores(
    history: DataFrame, decay_per_day: float = DECAY_PER_DAY
) -> DataFrame:
    """Compute a recency score for each user-movie pair from its latest rating."""
    hot_keys = find_hot_keys(history, "user_id")
    with_last_activity = spread_join(
        aggregate_user_movie_pairs(history),
        get_last_activity(history),
        "user_id",
        spread_by="movie_id",
        hot=hot_keys,
    )
    return with_last_activity.select(
        "user_id", "movie_id", "rated_at", recency(decay_per_day).alias("recency")
    )
