"""Per-user statistics for the dashboard."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelwise.functions.epochs import format_utc_timestamp
from reelwise.operators.catalog import clean_titles
from reelwise.operators.skew import find_hot_keys, spread_join

# The maximum of these structs is a user's top rating or latest tag. Nulls sort lowest, and the bitwise
# complement breaks ties by lowest movie id.
RATING_ORDER = (
    "if(rating IS NULL, NULL, struct(rating, rated_at, ~movie_id AS movie_key))"
)
TAG_ORDER = "struct(tagged_at, ~movie_id AS movie_key, tag)"


def _aggregate_per_user(
    df: DataFrame, sort_key: str, count_col: str, max_col: str
) -> DataFrame:
    """Compute each user's distinct movie count and maximum ``sort_key``, pre-aggregating by user and movie."""
    pairs = df.groupBy("user_id", "movie_id").agg(expr(f"max({sort_key}) AS best"))
    return pairs.groupBy("user_id").agg(
        expr(f"count(*) AS {count_col}"), expr(f"max(best) AS {max_col}")
    )


def with_title(
    users: DataFrame,
    movies: DataFrame,
    struct_col: str,
    title_col: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``title_col`` to ``users`` with the cleaned title of the movie referenced by ``struct_col``."""
    # Fall back to the user id as the join key, because null keys would all be shuffled to one task.
    keyed = users.withColumn(
        "movie_id", expr(f"coalesce(~{struct_col}.movie_key, user_id)")
    )
    joined = spread_join(
        keyed, clean_titles(movies), "movie_id", "user_id", "left", hot_keys
    )
    return joined.selectExpr(
        *users.columns, f"if({struct_col} IS NULL, NULL, title) AS {title_col}"
    )


def compute_user_stats(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each user's rated and tagged movie counts, top rating and latest tag."""
    rating_stats = _aggregate_per_user(ratings, RATING_ORDER, "rated_movies", "top")
    rating_stats = with_title(
        rating_stats,
        movies,
        "top",
        "max_rating_movie",
        find_hot_keys(ratings, "movie_id"),
    )
    tag_stats = _aggregate_per_user(tags, TAG_ORDER, "tagged_movies", "latest")
    tag_stats = with_title(
        tag_stats, movies, "latest", "last_tag_movie", find_hot_keys(tags, "movie_id")
    )
    return rating_stats.join(tag_stats, "user_id", "full").select(
        "user_id",
        expr("coalesce(rated_movies, 0) AS rated_movies"),
        expr("top.rating AS max_rating"),
        "max_rating_movie",
        format_utc_timestamp("top.rated_at").alias("max_rating_time"),
        expr("coalesce(tagged_movies, 0) AS tagged_movies"),
        expr("latest.tag AS last_tag"),
        "last_tag_movie",
        format_utc_timestamp("latest.tagged_at").alias("last_tag_time"),
    )


def build_user_directory(sources: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """Return every user in ``sources`` or ``stored``, with a presence flag per source and their ``stored`` row count."""
    user_ids_by_source = [
        df.selectExpr("user_id", f"{i} AS source")
        for i, df in enumerate([stored, *sources.values()])
    ]
    return (
        reduce(DataFrame.union, user_ids_by_source)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *[
                expr(f"bool_or(source = {i}) AS {flag}")
                for i, flag in enumerate(sources, 1)
            ],
            expr("count_if(source = 0) AS stored_rows"),
        )
    )
