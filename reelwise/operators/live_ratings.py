"""Validate streaming rating events and merge them with historical ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelwise.functions.epochs import is_valid_epoch
from reelwise.operators.history import RATING_COLUMNS


def is_valid_event() -> Column:
    """Check that no rating column is null and ``rated_at`` is a plausible timestamp in epoch seconds."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS)
    ) & is_valid_epoch("rated_at")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid rating events in the schema of the ratings table."""
    return events.filter(is_valid_event()).selectExpr(
        "user_id", "movie_id", "double(rating) AS rating", "rated_at"
    )


def from_history(ratings: DataFrame) -> DataFrame:
    return ratings.filter("rating IS NOT NULL").selectExpr(
        *RATING_COLUMNS, "'history' AS origin"
    )


def from_events(events: DataFrame) -> DataFrame:
    return filter_valid_events(events).selectExpr("*", "'event' AS origin")


def current_ratings(rows: DataFrame) -> DataFrame:
    """Deduplicate ``from_history`` and ``from_events`` rows to the latest rating per user and movie.

    On equal timestamps, events take precedence over history, then the higher rating does. The result is
    independent of arrival order, so the function can be applied incrementally to its own output plus new rows.
    """
    latest_expr = expr(
        "max(struct(rated_at, origin = 'event' AS is_event, rating)) AS winner"
    )
    origin_expr = "if(winner.is_event, 'event', 'history') AS origin"
    latest_ratings = rows.groupBy("user_id", "movie_id").agg(latest_expr)
    return latest_ratings.selectExpr(
        "user_id", "movie_id", "winner.rating", "winner.rated_at", origin_expr
    )
