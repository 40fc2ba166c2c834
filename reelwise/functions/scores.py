"""Deterministic score comparison and dashboard labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

# Treat scores equal to this many decimal places as ties, regardless of floating-point summation order.
SCORE_DECIMALS = 9

# Chart bands for predicted ratings: the overall lower bound, then each band's upper bound and label.
LOWEST_BANDED_RATING = 2.0
RATING_BANDS = [(4.0, "2-4"), (5.0, "4-5"), (6.0, "5-6"), (7.0, "6-7"), (8.2, "7+")]

# Minimum predicted ratings for the "high" and "medium" card tiers.
HIGH_TIER_THRESHOLD = 4.5
MEDIUM_TIER_THRESHOLD = 3.5


def score_sort_key(score_expr: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a sort key for the score rounded to ``decimals`` places, avoiding decimal arithmetic."""
    return expr(f"rint(({score_expr}) * 1e{decimals})")


def rating_band(prediction_col: str) -> Column:
    """Return the chart band for a predicted rating, or null if out of range. Upper bounds are inclusive."""
    rating = col(prediction_col)
    band = when(rating < LOWEST_BANDED_RATING, lit(None))
    for upper_bound, label in RATING_BANDS:
        band = band.when(rating <= upper_bound, label)
    return band


def rating_tier(prediction_col: str) -> Column:
    rating = col(prediction_col)
    return (
        when(rating >= HIGH_TIER_THRESHOLD, "high")
        .when(rating >= MEDIUM_TIER_THRESHOLD, "medium")
        .otherwise("low")
    )


def genre_label(genres_col: str) -> Column:
    """Format raw genres as a comma-separated list, or ``Unknown`` if null or empty."""
    return expr(f"coalesce(nullif(replace({genres_col}, '|', ', '), ''), 'Unknown')")
