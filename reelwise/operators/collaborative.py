"""Predictions and recommendations from a factor model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from reelwise.functions.vectors import dot
from reelwise.kernels.bounds import L2_NORM_BOUND
from reelwise.operators.skew import find_hot_keys, spread_join
from reelwise.operators.top_movies import flatten, compute_top_k_lists
from reelwise.sources.models import FactorModel
from reelwise.workspace import materialize

DEFAULT_TOP_K = 10
THOROUGHNESS = 0.9


def predict(
    df: DataFrame,
    model: FactorModel,
    output_col: str = "predicted",
    keep_unknown: bool = False,
) -> DataFrame:
    """Add the predicted rating for each row's user and movie.

    Rows whose user or movie is missing from the model are dropped, or get a null prediction if
    ``keep_unknown`` is set. ``df`` is read more than once and should be materialized.
    """
    join_type = "left" if keep_unknown else "inner"
    salt_cols = ", ".join(df.columns)
    joined = df
    for join_key, factors in [("movie_id", model.movies), ("user_id", model.users)]:
        lookup = factors.selectExpr(join_key, f"features AS {join_key}_features")
        joined = spread_join(
            joined,
            lookup,
            join_key,
            salt_cols,
            join_type,
            hot=find_hot_keys(df, join_key),
        )
    return joined.select(
        *df.columns, dot("user_id_features", "movie_id_features").alias(output_col)
    )


def ratings_of_unknown_users(ratings: DataFrame, model: FactorModel) -> DataFrame:
    return spread_join(
        ratings,
        model.users.select("user_id"),
        "user_id",
        "movie_id, rated_at",
        "left_anti",
    )


def recommend_top_k(
    model: FactorModel,
    count: int = DEFAULT_TOP_K,
    users: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top ``count`` movies by predicted rating, as ``movie_ids`` and ``scores`` arrays.

    If given, ``users`` restricts the result to those users and may contain duplicates. If ``decimals`` is set,
    predictions that are equal to that many decimal places are treated as ties.
    """
    user_factors = model.users
    if users is not None:
        requested_users = materialize(
            users.select("user_id").distinct(),
            "users",
            reader=user_factors.sparkSession,
        )
        user_factors = user_factors.join(requested_users, "user_id", "left_semi")
    return compute_top_k_lists(user_factors, model.movies, count, decimals=decimals)


def recommend(
    model: FactorModel,
    count: int = DEFAULT_TOP_K,
    users: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Flatten the output of ``recommend_top_k`` into rows of user, rank, movie and prediction."""
    return flatten(recommend_top_k(model, count, users, decimals))


def recommend_approximate(
    model: FactorModel, count: int = DEFAULT_TOP_K, thoroughness: float = THOROUGHNESS
) -> DataFrame:
    """Return each user's approximate top-k movies with their exact predicted ratings.

    Exact search continues while a lower-norm vector could still enter the top k by aligning perfectly with the user's.
    This search stops once that would require a cosine similarity above ``thoroughness``, so a user's lowest returned
    prediction is at least ``thoroughness`` times any positive prediction that was missed.
    """
    return flatten(
        compute_top_k_lists(
            model.users,
            model.movies,
            count,
            bound=replace(L2_NORM_BOUND, thoroughness=thoroughness),
        )
    )


def prediction_quantiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = (0, 25, 50, 75, 100),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate quantiles of ``predicted`` with a mergeable sketch. The min, max, count and mean are exact.

    A quantile's rank error is at most the number of values divided by ``accuracy``.
    """
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary = predictions.selectExpr(
        f"approx_percentile(predicted, array({probabilities}), {accuracy}) AS quantiles",
        "min(predicted) AS lowest",
        "max(predicted) AS highest",
        "count(*) AS value_count",
        "avg(predicted) AS mean_predicted",
    )
    exploded = summary.filter("value_count > 0").select(
        "*", posexplode(lit(list(percentiles))).alias("place", "pct")
    )
    quantile_expr = (
        "CASE pct WHEN 0 THEN lowest WHEN 100 THEN highest ELSE quantiles[place] END"
    )
    return exploded.selectExpr(
        "pct", f"{quantile_expr} AS predicted", "value_count", "mean_predicted"
    )
