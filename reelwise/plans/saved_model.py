"""Queries that use the saved factor model without hybrid ranking."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import collaborative, evaluation, history, serving
from reelwise.operators.hybrid import NUM_CANDIDATES
from reelwise.sources.models import FactorModel
from reelwise.sources.tables import Tables
from reelwise.workspace import output_path


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by predicted rating for each user in the model, as ordered arrays."""
    model = FactorModel.from_tables(Tables(spark, data_dir))
    return collaborative.recommend_top_k(model).withColumnRenamed(
        "scores", "predictions"
    )


def approx_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10, pruning movies unlikely to rank highly before scoring."""
    return collaborative.recommend_approximate(
        FactorModel.from_tables(Tables(spark, data_dir))
    )


def model_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidates for hybrid ranking for each user with ratings."""
    tables = Tables(spark, data_dir)
    candidates_df = collaborative.recommend(
        FactorModel.from_tables(tables), NUM_CANDIDATES, users=tables["ratings"]
    )
    return candidates_df.select("user_id", "movie_id", "rank", "predicted")


def binned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies with binned predictions and movie details, for charts."""
    tables = Tables(spark, data_dir)
    return serving.chart_rows(
        collaborative.recommend(FactorModel.from_tables(tables)), tables["movies"]
    )


def approx_prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quartiles of all top-10 predictions, for choosing chart bins."""
    return collaborative.prediction_quantiles(
        collaborative.recommend(FactorModel.from_tables(Tables(spark, data_dir)))
    )


def on_demand_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top 10 recommendations with display labels for each dashboard request."""
    tables = Tables(spark, data_dir)
    return serving.live_cards(
        tables["dashboard_requests"], FactorModel.from_tables(tables), tables["movies"]
    )


def saved_model_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the factor tables as a model, reload it, and predict held-out ratings for known users and movies."""
    tables = Tables(spark, data_dir)
    model = FactorModel.from_tables(tables).save(
        output_path(spark, output_dir, "saved_model")
    )
    return evaluation.held_out_predictions(
        history.split_chronologically(tables["ratings"]), model
    )


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and coverage on training and held-out ratings, alongside a constant baseline."""
    tables = Tables(spark, data_dir)
    return evaluation.prediction_errors(
        history.split_chronologically(tables["ratings"]),
        FactorModel.from_tables(tables),
    )
