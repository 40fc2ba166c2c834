"""Queries that run a streaming job over a table's available data, and views of the resulting logs.

When rerun with the same ``output_dir``, a job processes only the files added since the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.scores import SCORE_DECIMALS
from reelwise.operators import recommendation_log
from reelwise.operators.content import MovieContent
from reelwise.operators.history import split_chronologically, get_training_rows
from reelwise.operators.recommendation_log import Deployment
from reelwise.operators.training import warm_refit
from reelwise.plans.catalog import build_catalog_from_tables
from reelwise.sources.models import FactorModel
from reelwise.sources.tables import Tables
from reelwise.streaming import feeds, ingest, monitoring, recommend, upserts
from reelwise.workspace import output_path

LOG_NAME = "recommendation_log"
# 2 January 2025, midnight UTC.
ROLLOVER_AT = 1_735_776_000


def movie_messages_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each movie as a JSON message and return the payloads with their decoded fields."""
    return feeds.publish_to_folder(
        Tables(spark, data_dir)["movies"], output_path(spark, output_dir, "movie_topic")
    )


def movie_messages_consume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each message in the movie topic into a typed record with a parse status."""
    job = ingest.MovieMessageIngest(
        spark, output_path(spark, output_dir, "movie_records")
    )
    return job.run(Tables(spark, data_dir).stream("movie_messages")).drop(
        "msg_partition"
    )


def rating_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each JSON event file into a typed rating, flagging malformed files."""
    job = ingest.RatingFileIngest(spark, output_path(spark, output_dir, "typed_events"))
    return job.run(Tables(spark, data_dir).stream("rating_files"))


def stream_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the saved model's top ten recommendations for each user in the rating stream."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "live_recommendations")
    job = recommend.LiveRecommender(
        spark, folder, FactorModel.from_tables(tables), tables["movies"]
    )
    return job.run(tables.stream("rating_events"))


def _update_log(tables: Tables, folder: str, pause_at: int | None = None) -> DataFrame:
    """Update the saved model's recommendation log in ``folder`` and return the stored log."""
    deployments = [Deployment("saved", FactorModel.from_tables(tables))]
    job = recommend.RecommendationLogger(
        tables.spark, folder, deployments, tables["movies"], pause_at
    )
    return job.run(tables.stream("rating_events")).drop("model_name")


def _get_current_log(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return _update_log(
        Tables(spark, data_dir), output_path(spark, output_dir, LOG_NAME)
    )


def stream_recommend_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log one recommendation list per user and ten-second window, pausing midway and then resuming."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, LOG_NAME)
    visits = recommendation_log.visits(tables["rating_events"])
    _update_log(
        tables,
        folder,
        pause_at=visits.selectExpr(
            "(min(batch_start) + max(batch_start)) DIV 2"
        ).first()[0],
    )
    return _update_log(tables, folder)


def log_top_ten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten highest predictions across the stored recommendation log."""
    return recommendation_log.top_of_log(_get_current_log(spark, data_dir, output_dir))


def log_top_ten_per_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's ten highest predictions in the stored recommendation log."""
    return recommendation_log.top_of_log_per_user(
        _get_current_log(spark, data_dir, output_dir)
    )


def log_latest_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's latest list in the stored recommendation log. Lists contain no duplicate movies."""
    return recommendation_log.latest_lists(
        _get_current_log(spark, data_dir, output_dir)
    )


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rollover_at: int = ROLLOVER_AT,
) -> DataFrame:
    """Switch to a refitted model mid-stream and return the top predictions logged across both models.

    The job pauses at ``rollover_at``, in epoch seconds. Late-arriving visits from before then still use the saved model.
    """
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "model_rollover")
    events = tables.stream("rating_events")
    saved_model = FactorModel.from_tables(tables)
    make_job = partial(
        recommend.RecommendationLogger,
        spark,
        folder,
        movies=tables["movies"],
        decimals=SCORE_DECIMALS,
    )
    saved_deployment = Deployment("saved", saved_model, until=rollover_at)
    make_job([saved_deployment], pause_at=rollover_at).run(events)
    warm_refit(
        get_training_rows(split_chronologically(tables["ratings"])),
        saved_model,
        f"{folder}/refit",
    )
    refit_deployment = Deployment(
        "refit", FactorModel.load(spark, f"{folder}/refit/model"), since=rollover_at
    )
    return recommendation_log.log_standings(
        make_job([saved_deployment, refit_deployment]).run(events), SCORE_DECIMALS
    ).selectExpr(
        "user_id",
        "place",
        "batch_start",
        "model_name",
        "* EXCEPT (user_id, place, batch_start, model_name, genres)",
    )


def stream_hybrid_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the hybrid top ten for each user who submits a rating, including live ratings in their history."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "live_hybrid_lists")
    model = FactorModel.from_tables(tables)
    content = MovieContent.of(build_catalog_from_tables(tables))
    job = recommend.LiveHybridRecommender(
        spark, folder, tables["ratings"], model, content
    )
    return job.run(tables.stream("rating_events"))


def stream_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rating events, distinct users and users known to the model per ten-second window."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "active_users")
    return monitoring.ActiveUsersMonitor(
        spark, folder, FactorModel.from_tables(tables)
    ).run(tables.stream("rating_events"))


def stream_model_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the saved model's hourly RMSE on live ratings to show when it needs retraining."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "model_error")
    return monitoring.ModelErrorMonitor(
        spark, folder, FactorModel.from_tables(tables)
    ).run(tables.stream("rating_events"))


def stream_ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert live events into the historical ratings, keeping the latest rating per user and movie."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "current_ratings")
    return upserts.RatingUpsert(spark, folder, tables["ratings"]).run(
        tables.stream("rating_events")
    )


def stream_movies_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert messages from the movie topic into the raw movie table."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "current_movies")
    return upserts.MovieUpsert(spark, folder, tables["movies"]).run(
        tables.stream("movie_messages")
    )


def stream_tag_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate each movie's distinct tag phrases as tags arrive."""
    job = upserts.TagRollup(spark, output_path(spark, output_dir, "current_tags"))
    return job.run(Tables(spark, data_dir).stream("movie_tags"))


def stream_user_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's rated movie count, last rating time and highest rating."""
    tables = Tables(spark, data_dir)
    folder = output_path(spark, output_dir, "current_user_stats")
    return upserts.UserStats(spark, folder, tables["ratings"], tables["movies"]).run(
        tables.stream("rating_events")
    )
