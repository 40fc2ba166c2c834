"""Queries on user interactions (ratings and tags)."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import content, history, timeline, users
from reelwise.operators.hybrid import HybridRanker
from reelwise.plans.catalog import build_catalog_from_tables
from reelwise.sources.tables import Tables, replace_table
from reelwise.workspace import output_path


def interaction_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full outer join of rating and tag timestamps on user and movie."""
    tables = Tables(spark, data_dir)
    timeline_df = timeline.interaction_timeline(tables["ratings"], tables["movie_tags"])
    return replace_table(
        timeline_df, output_path(spark, output_dir, "interaction_timeline")
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user dashboard statistics: rated and tagged movie counts, highest rating and latest tag."""
    tables = Tables(spark, data_dir)
    return users.compute_user_stats(
        tables["ratings"], tables["movie_tags"], tables["movies"]
    )


def user_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest rating time, which sets the release year cutoff for recommendations."""
    return history.get_last_activity(Tables(spark, data_dir)["ratings"])


def recency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a recency score per user and rated movie, decaying from 1 for the latest rating towards 0."""
    return history.compute_recency_scores(Tables(spark, data_dir)["ratings"])


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's deduplicated ratings chronologically: the first 80% for training, the rest held out."""
    return history.split_chronologically(Tables(spark, data_dir)["ratings"])


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's profile as the mean content vector of their rated movies."""
    tables = Tables(spark, data_dir)
    ranker = HybridRanker.of(tables["ratings"], build_catalog_from_tables(tables))
    return content.profile_weights(ranker.content.profiles(ranker.histories))
