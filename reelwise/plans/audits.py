"""Data quality and size queries for the input tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import audits
from reelwise.session import run_concurrently
from reelwise.sources.tables import Tables, replace_table
from reelwise.workspace import output_path


def ratings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ratings with their occurrence counts."""
    return audits.count_row_occurrences(Tables(spark, data_dir)["ratings"])


def duplicate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count exact duplicates in four input tables and write each table's most duplicated rows."""
    tables = Tables(spark, data_dir)
    samples_dir = output_path(spark, output_dir, "most_repeated")

    def audit_table(name: str) -> DataFrame:
        report, sample = audits.audit_duplicates(tables[name])
        replace_table(sample, f"{samples_dir}/{name}")
        return report.selectExpr(f"'{name}' AS table_name", "*")

    table_names = ["ratings", "movie_tags", "movies", "rating_events"]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(audit_table, name) for name in table_names]),
    )


def null_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the full outer join of ratings and tags where the rating, the tag, both or neither is null."""
    tables = Tables(spark, data_dir)
    return audits.null_pattern_counts(tables["ratings"], tables["movie_tags"])


def null_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untagged catalog movies and tag rows with a null tag."""
    tables = Tables(spark, data_dir)
    return audits.null_tag_rows(tables["movies"], tables["movie_tags"])


def missing_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each interaction table that reference an id missing from the catalog or the saved model."""
    tables = Tables(spark, data_dir)
    return audits.count_orphaned_references(
        sources=tables.named(
            "ratings", "movie_tags", "rating_events", "dashboard_requests"
        ),
        movie_targets=tables.named("movies", "movie_factors"),
        user_targets=tables.named("user_factors"),
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs for sizing a training run."""
    return audits.approximate_sizes(
        Tables(spark, data_dir).named("ratings", "movie_tags", "rating_events")
    )
