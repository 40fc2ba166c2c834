"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import preprocess
from reelwise.sources.csv_files import export_csv
from reelwise.sources.deliveries import load_delivery
from reelwise.sources.tables import Tables
from reelwise.workspace import output_path


def preprocess_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preprocessing job on a CSV export of the raw tables, and summarise its four outputs."""
    run_dir = output_path(spark, output_dir, "preprocess")
    preprocess.export_raw_tables(Tables(spark, data_dir), f"{run_dir}/raw")
    return preprocess.summarise_outputs(
        preprocess.preprocess(spark, f"{run_dir}/raw", run_dir, line_end="\n")
    )


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: str
) -> DataFrame:
    lines_df = Tables(spark, data_dir)["upload_lines"]
    return load_delivery(
        lines_df, dataset, output_path(spark, output_dir, "delivery")
    ).statuses()


def ratings_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded rating lines as typed rows, quarantine invalid lines, and return each line's status."""
    return _ingest(spark, data_dir, output_dir, "ratings")


def tags_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded tag lines as typed rows, quarantine invalid lines, and return each line's status."""
    return _ingest(spark, data_dir, output_dir, "tags")


def movies_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded movie lines as typed rows, quarantine invalid lines, and return each line's status."""
    return _ingest(spark, data_dir, output_dir, "movies")


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tags as CSV and read them back, exercising every case of the ``overwrite`` flag.

    The first export creates the target, the second overwrites it with all tags, and the third is skipped.
    """
    tags_df = Tables(spark, data_dir)["movie_tags"]
    target_path = output_path(spark, output_dir, "tags_export")
    export_csv(tags_df.filter("tag IS NULL"), target_path, overwrite=False)
    export_csv(tags_df, target_path, overwrite=True)
    return export_csv(tags_df.filter("tagged_at IS NULL"), target_path, overwrite=False)
