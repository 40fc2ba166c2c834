"""Input table schemas and readers, and a plain Parquet writer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "rating_events": "user_id bigint, movie_id bigint, rating float, rated_at bigint, arrived_at timestamp",
    "rating_files": "file_name string, arrived_at timestamp, body string",
    "movie_messages": "msg_offset bigint, sent_at timestamp, payload binary",
    "upload_lines": "file_name string, line_no bigint, dataset string, line_text string",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp, user_id bigint, movie_id bigint, sort_by string, show_count string"
    ),
}

# Zstandard compresses IDs and scores better than the default codec, Snappy.
COMPRESSION_CODEC = "zstd"


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one ``<name>.parquet`` file or folder per table, accessed as ``tables[name]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def named(self, *names: str) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read the table as a file stream, including files that are added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The file source requires a folder or a glob pattern. Using a glob also supports single-file tables.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=COMPRESSION_CODEC
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
