"""Folder operations and atomic publishing on any Hadoop-compatible file system."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.session import run_concurrently


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists, is non-empty and has no ``_temporary`` folder from an unfinished write."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path) or exists(spark, f"{path}/_temporary"):
        return False
    return file_system.listStatusIterator(hadoop_path).hasNext()


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``create_temp_folder`` without waiting for the application to exit."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write ``metadata`` to a single small JSON file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata, sort_keys=True).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@dataclass(frozen=True)
class Version:
    """A committed version of a published folder, with its metadata in ``facts``."""

    number: int
    folder: str
    facts: dict


def _get_slot_path(path: str, version_number: int) -> str:
    return f"{path}/slot-{version_number % 2}"


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest version committed by ``publish`` at ``path``, if any."""
    version_numbers = [
        int(marker.rsplit("/", 1)[1])
        for marker in glob_paths(spark, f"{path}/commits/[0-9]*")
    ]
    if not version_numbers:
        return None
    folder = _get_slot_path(path, max(version_numbers))
    return Version(
        max(version_numbers), folder, read_metadata(spark, f"{folder}/facts.json")
    )


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], dict]) -> Version:
    """Atomically replace the contents of ``path``, so that a failure at any point leaves a complete version.

    Versions alternate between two slots. ``write_fn`` overwrites its tables in the inactive slot and
    returns the metadata to store with them; it may read the current version. A commit marker, written
    last, switches readers to the new version. Assumes a single writer at a time.
    """
    current_version = get_current_version(spark, path)
    version_number = current_version.number + 1 if current_version else 0
    folder = _get_slot_path(path, version_number)
    metadata = write_fn(folder)
    write_metadata(spark, f"{folder}/facts.json", metadata)
    write_metadata(spark, f"{path}/commits/{version_number:08d}", {})
    return Version(version_number, folder, metadata)


def read_published_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables last committed by ``publish_tables`` at ``path``, keyed by name."""
    version = get_current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"No tables have been stored at {path}")
    readers = {
        name: spark.read.schema(StructType.fromJson(schema))
        for name, schema in version.facts.items()
    }
    return {
        name: reader.parquet(f"{version.folder}/{name}")
        for name, reader in readers.items()
    }


def publish_tables(path: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Atomically publish several Parquet tables as one version and read them back."""
    spark = next(iter(tables.values())).sparkSession

    def write_tables(folder: str) -> dict:
        write_steps = [
            partial(df.write.parquet, f"{folder}/{name}", "overwrite")
            for name, df in tables.items()
        ]
        run_concurrently(spark, *write_steps)
        return {name: df.schema.jsonValue() for name, df in tables.items()}

    publish(spark, path, write_tables)
    return read_published_tables(spark, path)
