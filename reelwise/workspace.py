"""Shared scratch space for intermediate tables.

Scratch data is stored under ``spark.checkpoint.dir``, which is accessible to all executors and
survives executor loss. Each application creates its own subfolder there and deletes only that
subfolder on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import folders
from reelwise.sources.tables import COMPRESSION_CODEC

_scratch_roots: dict[str, str] = {}
_scratch_roots_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch space."""
    shared_folder = _get_shared_folder(spark)
    with _scratch_roots_lock:
        if shared_folder not in _scratch_roots:
            root = f"{shared_folder}/reelwise-{uuid.uuid4().hex}"
            folders.create_temp_folder(spark, root)
            _scratch_roots[shared_folder] = root
    return f"{_scratch_scope.get() or _scratch_roots[shared_folder]}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in a ``with`` block on exit, so they do not accumulate in long-running jobs."""
    folder = new_scratch_path(spark, "scope")
    folders.create_temp_folder(spark, folder)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folders.remove_temp_folder(spark, folder)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or a new scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def materialize(
    rows: DataFrame, prefix: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics so that it broadcasts the table only when it is small. ``reader`` is the session
    used to read the table back, and defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, prefix)
    # Parquet v2 delta-encodes integers, which works well for IDs and timestamps.
    rows.write.option("parquet.writer.version", "v2").parquet(
        path, compression=COMPRESSION_CODEC
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
