"""Spark session setup, temporary config overrides and concurrent job execution."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Longer jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each (session, config key): the original value, followed by the active overrides in the order applied.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelwise").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session ``settings`` within a ``with`` block. Blocks in different threads may overlap."""
    token = object()
    try:
        with _settings_lock:
            for key, value in settings.items():
                original_value = spark.conf.get(key, None)
                spark.conf.set(key, value)
                _setting_overrides.setdefault((spark, key), {None: original_value})[
                    token
                ] = value
        yield
    finally:
        with _settings_lock:
            for key in settings:
                if token in _setting_overrides.get((spark, key), ()):
                    _release_setting(spark, key, token)


def _release_setting(spark: SparkSession, key: str, token: object) -> None:
    overrides = _setting_overrides[spark, key]
    del overrides[token]
    if len(overrides) == 1:
        del _setting_overrides[spark, key]
    latest_value = next(reversed(overrides.values()))
    if latest_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete a query's shuffle files on completion instead of waiting for garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Each step inherits the caller's job group, tags and context. Results are returned in input order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
