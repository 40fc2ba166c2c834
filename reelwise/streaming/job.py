"""Base class for streaming jobs, providing an output folder, checkpointing and two trigger modes."""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelwise.session import changed_settings
from reelwise.workspace import scratch_scope

TRIGGER_INTERVAL = "10 seconds"

# There is no watermark, so state is unbounded. RocksDB keeps it off-heap and checkpoints only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so only one thread at a time may override it and start a query.
_start_lock = threading.Lock()


class JobPaused(Exception):
    """Raised by ``write_batch`` to stop the run mid-batch. The next run replays that batch."""


@dataclass
class StreamJob(ABC):
    """A job that maintains tables under ``folder`` and resumes from its checkpoint there when restarted."""

    spark: SparkSession
    folder: str
    _is_paused: bool = field(default=False, init=False)

    def prepare(self) -> None:
        """Write any initial data required before the first micro-batch."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, including stateful ones."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def _write_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(self.spark):
                self.write_batch(batch, batch_id)
        except JobPaused:
            self._is_paused = True
            raise

    def start(self, stream: DataFrame, keep_running: bool = False) -> StreamingQuery:
        """Start a query that processes the available input, or triggers every ten seconds if ``keep_running``."""
        self.prepare()
        self._is_paused = False
        trigger = (
            {"processingTime": TRIGGER_INTERVAL}
            if keep_running
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._write_and_tidy)
        )
        with _start_lock, changed_settings(self.spark, ROCKSDB_STATE_STORE_CONF):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def run(self, stream: DataFrame, keep_running: bool = False) -> DataFrame:
        """Start the job, wait until it terminates or pauses, and return its result."""
        try:
            self.start(stream, keep_running).awaitTermination()
        except StreamingQueryException:
            if not self._is_paused:
                raise
        return self.result()
