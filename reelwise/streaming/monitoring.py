"""Streaming jobs that monitor traffic and model error.

Both deduplicate without a watermark, so an event or user is counted once no matter how late a duplicate arrives.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelwise.functions.epochs import period_start
from reelwise.operators.collaborative import predict
from reelwise.operators.live_ratings import filter_valid_events
from reelwise.operators.recommendation_log import first_visits, visits
from reelwise.sources.models import FactorModel
from reelwise.streaming.job import StreamJob
from reelwise.streaming.tables import UpsertTable
from reelwise.workspace import materialize

SECONDS_PER_HOUR = 3_600
TRAFFIC_COUNT_COLUMNS = ["event_count", "null_user_events", "user_count", "known_users"]


def _make_sum_merger(key: str) -> Callable[[DataFrame], DataFrame]:
    def merge(df: DataFrame) -> DataFrame:
        metric_columns = [name for name in df.columns if name not in (key, "batch_id")]
        return df.groupBy(key).agg(
            *[expr(f"sum({name}) AS {name}") for name in metric_columns]
        )

    return merge


@dataclass
class ActiveUsersMonitor(StreamJob):
    """Counts events, distinct users and users known to the model per ten-second arrival-time window."""

    model: FactorModel

    @property
    def table(self) -> UpsertTable:
        schema = ", ".join(
            f"{name} bigint" for name in ["batch_start", *TRAFFIC_COUNT_COLUMNS]
        )
        return UpsertTable(
            self.spark,
            f"{self.folder}/counts",
            schema,
            ["batch_start"],
            _make_sum_merger("batch_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit one row of counter increments per event, plus one for each user's first event in a window."""
        event_increments = visits(stream).selectExpr(
            "batch_start", "1", "int(user_id IS NULL)", "0", "0"
        )
        known_users = self.model.users.selectExpr("user_id", "1 AS known")
        active_users = first_visits(stream).join(known_users, "user_id", "left")
        increments = event_increments.union(
            active_users.selectExpr("batch_start", "0", "0", "1", "coalesce(known, 0)")
        )
        return increments.toDF("batch_start", *TRAFFIC_COUNT_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class ModelErrorMonitor(StreamJob):
    """Tracks the model's RMSE on deduplicated valid events per hourly event-time window."""

    model: FactorModel

    @property
    def table(self) -> UpsertTable:
        schema = "hour_start bigint, event_count bigint, scored_events bigint, squared_error double"
        return UpsertTable(
            self.spark,
            f"{self.folder}/hours",
            schema,
            ["hour_start"],
            _make_sum_merger("hour_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).dropDuplicates()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = materialize(batch, "new-events", reader=self.spark)
        metrics = predict(events, self.model, keep_unknown=True).select(
            period_start(col("rated_at"), SECONDS_PER_HOUR).alias("hour_start"),
            expr("1 AS event_count"),
            expr("int(predicted IS NOT NULL) AS scored_events"),
            expr("pow(rating - predicted, 2) AS squared_error"),
        )
        self.table.upsert(metrics, batch_id)

    def result(self) -> DataFrame:
        rmse_expr = "sqrt(try_divide(squared_error, scored_events)) AS rmse"
        return self.table.read().selectExpr(
            "hour_start", "event_count", "scored_events", rmse_expr
        )
