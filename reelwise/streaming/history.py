"""Historical ratings for streaming jobs, bucketed by user so that a micro-batch reads only the buckets it needs."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelwise.operators.history import RATING_COLUMNS
from reelwise.sources.user_store import UserStore, buckets_for
from reelwise.streaming.job import StreamJob


@dataclass
class JobWithHistory(StreamJob):
    """A job that writes ``ratings`` once, bucketed by user. By default, ``buckets`` is derived from the row count."""

    ratings: DataFrame
    buckets: int | None = field(default=None, kw_only=True)

    @property
    def history(self) -> UserStore:
        return UserStore.open(self.spark, f"{self.folder}/history")

    def prepare(self) -> None:
        if not UserStore.exists(self.spark, f"{self.folder}/history"):
            num_buckets = self.buckets or buckets_for(self.ratings.count())
            UserStore.write(
                self.ratings.select(RATING_COLUMNS),
                f"{self.folder}/history",
                buckets=num_buckets,
            )
