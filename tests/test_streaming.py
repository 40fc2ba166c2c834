"""Tests that streaming jobs produce the same result regardless of batching, crashes and restarts."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from reelwise.plans import streams_sql
from reelwise.sources.models import FactorModel
from reelwise.sources.tables import Tables
from reelwise.streaming import monitoring, upserts
from tests.helpers import assert_rows_equal, write_tables

MESSAGE_RECORDS_SQL = (
    f"SELECT 0 AS msg_partition, * FROM ({streams_sql.MOVIE_MESSAGES_CONSUME})"
)
LOG_ROWS_SQL = (
    f"SELECT *, 'saved' AS model_name FROM ({streams_sql.STREAM_RECOMMEND_LOG})"
)
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def test_invalid_events_and_messages_are_quarantined(spark, tmp_path):
    events = [
        (1, 1, 4.0, 10, NOON),
        (None, 1, 4.0, 10, NOON),
        (2, 1, 4.0, None, NOON),
        (3, 1, 4.0, 10**15, NOON),
    ]
    # The second and third payloads are intentionally malformed.
    messages = [
        (0, NOON, b'{"movieId": "1"}'),
        (1, NOON, b"{"),
        (2, NOON, b'{"movieId": "x"}'),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, rating_events=events, movie_messages=messages)
    )
    rating_upsert = upserts.RatingUpsert(
        spark, f"{tmp_path}/ratings", tables["ratings"]
    )
    assert_rows_equal(
        rating_upsert.run(tables.stream("rating_events")), [(1, 1, 4.0, 10, "event")]
    )
    assert_rows_equal(
        rating_upsert.rejected.read().select("user_id"), [(None,), (2,), (3,)]
    )
    movie_upsert = upserts.MovieUpsert(spark, f"{tmp_path}/movies", tables["movies"])
    assert_rows_equal(
        movie_upsert.run(tables.stream("movie_messages")), [(1, None, None, 0)]
    )
    assert_rows_equal(
        movie_upsert.rejected.read().select("msg_offset", "status"),
        [(1, "unreadable"), (2, "bad_id")],
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    job = monitoring.ActiveUsersMonitor(
        spark, str(tmp_path), FactorModel.from_tables(tables)
    )
    query = job.start(tables.stream("rating_events"))
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_single_user_batch_reads_only_one_history_bucket(spark, tmp_path):
    ratings = [(user, movie, 3.0, 5) for user in range(40) for movie in (1, 2)]
    events = [(7, 2, 4.0, 10, NOON), (7, 3, 1.0, 20, NOON)]
    tables = Tables(
        spark, write_tables(tmp_path, ratings=ratings, rating_events=events)
    )
    job = upserts.UserStats(
        spark, f"{tmp_path}/job", tables["ratings"], tables["movies"], buckets=6
    )
    job.prepare()
    history_files = (tmp_path / "job/history").rglob("*.parquet")
    other_bucket_files = [
        file for file in history_files if 7 not in pq.read_table(file)[0].to_numpy()
    ]
    assert len(other_bucket_files) == 5
    for file in [*other_bucket_files, tmp_path / "ratings.parquet"]:
        file.write_text("damaged on purpose, so that reading it fails")
    assert_rows_equal(
        job.run(tables.stream("rating_events")).filter("user_id = 7"),
        [(7, 3, 20, 4.0, 10, None)],
    )
