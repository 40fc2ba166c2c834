"""Tests for the persisted streaming recommendation log across restarts and model rollovers."""

from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
from reelwise.plans import streams, streams_sql
from reelwise.sources import folders
from reelwise.sources.tables import SCHEMAS, Tables
from tests.helpers import make_arrow_table, assert_rows_equal, fetch_sql_rows, table


def _write_table(path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)


def _write_rating_events(input_dir, filename: str, *visits: tuple[int, int]) -> None:
    events = [
        (user, 1, 4.0, 0, datetime.fromtimestamp(epoch_seconds, UTC))
        for epoch_seconds, user in visits
    ]
    _write_table(
        input_dir / "rating_events.parquet" / filename, "rating_events", events
    )


def _load_tables(spark, input_dir) -> Tables:
    _write_table(
        input_dir / "user_factors.parquet", "user_factors", [(1, [1.0]), (2, [2.0])]
    )
    _write_table(input_dir / "movie_factors.parquet", "movie_factors", [(5, [1.5])])
    _write_table(input_dir / "movies.parquet", "movies", [(5, "Echo", None)])
    return Tables(spark, str(input_dir))


def test_restart_ingests_new_file_without_duplicating_log_entries(spark, tmp_path):
    paths = _load_tables(spark, tmp_path).folder, f"{tmp_path}/out"
    _write_rating_events(tmp_path, "a.parquet", (11, 1), (55, 1))
    assert streams.stream_recommend_log(spark, *paths).count() == 2
    _write_rating_events(tmp_path, "b.parquet", (19, 1), (3, 2))
    log_df = streams.stream_recommend_log(spark, *paths)
    assert_rows_equal(
        log_df.select("batch_start", "user_id", "predicted"),
        [(10, 1, 1.5), (50, 1, 1.5), (0, 2, 3.0)],
    )


def test_rollover_logs_each_batch_with_the_model_active_at_batch_start(
    spark, awkward_dir, tmp_path
):
    rollover_at = 1_735_700_020
    result = streams.stream_model_rollover(
        spark, awkward_dir, str(tmp_path), rollover_at
    )
    refit_dir = folders.get_current_version(
        spark, f"{tmp_path}/model_rollover/refit/model"
    ).folder
    sql_template = f"SELECT user_id, batch_start, '%s', movie_id, predicted, title FROM ({streams_sql.STREAM_RECOMMEND_LOG})"
    log_rows = fetch_sql_rows(
        f"{sql_template % 'saved'} WHERE batch_start < {rollover_at}", awkward_dir
    )
    post_rollover_sql = f"{sql_template % 'refit'} WHERE batch_start >= {rollover_at}"
    log_rows += fetch_sql_rows(
        post_rollover_sql, awkward_dir, user_factors=refit_dir, movie_factors=refit_dir
    )

    rows_by_user = defaultdict(list)
    for global_rank, row in enumerate(
        sorted(log_rows, key=lambda row: (-round(row[4], 9), row[1], row[0], row[3])), 1
    ):
        rows_by_user[row[0]].append(
            (row[1:], global_rank if global_rank <= 10 else None)
        )
    expected = [
        (user, user_rank, *row, len(user_rows), global_rank)
        for user, user_rows in rows_by_user.items()
        for user_rank, (row, global_rank) in enumerate(user_rows[:10], 1)
    ]
    assert {row[3] for row in expected} == {"saved", "refit"}
    assert_rows_equal(result, expected)
