"""Tests for file formats, storage and the scratch workspace."""

import csv
import json

import pytest
from pyspark.errors import PySparkException

from reelwise import workspace
from reelwise.operators.audits import approximate_sizes
from reelwise.plans import audits, streams
from reelwise.session import run_concurrently
from reelwise.sources import folders
from reelwise.sources.models import FactorModel
from tests.helpers import assert_rows_equal, fetch_sql_rows, table, write_tables

EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    'a""b',
    "\\",
    '\\"',
    " a ",
    "\t",
    "a\nb",
    "a\r\nb",
    "\r",
    "NA",
    "null",
    "#",
    "雲🎬",
    "x" * 50_000,
]


def test_published_messages_decode_to_source_movies(spark, awkward_dir):
    published_df = streams.movie_messages_publish(spark, awkward_dir)
    expected = fetch_sql_rows(
        "SELECT movie_id, coalesce(title, ''), coalesce(genres, '') FROM movies",
        awkward_dir,
    )
    assert_rows_equal(published_df.drop("payload"), expected)
    for movie_id, title, genres, payload in published_df.collect():
        assert list(json.loads(payload).items()) == [
            ("movieId", str(movie_id)),
            ("title", title),
            ("genres", genres),
        ]


def test_duplicate_report_writes_most_duplicated_rows(spark, tmp_path):
    ratings = [(1, 1, 4.0, 10)] * 3 + [(2, 1, None, None)] * 2 + [(3, 1, 1.0, 1)]
    audits.duplicate_report(
        spark, write_tables(tmp_path, ratings=ratings), f"{tmp_path}/out"
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/out/most_repeated/ratings")
    assert_rows_equal(duplicates_df, [(1, 1, 4.0, 10, 3), (2, 1, None, None, 2)])


def test_failed_save_preserves_previous_model(spark, tmp_path):
    def make_model(value: float) -> FactorModel:
        users = table(spark, "user_factors", [(2**40, [value])])
        return FactorModel(users, table(spark, "movie_factors", [(1, [value])]))

    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path))
    make_model(1.0).save(str(tmp_path))
    make_model(2.0).save(str(tmp_path))
    failing_df = spark.range(1).selectExpr(
        "id AS movie_id", "array(1 / id) AS features"
    )
    with pytest.raises(PySparkException):
        FactorModel(make_model(3.0).users, failing_df).save(str(tmp_path))
    assert_rows_equal(FactorModel.load(spark, str(tmp_path)).users, [(2**40, [2.0])])
    assert_rows_equal(make_model(4.0).save(str(tmp_path)).movies, [(1, [4.0])])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        pytest.skip("the session names no checkpoint folder")
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize(spark.range(3), "test").inputFiles()
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sources = {
        name: f"SELECT user_id, movie_id FROM {name}"
        for name in ("ratings", "movie_tags", "rating_events")
    }
    sources["all"] = " UNION ALL ".join(sources.values())
    pair_count_expr = "count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)"
    estimates = {
        row.table_name: row[1:]
        for row in audits.approx_distinct_counts(spark, data_dir).collect()
    }
    assert estimates.keys() == sources.keys()
    for name, source_sql in sources.items():
        counts_sql = f"SELECT count(*), count(DISTINCT user_id), count(DISTINCT movie_id), {pair_count_expr} FROM ({source_sql})"
        (exact,) = fetch_sql_rows(counts_sql, data_dir)
        assert estimates[name][0] == exact[0]
        assert estimates[name][1:] == pytest.approx(exact[1:], rel=0.02)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id % 9000 AS user_id", "id % 701 AS movie_id"
    )
    expected, actual = (
        approximate_sizes({"t": t}).drop("row_count")
        for t in (df, df.union(df).repartition(7))
    )
    assert_rows_equal(actual, expected.collect())


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file() -> str:
        return workspace.materialize(spark.range(3), "test").inputFiles()[0]

    existing_file = write_scratch_file()
    with workspace.scratch_scope(spark):
        scoped_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
    assert [
        folders.exists(spark, path)
        for path in [existing_file, *scoped_files, write_scratch_file()]
    ] == [True, False, False, True]
