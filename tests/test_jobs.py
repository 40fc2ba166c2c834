"""Tests for the job entry points and the CLI."""

from dataclasses import replace

import pytest

from reelwise.cli import main
from reelwise.plans import (
    catalog_sql,
    interactions_sql,
    network_sql,
    ranking,
    ranking_sql,
)
from tests.helpers import assert_matches_sql, assert_rows_equal, fetch_sql_rows, table

TOP_TEN_SQL = f"""
SELECT user_id, rank, movie_id, title, predicted, similarity, final_score,
       (user_id, movie_id) IN (
           SELECT (user_id, movie_id) FROM ({interactions_sql.CHRONOLOGICAL_SPLIT}) WHERE NOT is_train AND rating >= 3
       ) AS is_hit
FROM ({ranking_sql.HYBRID_RECOMMEND}) JOIN ({catalog_sql.MOVIE_INFO}) USING (movie_id) WHERE rank <= 10
"""


def test_dashboard_matches_batch_recommender_export(spark, awkward_dir):
    title_expr = "coalesce(nullif(title, ''), 'Unknown')"
    expected_sql = f"""
        SELECT 'users', user_id::VARCHAR, arg_min({title_expr}, rank), count(*), arg_min(final_score, rank)
        FROM ({ranking_sql.HYBRID_RECOMMEND}) JOIN ({catalog_sql.MOVIE_INFO}) USING (movie_id) GROUP BY user_id
        UNION ALL SELECT 'words', word, word, occurrences, relative_size FROM ({catalog_sql.WORD_CLOUD_WORDS})
        UNION ALL SELECT 'network', movie_id::VARCHAR, shown, degree, node_size FROM ({network_sql.NETWORK_NODES})
        LEFT JOIN (SELECT movie_id, {title_expr} AS shown FROM ({network_sql.IMPORTANT_MOVIES})) USING (movie_id)
    """
    assert_rows_equal(
        ranking.dashboard_run(spark, awkward_dir).drop("community_id"),
        fetch_sql_rows(expected_sql, awkward_dir),
    )


def test_query_command_writes_outputs_and_result(spark, awkward_dir, tmp_path, capsys):
    main(["query", "movie_info", "--input", awkward_dir, "--output", str(tmp_path)])
    assert "https://movies.example/movies/" in capsys.readouterr().out
    for subdir in ("movie_info", "results/movie_info"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{subdir}"),
            catalog_sql.MOVIE_INFO,
            awkward_dir,
        )


def test_cli_lists_query_descriptions_and_rejects_unknown_queries(capsys):
    main(["list"])
    assert "word_frequencies: How often each keyword occurs" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input", "anywhere"])
