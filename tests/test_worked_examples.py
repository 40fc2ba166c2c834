"""Tests on small datasets with hand-calculated expected results."""

import math

from reelwise.functions import epochs, scores
from reelwise.operators import audits, catalog, features, history, hybrid, users
from reelwise.operators.catalog import CATALOG_SCHEMA
from tests.helpers import assert_rows_equal, make_df, table

MOVIES = [
    (1, "Harbor Lights (1995)", "Drama|Comedy"),
    (2, "Long Road, The (2001)", "Action| Sci-Fi"),
    (3, "Old Mill, The (Moulin, Le) (1988)", "Drama|Drama"),
    (4, "Untitled", "(no genres listed)"),
    (5, "Echo (1999) (2004)", None),
    (6, "Apple, An (2003)", "Comedy|"),
]
TAGS = [
    (1, 1, "Funny", 100),
    (1, 1, " funny |Cult Film", 200),
    (2, 2, "space", 300),
    (3, 3, None, 400),
]
RATINGS = [
    (1, 1, 5.0, 982_720_000),
    (1, 3, 2.0, 982_720_000),
    (1, 4, 4.0, 991_360_000),
    (1, 2, 5.0, 1_000_000_000),
    (1, 5, 3.0, 1_000_000_000),
    (2, 1, 3.5, 1_000_000_000),
    (2, 1, 3.5, 1_000_000_000),
]


def build_clean_catalog(spark):
    return catalog.build_catalog(
        table(spark, "movies", MOVIES), table(spark, "movie_tags", TAGS)
    )


def test_build_catalog(spark):
    expected = [
        (1, "Harbor Lights", "comedy drama", "cult film funny", 1995),
        (2, "The Long Road", "action sci-fi", "space", 2001),
        (3, "Old Mill, The (Moulin, Le)", "drama drama", "", 1988),
        (4, "Untitled", "(no genres listed)", "", None),
        (5, "Echo", "", "", 1999),
        (6, "An Apple", " comedy", "", 2003),
    ]
    assert_rows_equal(build_clean_catalog(spark), expected)


def test_tokens_hash_to_expected_murmur_buckets(spark):
    tokens_df = make_df(
        spark, [(["drama", "comedy", "", "drama"],)], "tokens array<string>"
    )
    assert_rows_equal(
        features.hash_tokens(tokens_df, 100), [([32, 44, 72], [1.0, 2.0, 1.0])]
    )


def test_content_tfidf_weights(spark):
    rows = [(1, "a a", "b", "", None), (2, "b", "", "", None), (3, "b", "c", "", None)]
    tfidf_df = features.content_tfidf(make_df(spark, rows, CATALOG_SCHEMA))
    zero_idf_rows = [(movie_id, "b", 1, 3, 0.0) for movie_id in (1, 2, 3)]
    assert_rows_equal(
        tfidf_df,
        [(1, "a", 2, 1, 2 * math.log(2)), (3, "c", 1, 1, math.log(2)), *zero_idf_rows],
    )


def test_split_breaks_ties_by_movie_id_and_holds_out_at_least_one_row_per_user(spark):
    split_df = history.split_chronologically(table(spark, "ratings", RATINGS)).drop(
        "rating", "rated_at"
    )
    training_rows = [(1, 1, 1, True), (1, 2, 3, True), (1, 3, 4, True), (1, 4, 2, True)]
    assert_rows_equal(split_df, [*training_rows, (1, 5, 5, False), (2, 1, 1, False)])


def test_null_pattern_counts(spark):
    counts_df = audits.null_pattern_counts(
        table(spark, "ratings", RATINGS), table(spark, "movie_tags", TAGS)
    )
    assert_rows_equal(
        counts_df,
        [("none_null", 2), ("tag_null", 6), ("rating_null", 1), ("both_null", 1)],
    )


def test_user_stats(spark):
    tables = (
        table(spark, "ratings", RATINGS),
        table(spark, "movie_tags", TAGS),
        table(spark, "movies", MOVIES),
    )
    stats_by_user = {
        row.user_id: tuple(row)[1:]
        for row in users.compute_user_stats(*tables).collect()
    }
    assert stats_by_user[1][:4] == (5, 5.0, "The Long Road", "2001-09-09 01:46:40")
    assert stats_by_user[1][4:] == (
        1,
        " funny |Cult Film",
        "Harbor Lights",
        "1970-01-01 00:03:20",
    )
    assert stats_by_user[3] == (
        0,
        None,
        None,
        None,
        1,
        None,
        "Old Mill, The (Moulin, Le)",
        "1970-01-01 00:06:40",
    )


def rank_candidates(spark, candidates):
    schema = "user_id long, movie_id long, predicted double, similarity double, year int, rated_at long"
    candidates_df = make_df(spark, candidates, schema).selectExpr(
        "*", "1000000000L AS last_rated_at", "2001 AS last_year"
    )
    ranked_df = hybrid.blend_signals(
        hybrid.apply_release_limit(
            candidates_df.withColumn("recency", history.recency())
        )
    )
    return ranked_df.select("user_id", "rank", "movie_id", "final_score")


def test_hybrid_scores_are_normalized_after_release_year_filter(spark):
    candidates = [
        (1, 6, 5.0, 0.9, 2003, None),
        (1, 4, 4.5, 0.9, None, 991_360_000),
        (1, 2, 3.0, 1.0, 2002, 1_000_000_000),
        (1, 1, 4.0, 0.5, 1995, 982_720_000),
        (1, 5, 2.0, 0.0, 1999, None),
    ]
    assert_rows_equal(
        rank_candidates(spark, candidates),
        [(1, 1, 2, 0.85), (1, 2, 1, 0.7 + 0.2 * math.exp(-0.6)), (1, 3, 5, 0.3)],
    )


def test_zero_max_prediction_divides_by_one_and_negative_max_reverses_ranking(spark):
    predictions = [(1, 1, 0.0), (1, 2, -2.0), (2, 1, -1.0), (2, 2, -2.0)]
    candidates = [(*prediction, 0.0, 2000, None) for prediction in predictions]
    assert_rows_equal(
        rank_candidates(spark, candidates),
        [(1, 1, 1, 0.0), (1, 2, 2, -1.2), (2, 1, 2, 1.2), (2, 2, 1, 0.6)],
    )


def test_rating_band_upper_bound_is_inclusive(spark):
    cases = [
        (1.9, None),
        (2.0, "2-4"),
        (4.0, "2-4"),
        (4.01, "4-5"),
        (7.0, "6-7"),
        (8.2, "7+"),
        (8.3, None),
    ]
    assert_rows_equal(
        make_df(spark, cases, "value double, band string").withColumn(
            "band", scores.rating_band("value")
        ),
        cases,
    )


def test_utc_formatting_at_epoch_range_boundaries(spark):
    cases = [
        (epochs.MIN_EPOCH_SECONDS - 1, None),
        (epochs.MIN_EPOCH_SECONDS, "0001-01-01 00:00:00"),
        (-1, "1969-12-31 23:59:59"),
        (epochs.MAX_EPOCH_SECONDS, "9999-12-31 23:59:59"),
        (epochs.MAX_EPOCH_SECONDS + 1, None),
    ]
    formatted_df = make_df(spark, cases, "t long, text string").select(
        "t", epochs.format_utc_timestamp("t"), epochs.format_utc_date("t")
    )
    assert_rows_equal(
        formatted_df, [(seconds, text, text and text[:10]) for seconds, text in cases]
    )
