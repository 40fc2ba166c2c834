"""Build and update the cleaned movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, expr, lit

from reelwise.functions.text import (
    clean_title,
    split_pipe_list,
    normalize_genres,
    null_to_empty,
    extract_release_year,
    sort_and_join,
)

LINK_PREFIX = "https://movies.example/movies/"
CATALOG_SCHEMA = "movie_id bigint, title string, genres string, tag string, year int"


def movie_info(movies: DataFrame, link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Return each movie's cleaned title, release year and page URL."""
    return movies.select(
        "movie_id",
        clean_title("title").alias("title"),
        extract_release_year("title").alias("year"),
        concat(lit(link_prefix), expr("string(movie_id)")).alias("link"),
    )


def clean_titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", clean_title("title").alias("title"))


def explode_tag_phrases(tags: DataFrame) -> DataFrame:
    """Explode pipe-delimited tags into one ``(movie_id, phrase)`` row per non-empty phrase."""
    exploded = tags.select("movie_id", explode(split_pipe_list("tag")).alias("piece"))
    return exploded.selectExpr("movie_id", "trim(piece) AS phrase").filter(
        "phrase != ''"
    )


def aggregate_phrases(phrases: DataFrame) -> DataFrame:
    """Aggregate each movie's distinct phrases into a sorted string and a count.

    Phrases are deduplicated before the shuffle, so a task's memory per movie is bounded by its output row.
    """
    phrase_sets = phrases.groupBy("movie_id").agg(
        expr("collect_set(phrase) AS phrases")
    )
    return phrase_sets.select(
        "movie_id",
        sort_and_join("phrases").alias("tag"),
        expr("bigint(size(phrases)) AS phrase_count"),
    )


def build_catalog(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build one row per movie with its cleaned title, normalised genres, distinct tag phrases and release year."""
    movie_tags = aggregate_phrases(explode_tag_phrases(tags))
    return (
        movies.repartition("movie_id")
        .join(movie_tags, "movie_id", "left")
        .select(
            "movie_id",
            clean_title("title").alias("title"),
            normalize_genres("genres").alias("genres"),
            null_to_empty("tag").alias("tag"),
            extract_release_year("title").alias("year"),
        )
    )


def deduplicate_movies(raw_movies: DataFrame) -> DataFrame:
    """Keep the latest raw row per movie, ordered by file name and line number. A null file name counts as oldest."""
    latest = raw_movies.groupBy("movie_id").agg(
        expr("max(struct(file_name, line_no, title, genres)) AS line")
    )
    return latest.select("movie_id", "line.*")


def upsert_entries(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    return catalog.join(updates, "movie_id", "left_anti").unionByName(updates)


def with_upsert_status(catalog: DataFrame, original: DataFrame) -> DataFrame:
    """Mark each row of ``catalog`` as ``inserted``, ``updated`` or ``unchanged`` relative to ``original``."""
    record_expr = "struct(title, genres, tag, year)"
    status_expr = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier <=> {record_expr} THEN 'unchanged' ELSE 'updated' END"
    joined = catalog.join(
        original.selectExpr("movie_id", f"{record_expr} AS earlier"), "movie_id", "left"
    )
    return joined.selectExpr(*catalog.columns, f"{status_expr} AS outcome")
