"""Queries on the movie catalog, its keywords and its content features."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import catalog_store
from reelwise.operators import catalog, features, keywords, serving
from reelwise.operators.content import MovieContent
from reelwise.sources.csv_files import export_csv
from reelwise.sources.tables import Tables, replace_table
from reelwise.workspace import materialize, output_path


def build_catalog_from_tables(tables: Tables) -> DataFrame:
    return catalog.build_catalog(tables["movies"], tables["movie_tags"])


def movie_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each movie's cleaned title, release year and page link."""
    df = catalog.movie_info(Tables(spark, data_dir)["movies"])
    return replace_table(df, output_path(spark, output_dir, "movie_info"))


def movie_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog used to build content features: title, genres, tag phrases and year."""
    return replace_table(
        build_catalog_from_tables(Tables(spark, data_dir)),
        output_path(spark, output_dir, "movie_catalog"),
    )


def catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the catalog, upsert the uploaded movie and tag files, and return each movie's upsert status."""
    tables = Tables(spark, data_dir)
    store_dir = output_path(spark, output_dir, "catalog_refresh")
    original = catalog_store.CatalogStore.of(
        tables["movies"], tables["movie_tags"]
    ).save(store_dir)
    refreshed = catalog_store.apply_delivery(tables["upload_lines"], store_dir)
    return catalog.with_upsert_status(refreshed.catalog, original.catalog)


def movie_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog record for each dashboard request that opens a movie in the catalog."""
    tables = Tables(spark, data_dir)
    return serving.look_up_movies(
        tables["dashboard_requests"], build_catalog_from_tables(tables)
    )


def keyword_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as CSV, including the keyword text used for the word cloud."""
    df = materialize(
        keywords.with_keyword_text(build_catalog_from_tables(Tables(spark, data_dir))),
        "keyword-text",
    )
    export_csv(df, output_path(spark, output_dir, "keyword_text"))
    return df


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each keyword occurs in the catalog's tags and genres."""
    return keywords.count_words(
        keywords.with_keyword_text(build_catalog_from_tables(Tables(spark, data_dir)))
    )


def word_cloud_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent keywords, excluding stop words, with their relative sizes."""
    return keywords.cloud_words(word_frequencies(spark, data_dir))


def feature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title, genres, tags and year as concatenated text and as tokens."""
    tokens = features.with_content_tokens(
        build_catalog_from_tables(Tables(spark, data_dir))
    )
    return tokens.select("movie_id", "combined_text", "tokens")


def field_prefixed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre and tag tokens, prefixed with their source field."""
    return features.field_prefixed_tokens(
        build_catalog_from_tables(Tables(spark, data_dir))
    )


def raw_movie_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's raw genre and tag tokens. Duplicates are kept, so tags applied by many users weigh more."""
    tables = Tables(spark, data_dir)
    return features.raw_tokens(tables["movies"], tables["movie_tags"])


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each movie's TF-IDF vector over 100 hash buckets."""
    weights = MovieContent.of(
        build_catalog_from_tables(Tables(spark, data_dir))
    ).weights()
    return weights.selectExpr("movie_id", "term AS bucket", "tf", "weight")


def term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each movie's TF-IDF vector over unhashed terms."""
    return features.content_tfidf(build_catalog_from_tables(Tables(spark, data_dir)))
