"""Movie tokenization and TF-IDF features."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    log,
    size,
    split,
    unwrap_udt,
)

from reelwise.functions.text import (
    LIST_SEPARATOR,
    null_to_empty,
    prefix_words,
    tokenize,
)
from reelwise.operators.skew import spread_join
from reelwise.workspace import materialize

# Number of hash buckets for vectors built from raw genres and tags.
RAW_BUCKETS = 262_144


@dataclass(frozen=True)
class TokenizerConfig:
    """Options for prefixing genre and tag words with their field name and for dropping empty tokens."""

    prefixed: bool = False
    drop_empty: bool = False


def with_content_tokens(
    catalog: DataFrame, config: TokenizerConfig = TokenizerConfig()
) -> DataFrame:
    """Add ``combined_text`` (title, genres, tags and year concatenated) and its ``tokens``."""
    genre_and_tag_cols = [
        prefix_words(null_to_empty(name), f"{name}_" if config.prefixed else "")
        for name in ("genres", "tag")
    ]
    text = concat_ws(
        " ",
        null_to_empty("title"),
        *genre_and_tag_cols,
        null_to_empty(col("year").cast("string")),
    )
    tokens = (
        array_remove(tokenize("combined_text"), "")
        if config.drop_empty
        else tokenize("combined_text")
    )
    return catalog.withColumn("combined_text", text).withColumn("tokens", tokens)


def field_prefixed_tokens(catalog: DataFrame) -> DataFrame:
    """Prefix genre and tag words with their field name so identical words in the two fields stay distinct."""
    return catalog.select(
        "movie_id",
        prefix_words("genres", "genres_").alias("genres_prefixed"),
        prefix_words("tag", "tag_").alias("tag_prefixed"),
    )


def raw_tokens(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each movie's raw genres followed by the words of its sorted tags, preserving case and duplicates."""
    tag_counts = tags.filter("tag IS NOT NULL").groupBy("movie_id", "tag").count()
    tag_lists = tag_counts.groupBy("movie_id").agg(
        expr("sort_array(collect_list(struct(tag, count))) AS uses")
    )
    tag_words = expr(
        "flatten(transform(uses, use -> flatten(array_repeat(split(use.tag, ' '), int(use.count)))))"
    )
    tokens = concat(
        split(null_to_empty("genres"), LIST_SEPARATOR),
        coalesce(tag_words, expr("array('')")),
    )
    movie_tokens = movies.join(tag_lists, "movie_id", "left").select(
        "movie_id", tokens.alias("tokens")
    )
    return movie_tokens.withColumn("token_count", size("tokens"))


def hash_tokens(df: DataFrame, num_buckets: int) -> DataFrame:
    """Replace ``tokens`` with their hash ``buckets``, in ascending order, and the per-bucket ``counts``."""
    hashed = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=num_buckets
    ).transform(df)
    unwrapped = hashed.withColumn("hashed", unwrap_udt("hashed"))
    return unwrapped.selectExpr(
        "* EXCEPT (tokens, hashed)",
        "hashed.indices AS buckets",
        "hashed.values AS counts",
    )


def _with_tfidf(term_counts: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the document frequency ``df`` and TF-IDF ``weight`` to ``(movie_id, term, tf)`` rows."""
    term_counts = materialize(term_counts, "term-counts")
    doc_freqs = term_counts.groupBy("term").agg(expr("count(*) AS df"))
    idf = log((movies.selectExpr("count(*) + 1").scalar()) / expr("df + 1"))
    with_idf = spread_join(
        term_counts, doc_freqs.withColumn("idf", idf), "term", spread_by="movie_id"
    )
    return with_idf.selectExpr("movie_id", "term", "tf", "df", "tf * idf AS weight")


def content_tfidf(catalog: DataFrame) -> DataFrame:
    """Compute TF-IDF over the content tokens, with one dimension per distinct token."""
    terms = with_content_tokens(catalog).select(
        "movie_id", explode(tokenize("combined_text")).alias("term")
    )
    return _with_tfidf(
        terms.groupBy("movie_id", "term").agg(expr("count(*) AS tf")), catalog
    )


def raw_hashed_tfidf(
    movies: DataFrame, tags: DataFrame, num_buckets: int = RAW_BUCKETS
) -> DataFrame:
    """Compute hashed TF-IDF over the same tokens as ``raw_tokens``, with the bucket index as ``term``.

    Tags are hashed and counted row by row, so a movie's full token list is never collected.
    """
    non_null_tags = tags.filter("tag IS NOT NULL")
    untagged_movies = movies.join(
        non_null_tags.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    tokens = (
        movies.select(
            "movie_id", split(null_to_empty("genres"), LIST_SEPARATOR).alias("tokens")
        )
        .union(non_null_tags.selectExpr("movie_id", "split(tag, ' ')"))
        .union(untagged_movies.selectExpr("movie_id", "array('')"))
    )
    partial_counts = hash_tokens(tokens, num_buckets).selectExpr(
        "movie_id", "inline(arrays_zip(buckets, counts)) AS (term, n)"
    )
    term_counts = partial_counts.groupBy("movie_id", "term").agg(
        expr("bigint(sum(n)) AS tf")
    )
    return _with_tfidf(term_counts.join(movies.select("movie_id"), "movie_id"), movies)
