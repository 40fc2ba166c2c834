"""Normalize and tokenize titles, genres and tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    transform,
    trim,
    when,
)

# Regex patterns for release years, trailing articles and list delimiters in the raw catalog.
YEAR_PATTERN = r"\((\d{4})\)"
YEAR_WITH_SPACE_PATTERN = r"\s*\(\d{4}\)"
TRAILING_ARTICLE_PATTERN = r"(?s)\A(.*),\s(The|An|A)\z"
LIST_SEPARATOR = r"\|"

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def extract_release_year(title: Column | str) -> Column:
    """Extract the first four-digit number in parentheses from a raw title, or null if there is none."""
    return regexp_extract(title, YEAR_PATTERN, 1).try_cast("int")


def strip_years(title: Column | str) -> Column:
    return regexp_replace(title, YEAR_WITH_SPACE_PATTERN, "")


def clean_title(title: Column | str) -> Column:
    """``Long Road, The (2001)`` becomes ``The Long Road``."""
    return regexp_replace(strip_years(title), TRAILING_ARTICLE_PATTERN, "$2 $1")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_pipe_list(text: Column | str) -> Column:
    """Split a ``|``-delimited string into lowercase tokens."""
    return split(lower(text), LIST_SEPARATOR)


def sort_and_join(tokens: Column | str) -> Column:
    """Sort an array of strings by code point and join them with single spaces."""
    return array_join(sort_array(tokens), " ")


def normalize_genres(genres: Column | str) -> Column:
    """``Sci-Fi| Action`` becomes ``action sci-fi``. Repeated and empty pieces stay."""
    return null_to_empty(
        sort_and_join(transform(split_pipe_list(genres), lambda genre: trim(genre)))
    )


def tokenize(text: Column | str) -> Column:
    """Lowercase and split on each ASCII whitespace character, dropping only trailing empty tokens."""
    trimmed = rtrim(text, lit(ASCII_WHITE_SPACE))
    return when(trimmed == "", array()).otherwise(split(lower(trimmed), r"\s"))


def prefix_words(text: Column | str, prefix: str) -> Column:
    """Prepend ``prefix`` to every space-separated token, including empty ones."""
    return concat(lit(prefix), replace(text, lit(" "), lit(f" {prefix}")))
