"""Deduplicate runs of lines across a corpus by winnowing over line hashes, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest hash in each window of line n-grams. Identical runs
of at least ``gram_lines + window - 1`` lines contain an identical window, so they always share a fingerprint.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_repeat,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.llm.frames import (
    join_by_document_key,
    document_key,
    bind_once,
    temp_column_name,
)
from reelwise.operators.skew import spread_join
from reelwise.workspace import materialize

GRAM_LINES = 2
WINDOW = 2
# A single-line paragraph is weighted as if it were wrapped at this width.
LINE_CHARS = 100
WHITESPACE_CHARS = " \t\r"


def _hash_lines(text: Column, line_chars: int, min_run: int) -> Column:
    """Return ``ceil(length / line_chars)`` structs of (``number``, ``hash``) per line, capped at ``min_run``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        weight = least(ceil(length(line) / line_chars), lit(min_run)).cast("int")
        hashes = array_repeat(xxhash64(line), weight)
        return transform(
            hashes,
            lambda h, i: struct(
                line_number.alias("number"), xxhash64(h, i).alias("hash")
            ),
        )

    stripped = transform(
        split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    return flatten(transform(stripped, hash_line))


def _winnow(lines: Column, gram_lines: int, window: int) -> Column:
    """Return each window's minimum n-gram hash as ``fingerprint``, with its surrounding lines as ``around``."""
    min_run = gram_lines + window - 1

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *[lines[start + offset]["hash"] for offset in range(gram_lines)]
        )

    def find_min_position(start: Column) -> Column:
        positions = [start + offset for offset in range(window)]
        return array_min(
            array(
                *[
                    struct(hash_ngram(pos).alias("hash"), pos.alias("at"))
                    for pos in positions
                ]
            )
        )["at"]

    def build_fingerprint(position: Column) -> Column:
        context_start = greatest(position - window + 1, lit(0))
        context = F.slice(lines, context_start + 1, position + min_run - context_start)
        return struct(
            hash_ngram(position).alias("fingerprint"), context.alias("around")
        )

    window_starts = when(
        size(lines) >= min_run, sequence(lit(0), size(lines) - min_run)
    )
    return transform(
        array_distinct(transform(window_starts, find_min_position)), build_fingerprint
    )


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    """Keep the positions whose fingerprint occurs more than once."""
    repeated = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return spread_join(
        positions, repeated, "fingerprint", "document, around", "left_semi"
    )


def _extend_to_min_run(positions: DataFrame, min_run: int) -> DataFrame:
    """Extend each position to ``min_run`` lines, with one row per combination of left and right context."""
    starts = sequence(lit(1), size("around") - min_run + 1)
    extended = positions.select(
        "document",
        explode(transform(starts, lambda start: F.slice("around", start, min_run))),
    )
    lines = col("col")
    location = struct(
        "document",
        lines[0]["number"].alias("first"),
        lines[min_run - 1]["number"].alias("last"),
    )
    return extended.select(lines["hash"].alias("run"), location.alias("place"))


def _find_repeated_lines(
    documents: DataFrame, gram_lines: int, window: int, line_chars: int
) -> DataFrame:
    """Return the ``document`` key and duplicate line ``numbers`` for each document that repeats a run.

    Positions that share a fingerprint are extended together rather than pairwise: each is joined to the earliest
    position with the same left and right context. The extended matches within a longer run overlap, so together
    they cover the entire run.
    """
    min_run = gram_lines + window - 1
    line_hashes = _hash_lines(col("text"), line_chars, min_run)
    fingerprints = bind_once(
        line_hashes, lambda lines: _winnow(lines, gram_lines, window)
    )
    keyed = documents.select(document_key().alias("document"), "text")
    positions = materialize(
        keyed.select("document", inline(fingerprints)), "line-fingerprints"
    )
    matches = materialize(
        _extend_to_min_run(_filter_shared_fingerprints(positions), min_run), "line-runs"
    )
    first_occurrences = matches.groupBy("run").agg(F.min("place").alias("earliest"))
    duplicates = spread_join(matches, first_occurrences, "run", "place").filter(
        "place > earliest"
    )
    line_numbers = duplicates.selectExpr(
        "place.document", "explode(sequence(place.first, place.last)) AS number"
    )
    return line_numbers.groupBy("document").agg(
        sort_array(collect_set("number")).alias("numbers")
    )


def remove_repeated_lines(
    documents: DataFrame,
    gram_lines: int = GRAM_LINES,
    window: int = WINDOW,
    line_chars: int = LINE_CHARS,
) -> DataFrame:
    """Remove from ``text`` every run of ``gram_lines + window - 1`` or more lines that has an earlier occurrence.

    Occurrences are ordered by document id (nulls last), then by starting line. Whole lines are compared by 64-bit hash
    after trimming whitespace. Each line counts as ``ceil(length / line_chars)`` lines, so a long line can form a run
    by itself. Blank lines are ignored when matching and are removed only from inside a removed run. Adds ``n_lines``
    (the input line count) and ``removed_lines`` (0-based line numbers).

    All rows are returned, and empty input returns an empty result. Null and empty texts have no lines and are left
    unchanged; long texts are not truncated. Rows with the same id and text count as one document and get the same
    result. Existing ``n_lines`` and ``removed_lines`` columns are overwritten.
    """
    if min(gram_lines, window, line_chars) < 1:
        raise ValueError("gram_lines, window and line_chars must be positive")
    duplicates_col = temp_column_name()
    removed_lines = coalesce(duplicates_col, array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_lines = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(
            transform(retained_lines, lambda line_number: lines[line_number]), "\n"
        )

    output_columns = {
        "text": when(isnull(duplicates_col), col("text")).otherwise(
            bind_once(split("text", "\n"), rebuild_text)
        ),
        "n_lines": when(col("text") != "", size(split("text", "\n"))).otherwise(0),
        "removed_lines": removed_lines,
    }
    joined = join_by_document_key(
        documents,
        _find_repeated_lines(documents, gram_lines, window, line_chars),
        duplicates_col,
    )
    return joined.withColumns(output_columns).drop(duplicates_col)
