"""Detection and removal of benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, so the corpus is scanned without a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from reelwise.llm.frames import with_kernel_columns, apply_preserving_columns, bind_once
from reelwise.llm.kernels.benchmark_scan import WindowSet, phrase_hashes, scan
from reelwise.llm.spans import replace_spans
from reelwise.workspace import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20
# Memory per window in addition to its text: the hash, hash set slots, offsets and an item id.
WINDOW_OVERHEAD_BYTES = 64
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTAMINATION_SCHEMA = "n_words bigint, hit_words array<int>, hit_spans array<struct<start: int, end: int>>, item_ids array<string>"


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` and normalized ``phrase``, with each phrase's ``length`` and ``hash``."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window_words), " ")
        )

    words = regexp_extract_all(
        translate("text", ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
        lit(WORD_PATTERN),
        0,
    )
    windows = benchmark.select(
        col("item_id").cast("string"),
        explode(bind_once(words, build_ngrams)).alias("phrase"),
    )
    return with_kernel_columns(
        windows.filter("phrase != ''").distinct(),
        phrase_hashes,
        "length int, hash bigint",
        "phrase",
    )


def _add_window_matches(marked_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge matches against ``windows``, which must be small enough to broadcast, into the existing matches."""
    table = (
        windows.groupBy("phrase", "length", "hash")
        .agg(collect_set("item_id").alias("item_ids"))
        .toArrow()
    )
    phrases = table["phrase"].combine_chunks()
    item_ids = table["item_ids"].combine_chunks()
    window_set = WindowSet.of(
        phrases,
        item_ids,
        table["hash"].to_numpy().view("uint64"),
        table["length"].to_numpy(),
    )
    broadcast_windows = marked_df.sparkSession.sparkContext.broadcast(tuple(window_set))
    return with_kernel_columns(
        marked_df,
        lambda *columns: scan(WindowSet(*broadcast_windows.value), *columns),
        CONTAMINATION_SCHEMA,
        "text",
        "hit_words",
        "item_ids",
    )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark the words in each document that are covered by a matching window from ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``, ``hit_words`` (zero-based
    positions), ``hit_spans`` (runs of matched words as code point offsets, end exclusive) and ``item_ids``
    (distinct, as sorted strings).

    If the window set exceeds ``max_broadcast_bytes``, it is split and scanned in multiple passes with the same
    result. Null and empty texts have no words in either input. Items with a null id still match but are omitted
    from ``item_ids``. Each row's full text is scanned, regardless of its id. An empty corpus produces no rows, and
    an empty benchmark produces no matches. Input columns with the same name as an output column are overwritten.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    estimated_bytes = (
        windows.agg(F.sum(octet_length("phrase") + WINDOW_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    num_passes = math.ceil(estimated_bytes / max_broadcast_bytes)
    empty_matches = {
        "hit_words": array().cast("array<int>"),
        "item_ids": array().cast("array<string>"),
    }
    marked_df = documents.withColumns(empty_matches)
    for pass_index in range(num_passes):
        previous_df = materialize(marked_df, "marked") if pass_index else marked_df
        marked_df = _add_window_matches(
            previous_df,
            windows.filter(
                pmod(xxhash64("phrase", "item_id"), lit(num_passes)) == pass_index
            ),
        )
    return marked_df


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    **options: int,
) -> DataFrame:
    """Drop contaminated documents (``remove="documents"``) or delete the matched text (``remove="spans"``).

    The columns are preserved, and clean, empty and null texts are unchanged. See ``mark_contamination`` for options.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")

    def remove_contamination(df: DataFrame) -> DataFrame:
        marked_df = mark_contamination(df, benchmark, **options)
        return (
            marked_df.filter("size(hit_words) = 0")
            if remove == "documents"
            else replace_spans(marked_df, "hit_spans", "")
        )

    return apply_preserving_columns(documents, ["text"], remove_contamination)
