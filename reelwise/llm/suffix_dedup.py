"""Exact substring deduplication across a corpus using a distributed sparse suffix array.

Suffixes are range-partitioned by their leading tokens using sampled splitters. Each bucket is sorted with multikey
quicksort, and segments at bucket boundaries are compared in a further, much smaller sort. Only suffixes at
content-defined anchors (about one in 85) are shuffled, without missing any match (see ``kernels.suffixes``).
Comparisons use bytes rather than hashes.
"""

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct, xxhash64

from reelwise.llm.frames import (
    with_kernel_columns,
    join_by_document_key,
    document_key,
    temp_column_name,
)
from reelwise.llm.kernels.cutting import remove_bytes
from reelwise.llm.kernels.suffixes import SCAN_BYTES, AnchorScheme
from reelwise.llm.kernels.texts import TOKEN_BYTES
from reelwise.operators.skew import add_row_numbers
from reelwise.session import eager_shuffle_cleanup
from reelwise.workspace import materialize

MIN_BYTES = 200
FIRST_LEAD_BYTES = 32
BUCKET_SUFFIXES = 80_000
SAMPLES_PER_BUCKET = 64
PASSES = 2
# Limits how many splitters are collected to the driver and sent to tasks at once.
MAX_BUCKETS_PER_PASS = 200_000


def _sample_splitters(
    texts: DataFrame, scheme: AnchorScheme, bucket_size: int
) -> DataFrame:
    """Return evenly spaced keys from a sorted sample, each the upper bound of its ``bucket``."""
    stride = min(SAMPLES_PER_BUCKET, bucket_size)
    sample = texts.mapInArrow(
        partial(scheme.sample_keys, stride / bucket_size), "key binary"
    )
    numbered = add_row_numbers(materialize(sample, "suffix-sample"), [], ["key"])
    splitters = numbered.filter(f"seq % {stride} = 0").selectExpr(
        f"seq DIV {stride} - 1 AS bucket", "key"
    )
    return materialize(splitters, "splitters")


def _sort_suffixes(
    texts: DataFrame, scheme: AnchorScheme, bucket_size: int, num_passes: int
) -> DataFrame:
    """Sort suffixes by bucket and return duplicate spans (null ``bytes``) and boundary segments (with ``bytes``)."""
    texts = texts.withColumn("salt", xxhash64("document"))
    span_schema = f"document {texts.schema['document'].dataType.simpleString()}, start int, end int"
    splitters = _sample_splitters(texts, scheme, bucket_size)
    num_buckets = splitters.count() + 1
    buckets_per_pass = min(math.ceil(num_buckets / num_passes), MAX_BUCKETS_PER_PASS)
    results = []
    for first_bucket in range(0, num_buckets, buckets_per_pass):
        pass_size = min(buckets_per_pass, num_buckets - first_bucket)
        offset = min(first_bucket, 1)
        bounds = splitters.filter(
            col("bucket").between(first_bucket - 1, first_bucket + pass_size - 1)
        ).collect()
        assign_buckets = partial(
            scheme.deal,
            sorted(bytes(row.key) for row in bounds),
            range(offset, offset + pass_size),
        )
        bucketed = texts.mapInArrow(
            assign_buckets, f"{span_schema}, anchor int, bytes binary, bucket int"
        ).repartitionById(pass_size, "bucket")
        sort_output = bucketed.mapInArrow(
            partial(scheme.sort_bucket, num_buckets > 1), f"{span_schema}, bytes binary"
        )
        with eager_shuffle_cleanup(texts.sparkSession):
            results.append(materialize(sort_output, "sorted-suffixes"))
    return reduce(DataFrame.union, results)


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_size: int = BUCKET_SUFFIXES,
    num_passes: int = PASSES,
) -> DataFrame:
    """Return possibly overlapping spans (``document`` key, ``start``, ``end``) that exactly cover duplicate substrings.

    When a prefix spans many buckets, such as that of a passage in a third of all documents, its segments are first
    deduplicated within each bucket. They are then re-anchored with longer prefixes until the rest fits in one bucket.
    """
    if not TOKEN_BYTES <= min_bytes <= SCAN_BYTES or bucket_size < 8 or num_passes < 1:
        raise ValueError(
            f"needs min_bytes from {TOKEN_BYTES} to {SCAN_BYTES}, bucket_suffixes >= 8 and passes >= 1"
        )
    projection = [
        document_key().alias("document"),
        lit(0).alias("start"),
        col("text").cast("binary").alias("bytes"),
    ]
    texts = documents.select(*projection)
    prefix_bytes = min(FIRST_LEAD_BYTES, min_bytes)
    spans = []
    for seed in count():
        sort_output = _sort_suffixes(
            texts, AnchorScheme(min_bytes, prefix_bytes, seed), bucket_size, num_passes
        )
        spans.append(sort_output.filter("bytes IS NULL").drop("bytes"))
        texts = sort_output.filter("bytes IS NOT NULL").drop("end")
        if texts.isEmpty():
            return reduce(DataFrame.union, spans)
        prefix_bytes = min_bytes - (min_bytes - prefix_bytes) // 4


def remove_repeated_strings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_size: int = BUCKET_SUFFIXES,
    num_passes: int = PASSES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences count, including overlapping ones and those within one document; matches never span documents.
    Adds the maximal ``removed_spans`` (byte offsets, end exclusive) and ``kept_bytes``, which is binary because a span
    may end mid-character. Each task sorts about ``bucket_size`` suffixes. The key range is processed in ``num_passes``
    passes, each of which scans the texts and keeps only its own shuffle data on disk.

    Every row is returned; nothing is removed from null or short texts. Each row is a separate document regardless of
    its id, so duplicate rows match each other. Long texts are not truncated, and empty input yields empty output.
    Existing columns with the output names are overwritten.
    """
    spans = find_repeated_spans(documents, min_bytes, bucket_size, num_passes)
    spans_col = temp_column_name()
    with_spans = join_by_document_key(
        documents,
        spans.groupBy("document").agg(collect_set(struct("start", "end"))),
        spans_col,
    )
    output_schema = (
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    )
    return with_kernel_columns(
        with_spans, remove_bytes, output_schema, "text", spans_col
    ).drop(spans_col)
