"""Near-duplicate document detection with SimHash.

Exact duplicates share a fingerprint and are searched once. Distinct fingerprints are compared only within buckets
of bounded size, 64 at a time using bit planes. Any pair within the Hamming radius shares at least one bucket.
"""

from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from reelwise.llm.frames import (
    with_kernel_columns,
    join_by_document_key,
    document_key,
    temp_column_name,
)
from reelwise.llm.kernels.bit_planes import BITS, fingerprints, link_buckets
from reelwise.operators.clusters import label_connected_components
from reelwise.operators.skew import spread_join
from reelwise.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 16_384


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with too
    few words forms a single shingle, and a null text or one without words has fingerprint 0.
    """
    return with_kernel_columns(
        documents, partial(fingerprints, shingle_words), "fingerprint bigint", "text"
    )


def _refine_mask(mask: int, radius: int, agreeing: int) -> list[int]:
    """Return extensions of ``mask`` such that any two values within ``radius`` match on the added bits of at least one.

    The unmasked bits are split round-robin into ``radius + agreeing`` bands, of which at least ``agreeing`` must match.
    Masks are signed like Spark's integers, so the most significant bit has a negative value.
    """
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1))
        if not mask & value
    ]
    bands = [
        sum(free_bits[band :: radius + agreeing]) for band in range(radius + agreeing)
    ]
    return [
        mask + sum(selected_bands) for selected_bands in combinations(bands, agreeing)
    ]


def _assign_buckets(distinct: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return all (``bucket``, ``fingerprint``) pairs, repeatedly splitting oversized buckets on their unmasked bits."""
    masks = _refine_mask(0, radius, agreeing=2)
    masked = distinct.select(
        "fingerprint", explode(lit(masks).cast("array<bigint>")).alias("mask")
    )
    finalized = []
    while True:
        keyed = masked.withColumn("bucket", expr("xxhash64(mask, fingerprint & mask)"))
        sizes = keyed.groupBy("bucket").count()
        oversized = materialize(
            sizes.filter(col("count") > max_bucket).select("bucket"), "crowded"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, keyed).select(
                "bucket", "fingerprint"
            )
        finalized.append(
            spread_join(keyed, oversized, "bucket", "fingerprint", "left_anti")
        )
        pending = materialize(
            spread_join(keyed, oversized, "bucket", "fingerprint", "left_semi"),
            "pending",
        )
        mask_pairs = [
            (mask, refined)
            for mask in masks
            for refined in _refine_mask(mask, radius, agreeing=1)
        ]
        refinements = broadcast(
            distinct.sparkSession.createDataFrame(
                mask_pairs, "mask bigint, finer bigint"
            )
        )
        masked = (
            pending.join(refinements, "mask")
            .selectExpr("fingerprint", "finer AS mask")
            .distinct()
        )
        masks = {refined for _, refined in mask_pairs}


def label_fingerprint_components(
    distinct: DataFrame, radius: int = HAMMING_RADIUS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the connected component ``label`` of each ``fingerprint`` that has a neighbour within ``radius`` bits."""
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "the radius must not be negative, and max_bucket must be at least 2 ** radius"
        )
    bucketed = (
        _assign_buckets(distinct, radius, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = bucketed.mapInArrow(partial(link_buckets, radius), "a bigint, b bigint")
    return label_connected_components(materialize(edges.distinct(), "links")).toDF(
        "fingerprint", "label"
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key and ``fingerprint``, and each fingerprint's minimum group key (``first``)."""
    keyed = with_fingerprint(
        documents.select(document_key().alias("document"), "text"), shingle_words
    )
    doc_fingerprints = materialize(keyed.drop("text"), "fingerprints")
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("document")
        ),
        "distinct",
    )
    labels = label_fingerprint_components(distinct, radius, max_bucket)
    labelled = materialize(distinct.join(labels, "fingerprint", "left"), "labelled")
    clustered = labelled.filter("label IS NOT NULL")
    min_keys = clustered.groupBy("label").agg(F.min("document").alias("first"))
    singletons = labelled.filter("label IS NULL").selectExpr(
        "fingerprint", "document AS first"
    )
    return doc_fingerprints, spread_join(
        clustered, min_keys, "label", "fingerprint"
    ).select("fingerprint", "first").union(singletons)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping all other columns.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is the smallest id
    in the connected component. Texts without words have fingerprint 0 and are matched normally. Duplicate rows are
    preserved. Rows with null ids are still grouped; ``component_id`` is null only if every id in the group is null.
    Long texts are not truncated, and empty input yields empty output. ``max_bucket`` limits how many fingerprints a
    task compares pairwise and does not affect the result.
    """
    doc_fingerprints, groups = _group_by_fingerprint(
        documents, shingle_words, radius, max_bucket
    )
    members = spread_join(doc_fingerprints, groups, "fingerprint", "document")
    return members.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep one row, with the smallest id, per group in ``near_duplicate_groups``. Also drops exact duplicate rows."""
    doc_fingerprints, groups = _group_by_fingerprint(
        documents, shingle_words, radius, max_bucket
    )
    min_keys = groups.selectExpr("first AS document").distinct()
    count_col = temp_column_name()
    with_counts = join_by_document_key(
        documents,
        doc_fingerprints.groupBy("document").count().join(min_keys, "document"),
        count_col,
    )
    # dropDuplicates sorts and shuffles full texts, so apply it only to rows that have duplicates.
    deduplicated = with_counts.filter(col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return with_counts.filter(col(count_col) == 1).union(deduplicated).drop(count_col)
