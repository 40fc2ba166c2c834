"""Document quality filtering using a likelihood ratio against trusted text and two heuristic rules.

Two multinomial models over hashed unigrams and bigrams are fitted, one on the trusted documents and one on the raw
corpus, as in data selection by importance resampling (Xie et al., 2023). Neither is sampled; each task emits only its
per-bucket counts. Documents are selected by a fixed threshold on the mean log ratio instead of by resampling.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from reelwise.llm.frames import with_kernel_columns
from reelwise.llm.kernels.ngrams import count_ngrams, measure

BUCKET_BITS = 16
PSEUDO_COUNT = 10.0
# Reject a document when its average n-gram is over 20% less likely in trusted text than in the raw corpus.
THRESHOLD = float(np.log(0.8))
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_BROADCAST_IDS = 1_000_000
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def mark_trusted(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Add ``is_trusted``, true if ``doc_id`` is in ``trusted_ids``. Small id sets use a broadcast join."""
    ids = trusted_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    ids = ids.hint(
        "broadcast" if trusted_ids.count() <= max_broadcast_ids else "shuffle_hash"
    )
    return (
        documents.drop("is_trusted")
        .join(ids, "doc_id", "left")
        .fillna(False, "is_trusted")
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter holding the log probability ratio of trusted text to the raw corpus for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        is_trusted: Column,
        bucket_bits: int = BUCKET_BITS,
        pseudo_count: float = PSEUDO_COUNT,
    ) -> "QualityRules":
        """Fit the log ratios from n-gram counts of ``corpus`` and its ``is_trusted`` rows, in a single scan.

        Raw counts are scaled to the size of the target, and both are smoothed by adding ``pseudo_count`` per bucket.
        Sparse buckets therefore have a ratio near 1, so a small target does not penalize rare words. If there is no
        trusted text, all ratios are 1.
        """
        texts = corpus.select(
            "text", coalesce(is_trusted, lit(False)).alias("is_trusted")
        )
        counts = texts.mapInArrow(
            partial(count_ngrams, bucket_bits),
            "bucket bigint, raw bigint, target bigint",
        )
        buckets, *sums = (
            column.to_numpy()
            for column in counts.groupBy("bucket").sum("raw", "target").toArrow()
        )
        raw, target = (
            np.bincount(buckets, weights, 1 << bucket_bits) for weights in sums
        )
        expected = raw * (target.sum() / max(raw.sum(), 1))
        return cls(np.log((target + pseudo_count) / (expected + pseudo_count)))

    def judge(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add text metrics, a ``base_failed`` flag for the heuristic rules and the final ``kept`` flag.

        Words are split on ASCII whitespace. The metrics are ``n_words``, code points in words (``word_chars``),
        occurrences of ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an earlier one (``n_dup_lines``),
        words covered by 5-grams repeated within the text (``n_repeat_words``) and the mean n-gram ``log_ratio``.
        A text fails the heuristic rules if it has fewer than ten words or more than 20% repeated words. Otherwise
        it is kept if its log ratio is at least ``threshold``.

        Null and empty texts score 0 on every metric and fail. Each row is evaluated on its full text, regardless of
        its id. Empty input yields empty output. Existing columns with the output names are overwritten.
        """
        with_metrics = with_kernel_columns(
            documents, partial(measure, self.log_ratios), METRICS_SCHEMA, "text"
        )
        base_failed = expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        )
        passes_filter = ~base_failed & (col("log_ratio") >= threshold)
        return with_metrics.withColumns(
            {"base_failed": base_failed, "kept": passes_filter}
        )
