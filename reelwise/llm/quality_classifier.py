"""Document quality classifier using a factorisation machine over hashed words, structural statistics and metadata.

The model is trained on a bounded sample of labelled documents, with features extracted from the full texts on the
executors. Scoring is linear in text length and requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    xxhash64,
)

from reelwise.kernels.arrays import to_ragged_array
from reelwise.llm.frames import with_kernel_columns, bounded_sample
from reelwise.llm.kernels.factorization import Machine, SparseRows, feature_columns

RANK = 8
MAX_LABELLED = 8_000
THRESHOLD = 0.3
FOLDS = 5


def is_held_out() -> Column:
    """Flag a 20% holdout set by ``doc_id`` checksum. Its labels are used for evaluation, never for training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def declared_length_bucket() -> Column:
    """Return a metadata feature: the log2 bucket of the declared ``n_chars``, capped at the actual text length."""
    length = least("n_chars", coalesce(F.length("text"), lit(0)))
    return floor(log2(greatest(length, lit(1))))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    return array(*[xxhash64(lit(i), column) for i, column in enumerate(metadata)]).cast(
        "array<bigint>"
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation machine and the categorical ``metadata`` features it uses alongside the text."""

    machine: Machine
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        rank: int = RANK,
        max_labelled: int = MAX_LABELLED,
    ) -> "QualityClassifier":
        """Train on at most ``max_labelled`` rows of ``labels`` (doc_id, quality 0 or 1), excluding the holdout set.

        Null or invalid labels and labels with no matching document are ignored. If several texts share an id, only one
        is used. If either class is missing, every text gets the smoothed positive rate, or 0.5 if there are no labels.
        """
        train_labels = (
            labels.filter(col("quality").isin(0, 1) & ~is_held_out())
            .select("doc_id", "quality")
            .distinct()
        )
        sample = bounded_sample(
            train_labels.join(
                documents.select("doc_id").distinct(), "doc_id", "left_semi"
            ),
            max_labelled,
        )
        feature_inputs = documents.select(
            "doc_id", "text", _hash_metadata(metadata).alias("metadata")
        )
        examples = feature_inputs.join(broadcast(sample), "doc_id")
        vectors = with_kernel_columns(
            examples,
            feature_columns,
            "features array<short>, values array<float>",
            "text",
            "metadata",
        )
        deduplicated = vectors.groupBy("doc_id", "quality").agg(
            F.min(struct("features", "values")).alias("vector")
        )
        table = deduplicated.select("doc_id", "quality", "vector.*").toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        rows = SparseRows(
            *to_ragged_array(table["features"]), to_ragged_array(table["values"])[1]
        )
        return cls(Machine.fit(rows, table["quality"].to_numpy(), rank), metadata)

    def classify(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (the probability of quality 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Null, empty and very long texts are scored normally, and null metadata is treated as its own category. Rows with
        the same text and metadata get the same score, regardless of id, and empty input returns an empty result.
        Existing ``score`` and ``predicted`` columns are overwritten.
        """
        scored = with_kernel_columns(
            documents,
            self.machine.score,
            "score double",
            "text",
            _hash_metadata(self.metadata),
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
