"""From raw documents to token ids: filter by quality, deduplicate lines and documents, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns, including any extra ones, and every stage returns an empty result for empty input.
Texts are never truncated. Only the two deduplication stages use document ids, and they sort null ids last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from reelwise.llm import decontamination, line_dedup, pieces, simhash
from reelwise.llm.frames import apply_preserving_columns, read_table
from reelwise.llm.quality_classifier import QualityClassifier, declared_length_bucket
from reelwise.session import build_session
from reelwise.workspace import output_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the labelled input. Null texts are scored as empty."""
    tables = [read_table(spark, sf_dir, name) for name in ("documents", "labels")]
    classifier = QualityClassifier.fit(*tables, [declared_length_bucket()])
    return apply_preserving_columns(
        docs,
        ["text", "n_chars"],
        lambda df: classifier.classify(df).filter("predicted = 1"),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, update ``n_chars`` and drop documents that become blank as a result.

    Documents with no such sequence pass through unchanged, including null texts, empty texts and duplicate rows.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = size("removed_lines") == 0
        deduped_df = line_dedup.remove_repeated_lines(df).filter(
            is_unchanged | col("text").rlike(r"\S")
        )
        return deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )

    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_lines
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Null and empty texts share a group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any text window from a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best segmentations, validated by decoding. Null and empty texts have no tokens."""
    encoded_df = pieces.encode(docs, pieces.load_vocabulary())
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new Parquet directory, under ``output_dir`` if given."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output_path(spark, output_dir, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="gets one new folder per stage")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
