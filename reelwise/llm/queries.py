"""Named queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    log1p,
    sha2,
    size,
    transform,
)

from reelwise.llm import (
    decontamination,
    licenses,
    line_dedup,
    pieces,
    sharding,
    simhash,
    suffix_dedup,
)
from reelwise.llm.frames import read_table
from reelwise.llm.kernels.secret_tags import PATTERNS, TAGGER_KIND
from reelwise.llm.quality_classifier import (
    QualityClassifier,
    declared_length_bucket,
    is_held_out,
)
from reelwise.llm.quality_rules import QualityRules, mark_trusted
from reelwise.llm.secret_scan import SecretScanner

SHARDS = 40


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans detected in each document by the fixed patterns and the fitted tagger."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    scanned = SecretScanner.fit(documents, file_kind="source").scan(
        documents, whole_matches=True
    )
    return scanned.select(
        "doc_id",
        *[
            size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(_format_spans(_filter_secrets_by_kind(*PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
        "n_tagged",
        size(_filter_secrets_by_kind(TAGGER_KIND)).cast("bigint").alias("n_added"),
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four most likely SentencePiece encodings and whether its text round-trips."""
    encoded = pieces.encode(_read_texts(spark, data_dir), pieces.load_vocabulary())
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "* EXCEPT (doc_id, text)"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality filter results for each document, using those labelled high quality as the trusted set."""
    documents = _read_texts(spark, data_dir)
    flagged = mark_trusted(
        documents, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    scored = QualityRules.fit(flagged, col("is_trusted")).judge(documents)
    return scored.selectExpr("* EXCEPT (text, log_ratio)", "log_ratio")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen long lines and three-line sequences removed."""
    return line_dedup.remove_repeated_lines(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "text",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in duplicate 200-byte substrings and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_strings(
        _read_texts(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a count and digest of matched items."""
    flagged = decontamination.mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, its highest template containment score and all matches."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "array_max(matches.containment) AS containment",
        "matches",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding held-out labels from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars"
    )
    classifier = QualityClassifier.fit(
        documents, read_table(spark, data_dir, "labels"), [declared_length_bucket()]
    )
    return classifier.classify(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, partitioned by length, language and source."""
    checksum = coalesce(crc32(col("text").cast("binary")), lit(0))
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", checksum
    )
    sharded = sharding.assign_shards(
        documents, [log1p("n_chars"), "lang", "source"], shards=SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
