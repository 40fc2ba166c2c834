"""Detect license notices anywhere in a text, using MinHash LSH for candidates and shingle containment to verify them.

Texts and templates are lowercased, stripped of punctuation and stop words, and split into two-word shingles.
Five-word windows are taken with a stride of 2 in texts and 1 in templates. A copy of a template therefore always has
a window with a Jaccard similarity of at least 1/2 to a template window (the worst case is a three-word notice), and
an identical window if the template has six or more words. The number of bands is chosen so that windows with
similarity 1/2 collide with a probability of 99.99%. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.llm.frames import bind_once
from reelwise.llm.license_templates import TEMPLATES, LicenseTemplate

WINDOW_SHINGLES = 4
STRIDE = 2
MIN_TEMPLATE_WORDS = 3
BAND_ROWS = 2
MIN_SIMILARITY = (MIN_TEMPLATE_WORDS - 1) / WINDOW_SHINGLES
MISS_PROBABILITY = 1e-4
BANDS = math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - MIN_SIMILARITY**BAND_ROWS))
MIN_CONTAINMENT = 0.8
MAX_BROADCAST_WORDS = 50_000

# Shingles of these common words would make every template a candidate for every English text.
STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()


def _tokenize(text: Column | str) -> Column:
    return F.filter(
        split(lower(text), r"[^\p{L}\p{N}]+"), lambda word: ~word.isin("", *STOP_WORDS)
    )


def _shingles(words: Column) -> Column:
    def to_bigrams(tokens: Column) -> Column:
        return transform(
            F.slice(tokens, 2, size(tokens)),
            lambda word, i: concat_ws(" ", tokens[i], word),
        )

    return array_distinct(bind_once(words, to_bigrams))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    pairs = lit([list(template) for template in templates]).cast("array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(pairs).alias("template", "pair")
    )
    return exploded.select(
        "template",
        col("pair")[0].alias("license"),
        _tokenize(col("pair")[1]).alias("words"),
    )


def _explode_band_keys(texts: DataFrame, stride: int) -> DataFrame:
    """Return one row per window ``position`` and LSH ``band_key``, for every ``stride``-th window of ``words``."""
    last_shingle = size("words") - 2
    last_window = greatest(last_shingle - WINDOW_SHINGLES + stride, lit(0))
    positions = when(last_shingle >= 0, sequence(lit(0), last_window, lit(stride)))
    windows = texts.withColumn("position", explode(positions))

    starts = [
        least(col("position") + offset, last_shingle)
        for offset in range(WINDOW_SHINGLES)
    ]
    shingles = {
        f"shingle_{n}": xxhash64(get("words", pos), get("words", pos + 1))
        for n, pos in enumerate(starts)
    }
    seeds = array(*[xxhash64(lit(band)) for band in range(BANDS)])
    seeded = windows.withColumns(shingles).withColumn("seed", explode(seeds))
    minhashes = [
        least(*[expr(f"xxhash64({name} ^ seed ^ {row})") for name in shingles])
        for row in range(BAND_ROWS)
    ]
    return seeded.select(
        *texts.columns, "position", xxhash64(*minhashes).alias("band_key")
    )


def _match_templates(
    texts: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Match texts against ``templates``, which must fit in a broadcast. Only candidate regions are shuffled."""
    index = _explode_band_keys(templates, 1).selectExpr(
        "band_key", "template", "position AS skipped", "size(words) AS length"
    )
    hits = _explode_band_keys(texts, STRIDE).join(broadcast(index), "band_key")
    start = greatest(expr("position - skipped"), lit(0))
    padding = shiftright("length", 2) + WINDOW_SHINGLES
    region = F.slice(
        "words", greatest(start - padding, lit(0)) + 1, col("length") + 2 * padding
    )
    candidates = hits.select(
        "doc_id", "template", "length", start.alias("start"), region.alias("region")
    ).distinct()

    template_shingles = templates.select(
        "template", "license", _shingles(col("words")).alias("shingles")
    )
    containment = size(array_intersect("shingles", _shingles(col("region")))) / size(
        "shingles"
    )
    scored = candidates.join(broadcast(template_shingles), "template").withColumn(
        "containment", containment
    )
    return scored.filter(col("containment") >= min_containment).drop(
        "region", "shingles"
    )


def find_license_matches(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the best match for each matching pair of ``doc_id`` and ``template`` (the template's index).

    ``containment`` is the fraction of the template's shingles found in a text region about 1.5 times its length.
    ``start`` and ``length`` locate the match in normalised words, accurate to within one window. If the templates
    total more than ``max_broadcast_words``, they are broadcast in batches, with the same result.
    """
    templates_df = _tokenize_templates(documents.sparkSession, templates)
    lengths = [length for (length,) in templates_df.select(size("words")).collect()]
    if min(lengths, default=0) < MIN_TEMPLATE_WORDS:
        raise ValueError(
            f"needs templates of at least {MIN_TEMPLATE_WORDS} words each, beside filler words"
        )
    n_batches = math.ceil(sum(lengths) / max_broadcast_words)
    texts = documents.select("doc_id", _tokenize("text").alias("words"))
    match_dfs = [
        _match_templates(
            texts,
            templates_df.filter(col("template") % n_batches == i),
            min_containment,
        )
        for i in range(n_batches)
    ]
    best_start = min_by("start", struct(-col("containment"), "start"))
    by_template = reduce(DataFrame.union, match_dfs).groupBy(
        "doc_id", "template", "license", "length"
    )
    return by_template.agg(
        F.max("containment").alias("containment"), best_start.alias("start")
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-containment match of another license, e.g. GPL-2.0 on a GPL-3.0 notice."""

    def supersedes(other: Column, match: Column) -> Column:
        overlaps = F.abs(other["start"] - match["start"]) < least(
            other["length"], match["length"]
        )
        has_comparable_length = 2 * other["length"] > match["length"]
        has_higher_containment = other["containment"] > match["containment"]
        return (
            overlaps
            & has_comparable_length
            & has_higher_containment
            & (other["license"] != match["license"])
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    **options: float,
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses`` and their ``matches`` (see ``find_license_matches``).

    Null and empty texts have no licenses. Rows sharing an id, including null, count as one document with several texts.
    If several licenses match a notice equally well, all are listed. Long texts are not truncated, empty input returns
    an empty result, and other columns are dropped.
    """
    match = struct("license", "template", "containment", "start", "length").alias(
        "match"
    )
    matches_df = find_license_matches(documents, templates, **options).select(
        "doc_id", match
    )
    all_documents = matches_df.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    matches = bind_once(array_sort(collect_list("match")), _resolve_overlapping_matches)
    reports = all_documents.groupBy("doc_id").agg(matches.alias("matches"))
    return reports.select(
        "doc_id", array_distinct("matches.license").alias("licenses"), "matches"
    )
