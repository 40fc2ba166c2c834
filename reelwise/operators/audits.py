"""Data quality reports: duplicates, nulls, orphaned references and table sizes."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode

from reelwise.operators.skew import spread_join
from reelwise.workspace import materialize

# 2^16 registers give a distinct count error of about 0.4% using 32 KB.
SKETCH_BITS = 16


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def audit_duplicates(
    df: DataFrame, sample_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return a one-row summary of exact duplicates and a sample of the most frequently duplicated rows."""
    duplicates = materialize(
        count_row_occurrences(df).filter("copies > 1"), "repeated-rows"
    )
    stats = duplicates.selectExpr(
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "count(*) AS repeated_groups",
        "max(copies) AS max_copies",
    )
    report = stats.withColumn(
        "total_rows", df.selectExpr("count(*)").scalar()
    ).selectExpr(
        "total_rows",
        "total_rows - surplus_rows AS distinct_rows",
        "surplus_rows",
        "repeated_groups",
        "coalesce(max_copies, least(total_rows, 1)) AS max_copies",
    )
    return report, duplicates.orderBy(desc("copies"), *df.columns).limit(sample_size)


def null_pattern_counts(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Count the rows of the full outer join of ratings and tags, grouped by which of the two values is null.

    To avoid running the join, each side is counted per user and movie and the counts are multiplied.
    A missing side counts as one null row.
    """
    combined = ratings.selectExpr(
        "user_id",
        "movie_id",
        "rating IS NOT NULL AS has_rating",
        "boolean(NULL) AS has_tag",
    )
    combined = combined.union(
        tags.selectExpr("user_id", "movie_id", "boolean(NULL)", "tag IS NOT NULL")
    )
    pair_counts = combined.groupBy("user_id", "movie_id").agg(
        F.expr("count_if(has_rating) AS ratings"),
        F.expr("count_if(has_tag) AS tags"),
        F.expr(
            "if(count(has_rating) = 0, 1, count_if(NOT has_rating)) AS null_ratings"
        ),
        F.expr("if(count(has_tag) = 0, 1, count_if(NOT has_tag)) AS null_tags"),
    )
    totals = pair_counts.selectExpr(
        "sum(null_ratings * null_tags) AS both_null",
        "sum(null_ratings * tags) AS rating_null",
        "sum(ratings * null_tags) AS tag_null",
        "sum(ratings * tags) AS none_null",
    )
    return totals.unpivot([], None, "null_status", "row_count").filter("row_count > 0")


def null_tag_rows(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the untagged movies and null-tag rows for ``movies``, with the overall count in ``total_rows``."""
    titles = movies.select("movie_id", "title")
    null_counts = tags.groupBy("movie_id").agg(
        F.expr("count_if(tag IS NULL) AS null_tags")
    )
    with_counts = titles.join(null_counts, "movie_id", "left")
    total = with_counts.selectExpr("sum(coalesce(null_tags, 1))")
    untagged = with_counts.filter("null_tags IS NULL").selectExpr(
        "movie_id", "title", "'untagged' AS reason"
    )
    null_tags = spread_join(
        tags.filter("tag IS NULL"), titles, "movie_id", spread_by="user_id, tagged_at"
    )
    null_tags = null_tags.selectExpr(
        "movie_id", "title", "'null_tag' AS reason", "user_id", "tagged_at"
    )
    return null_tags.unionByName(untagged, allowMissingColumns=True).withColumn(
        "total_rows", total.scalar()
    )


def _count_orphans_by_key(
    sources: dict[str, DataFrame], targets: dict[str, DataFrame], key: str
) -> DataFrame:
    references = _union_all(
        df.selectExpr(f"{n} AS source", key) for n, df in enumerate(sources.values())
    )
    key_counts = references.groupBy(key).agg(
        *[
            F.expr(f"count_if(source = {n}) AS in_{name}")
            for n, name in enumerate(sources)
        ]
    )
    for name, df in targets.items():
        key_counts = key_counts.join(
            df.selectExpr(key, f"true AS known_to_{name}"), key, "left"
        )
    report_exprs = [
        f"""struct(
            '{source}' AS source_table,
            '{target}' AS target_table,
            coalesce(sum(in_{source}), 0) AS total_rows,
            coalesce(sum(in_{source}) FILTER (WHERE {key} IS NULL), 0) AS null_rows,
            coalesce(sum(in_{source}) FILTER (WHERE {is_orphan}), 0) AS missing_rows,
            count_if(in_{source} > 0 AND {is_orphan}) AS missing_ids
        )"""
        for target in targets
        for is_orphan in [f"{key} IS NOT NULL AND known_to_{target} IS NULL"]
        for source in sources
    ]
    return key_counts.selectExpr(
        f"array({', '.join(report_exprs)}) AS lines"
    ).selectExpr("inline(lines)")


def count_orphaned_references(
    sources: dict[str, DataFrame],
    movie_targets: dict[str, DataFrame],
    user_targets: dict[str, DataFrame],
) -> DataFrame:
    """For each source and target table, count the source rows whose foreign key is missing from the target.

    Rows are pre-aggregated by id, so the joins process each id once. Ids must be unique within each target.
    """
    return _count_orphans_by_key(sources, movie_targets, "movie_id").union(
        _count_orphans_by_key(sources, user_targets, "user_id")
    )


def approximate_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Estimate distinct users, movies and user-movie pairs per table and overall (``all``) in a single scan.

    Only fixed-size HyperLogLog sketches are shuffled; the ``all`` row merges the per-table sketches.
    """
    metric_exprs = {
        "users": "user_id",
        "movies": "movie_id",
        "pairs": "if(user_id IS NULL OR movie_id IS NULL, NULL, xxhash64(user_id, movie_id))",
    }
    sketches = _union_all(
        df.selectExpr(
            f"array('{name}', 'all') AS names",
            "count(*) AS row_count",
            *[
                f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {metric}"
                for metric, expr in metric_exprs.items()
            ],
        )
        for name, df in tables.items()
    )
    merged = (
        sketches.withColumn("table_name", explode("names"))
        .groupBy("table_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *[
                F.expr(f"hll_union_agg({metric}) AS {metric}")
                for metric in metric_exprs
            ],
        )
    )
    # Union each sketch with itself so that its estimate does not depend on input row order.
    estimates = [
        f"hll_sketch_estimate(hll_union({metric}, {metric})) AS approx_{metric}"
        for metric in metric_exprs
    ]
    return merged.selectExpr("table_name", "row_count", *estimates)
