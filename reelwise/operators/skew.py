"""Joins, row numbering and top-k selection that stay parallel under data skew."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, collect_list, desc, expr, row_number

from reelwise.workspace import materialize

ROWS_PER_SHARD = 20_000
SHARDS_PER_PARTITION = 16

# Only the heaviest keys are salted, which bounds the size of the hot-key broadcast. Any other key accounts
# for less than 1/100,000 of the work and is joined unsalted.
MAX_HOT_KEYS = 100_000


def broadcast_top_keys(keys: DataFrame, load_expr: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` rows with the highest ``load_expr``, with a broadcast hint."""
    return broadcast(
        keys.orderBy(expr(load_expr).desc(), *keys.columns).limit(MAX_HOT_KEYS)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame,
    key: str,
    rows_per_shard: int = ROWS_PER_SHARD,
    max_shards: int | None = None,
) -> DataFrame:
    """Return the keys with more than ``rows_per_shard`` rows and the number of ``_shards`` each needs.

    By default, the shard count is capped at what is needed to balance a key across all shuffle partitions.
    """
    return find_hot_keys_from_counts(
        rows.groupBy(key).count(), key, rows_per_shard, max_shards
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame,
    key: str,
    rows_per_shard: int = ROWS_PER_SHARD,
    max_shards: int | None = None,
) -> DataFrame:
    """Like ``find_hot_keys``, but use a precomputed ``count`` of rows per key, which may be an upper bound."""
    max_shards = max_shards or SHARDS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    hot_keys = broadcast_top_keys(
        key_counts.filter(f"count > {rows_per_shard}"), "count"
    )
    return hot_keys.selectExpr(
        key, f"least(ceil(count / {rows_per_shard}), {max_shards}) AS _shards"
    )


@dataclass(frozen=True)
class Census:
    """A table's key count, row count and ``hot`` keys (with a broadcast hint, or None if there are none)."""

    key_count: int
    row_count: int
    hot: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: str, hot_above: int = ROWS_PER_SHARD) -> "Census":
        """Count ``rows`` by the integer column ``key``. At most ``MAX_HOT_KEYS`` keys are collected to the driver."""
        counts = rows.groupBy(key).count()
        top_keys = (
            counts.filter(f"count > {hot_above}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        totals = counts.selectExpr("count(*)", "coalesce(sum(count), 0)")
        key_count, row_count, keys = totals.select(
            "*", top_keys.agg(collect_list(key)).scalar()
        ).first()
        hot_keys = (
            broadcast(rows.sparkSession.createDataFrame(pa.table({key: keys})))
            if keys
            else None
        )
        return cls(key_count, row_count, hot_keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into regular and hot-key rows. The latter is None if there are no hot keys."""
        if self.hot is None:
            return rows, None
        regular_rows, hot_rows = (
            rows.join(self.hot, self.hot.columns, how)
            for how in ("left_anti", "left_semi")
        )
        return regular_rows.select(rows.columns), hot_rows.select(rows.columns)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    is_small: bool = False,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join of possibly skewed ``rows`` with a few ``lookup`` rows per key.

    Rows with a hot key are salted by the ``spread_by`` columns, and only hot keys' lookup rows are replicated.
    The salt is deterministic, so a retried task assigns every row to the same partition.
    Pass ``find_hot_keys`` output as ``hot`` when it is cheaper to compute from a table other than ``rows``.
    If the caller guarantees a small lookup (``is_small``), it is broadcast to avoid shuffling ``rows``.
    """
    if is_small:
        return rows.join(broadcast(lookup), key, how)
    hot = find_hot_keys(rows, key) if hot is None else hot
    all_salts_expr = "explode(sequence(0L, coalesce(_shards, 1) - 1)) AS _shard"
    replicated = lookup.join(hot, key, "left").selectExpr(
        *lookup.columns, all_salts_expr
    )
    salt_expr = f"coalesce(pmod(xxhash64({spread_by}), _shards), 0) AS _shard"
    salted = rows.join(hot, key, "left").selectExpr(*rows.columns, salt_expr)
    return salted.join(replicated, [key, "_shard"], how).drop("_shard")


def salted_join_by_size(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    spread_by: str,
    how: str = "inner",
    is_small: bool = False,
) -> DataFrame:
    """Like ``spread_join``, but skip counting: the ``size`` column on both sides is an upper bound on rows per key."""
    if is_small:
        return rows.join(broadcast(lookup.drop(size)), key, how)
    num_shards = f"least({size} DIV {ROWS_PER_SHARD} + 1, {SHARDS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)})"
    replicated = lookup.selectExpr(
        f"* EXCEPT ({size})", f"explode(sequence(0L, {num_shards} - 1)) AS _shard"
    )
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {num_shards}) AS _shard"
    )
    return salted.join(replicated, [key, "_shard"], how).drop("_shard")


def add_row_numbers(
    rows: DataFrame, group_by: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Add ``seq``, the one-based row number within each group, and ``group_size``.

    A window would sort each group in a single task. Instead, the table is range-partitioned on both the group
    and sort columns, so a large group spans many partitions. Only the per-partition row counts pass through
    a window. ``order_by`` must define a total order within each group.

    Intended for a whole table or its hot groups. With at most ``MAX_HOT_KEYS`` groups, the broadcast offsets
    have at most that many rows plus the number of shuffle partitions.
    """
    sorted_rows = rows.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = materialize(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        ),
        "ordered",
    )
    partition_stats = indexed.groupBy(*group_by, "_slice").agg(
        expr("min(_place) AS _first"), expr("count(*) AS _rows")
    )
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    offsets = partition_stats.selectExpr(
        *group_by,
        "_slice",
        f"sum(_rows) OVER ({partition_clause} ORDER BY _slice) - _rows - _first + 1 AS _shift",
        f"sum(_rows) OVER ({partition_clause}) AS group_size",
    )
    with_offsets = indexed.join(broadcast(offsets), [*group_by, "_slice"])
    return with_offsets.selectExpr(
        *rows.columns, "_place + _shift AS seq", "group_size"
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``count`` rows per group.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {count}"
    )


def top_n_rows(
    rows: DataFrame, order_by: list[Column | str], count: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``count`` rows of a table, numbered from 1 in ``rank_col``."""
    return (
        rows.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )
