"""Helpers that partition data into bounded-size blocks, one per task, for the NumPy kernels."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from reelwise.kernels.bundles import read_block_and_parts, bundle, bundles_by_block
from reelwise.workspace import materialize

COPIES_PER_TASK = 2


def row_counts(*tables: DataFrame) -> list[int]:
    """Return the row count of each table using a single query."""
    tagged = reduce(
        DataFrame.union,
        (table.selectExpr(f"{n} AS source") for n, table in enumerate(tables)),
    )
    return list(
        tagged.selectExpr(
            *[f"count_if(source = {n})" for n in range(len(tables))]
        ).first()
    )


def block_count(
    spark: SparkSession,
    num_items: int,
    min_size: int,
    max_size: int,
    cores: int | None = None,
) -> int:
    """Return the number of blocks for ``num_items``: the core count or a multiple, subject to the block size limits."""
    cores = cores or spark.sparkContext.defaultParallelism
    min_blocks = math.ceil(num_items / max_size)
    if min_blocks > cores:
        return cores * math.ceil(min_blocks / cores)
    return max(1, min_blocks, min(cores, math.ceil(num_items / min_size)))


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group by the integer column ``block``. Unlike hash partitioning, this never assigns two blocks to one task."""
    return df.repartitionById(num_blocks, "block").groupBy("block")


def replicate_to_blocks(
    df: DataFrame, key: str, num_blocks: int, block_col: str = "block"
) -> DataFrame:
    """Replicate each row to every block, with the block id in ``block_col``. Replication is spread across tasks."""
    num_partitions = min(
        num_blocks // COPIES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = df.repartition(num_partitions, key) if num_partitions > 1 else df
    return repartitioned.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS {block_col}"
    )


def pack_bundles(df: DataFrame) -> DataFrame:
    """Serialize ``df`` into bundles keyed by ``block``. Columnar compression reduces the shuffle size of arrays."""
    return df.mapInArrow(bundles_by_block, "block int, bundle binary")


def _bundle_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    return group_by_block(df, num_blocks).applyInArrow(
        lambda group: bundle(group, ["block"]), "block int, bundle binary"
    )


def materialize_bundles(df: DataFrame, key: str, num_files: int) -> DataFrame:
    """Materialize ``df`` as bundles for ``block_nested_loop_scan``, hash-partitioned by ``key`` into ``num_files``."""
    return materialize(
        _bundle_blocks(
            df.selectExpr("*", f"pmod(hash({key}), {num_files}) AS block"), num_files
        ),
        "parts",
    )


def block_nested_loop_scan(
    df: DataFrame,
    num_blocks: int,
    inner_bundles: DataFrame,
    chunk_rows: int,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each ``block`` of ``df`` and an iterator over chunks of a ``materialize_bundles`` table.

    Each task streams the inner table, about ``chunk_rows`` rows at a time. Unlike ``replicate_to_blocks``, this does
    not shuffle, sort or buffer copies of it, but read volume still grows with the product of the two table sizes.
    """
    return bundle_nested_loop_scan(
        pack_bundles(df).repartitionById(num_blocks, "block"),
        inner_bundles,
        chunk_rows,
        kernel,
        schema,
    )


def bundle_nested_loop_scan(
    outer_bundles: DataFrame,
    inner_bundles: DataFrame,
    chunk_rows: int,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    """Run ``block_nested_loop_scan`` on input that is already bundled, with one block per partition."""
    is_first = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    inner = inner_bundles.coalesce(1).selectExpr(
        "bundle AS passing", f"{is_first} AS opens_table"
    )
    outer = outer_bundles.selectExpr("bundle AS own", f"{is_first} AS opens_block")
    # The first row and first column of the Cartesian product contain each bundle from both sides once.
    joined = inner.join(
        outer.hint("shuffle_replicate_nl"), inner["opens_table"] | outer["opens_block"]
    )
    deduplicated = joined.selectExpr(
        "if(opens_table, own, NULL) AS own", "if(opens_block, passing, NULL) AS passing"
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, chunks = read_block_and_parts(batches, chunk_rows)
        if block is not None:
            yield from kernel(block, chunks).to_batches()

    return deduplicated.mapInArrow(apply_kernel, schema)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
