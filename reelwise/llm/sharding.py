"""Size-balanced sharding that co-locates similar documents using a k-d tree over their metadata.

The tree is built level by level from a narrow table of weighted points. Weighted medians are computed with a
distributed sort, so neither the root node nor a dominant source is ever processed by a single task.
Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from reelwise.llm.frames import temp_column_name
from reelwise.operators.skew import ROWS_PER_SHARD, broadcast_top_keys, add_row_numbers
from reelwise.workspace import materialize

ROW_OVERHEAD_BYTES = 16
TARGET_BYTES = 1 << 30
# Limits the size of the broadcast tables, which have one row per node.
MAX_SHARDS = 1_000_000
# Identical texts are treated as one point up to this fraction of a shard's bytes.
MAX_GROUP_SHARE = 1 / 32
POINT_COLUMNS = ["text_key", "piece", "coordinates", "weight", "row_count"]


def _row_size_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def _text_key() -> Column:
    return struct(xxhash64("text").alias("hash"), _row_size_bytes().alias("size"))


def _coordinates(documents: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    """Build the coordinate array, hashing non-numeric values and replacing null or non-finite numbers with 0."""
    columns = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    values = [
        (column if isinstance(field.dataType, NumericType) else F.hash(column)).cast(
            "double"
        )
        for column, field in zip(columns, documents.select(*columns).schema)
    ]
    return array(
        *[when(F.abs(value) < math.inf, value).otherwise(0.0) for value in values]
    )


def _with_running_totals(
    points: DataFrame, order_by: list[Column | str], metrics: dict[str, Column]
) -> DataFrame:
    """Add each metric's exclusive prefix sum (``*_before``) and total (``*_total``) within each node.

    Points are range-partitioned into slices, so the node-wide window only processes per-slice sums.
    """
    sliced = points.repartitionByRange("shard", *order_by).withColumn(
        "slice", spark_partition_id()
    )
    sliced = materialize(sliced, "slices")
    sums = sliced.groupBy("shard", "slice").agg(
        *[F.sum(col).alias(name) for name, col in metrics.items()]
    )
    node_window = Window.partitionBy("shard")
    slice_offsets = sums.select(
        "shard",
        "slice",
        *[
            (F.sum(name).over(node_window.orderBy("slice")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in metrics
        ],
        *[F.sum(name).over(node_window).alias(f"{name}_total") for name in metrics],
    )
    slice_window = (
        Window.partitionBy("shard", "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(broadcast(slice_offsets), ["shard", "slice"]).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + F.sum(col).over(slice_window)
            - col
            for name, col in metrics.items()
        }
    )


def _extents(num_axes: int) -> list[Column]:
    return [
        F.max(F.col("coordinates")[axis]) - F.min(F.col("coordinates")[axis])
        for axis in range(num_axes)
    ]


def _split_nodes(points: DataFrame, root_extents: list[float]) -> DataFrame:
    """Split each node in two. A node is identified by its first ``shard`` and its number of ``leaves``.

    The split point is the weighted median, shifted proportionally for an odd leaf count and adjusted so that no
    leaf is empty if there are enough points.
    """
    relative_extents = array(
        *[
            extent / (root or 1.0)
            for extent, root in zip(_extents(len(root_extents)), root_extents)
        ]
    )
    split_axes = points.groupBy("shard").agg(
        (array_position(relative_extents, array_max(relative_extents)) - 1).alias(
            "axis"
        )
    )
    projected = points.join(broadcast(split_axes), "shard").withColumn(
        "position", expr("coordinates[axis]")
    )
    order_by = ["position", "coordinates", "text_key", "piece"]
    ranked = _with_running_totals(
        projected, order_by, {"bytes": F.col("weight"), "points": lit(1)}
    )
    left_leaves = shiftright("leaves", 1)
    right_leaves = F.col("leaves") - left_leaves
    is_below_median = expr(
        "(bytes_before + weight / 2) / bytes_total"
    ) < left_leaves / F.col("leaves")
    right_has_enough_points = expr("points_total - points_before") > right_leaves
    goes_left = (F.col("points_before") < left_leaves) | (
        is_below_median & right_has_enough_points
    )
    shard = F.col("shard") + when(goes_left, 0).otherwise(left_leaves)
    leaves = when(goes_left, left_leaves).otherwise(right_leaves)
    return materialize(
        ranked.select(*POINT_COLUMNS, shard.alias("shard"), leaves.alias("leaves")),
        "nodes",
    )


def _assign_points_to_shards(
    points: DataFrame, num_axes: int, shards: int
) -> DataFrame:
    """Return each point's ``shard`` and its row offset within that shard (``rows_before``)."""
    points = materialize(
        points.withColumns({"shard": lit(0), "leaves": lit(shards)}), "points"
    )
    root_extents = list(points.agg(*_extents(num_axes)).first())
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, root_extents)
    with_offsets = _with_running_totals(
        points, ["text_key", "piece"], {"rows": F.col("row_count")}
    )
    return materialize(
        with_offsets.select("text_key", "piece", "shard", "rows_before"), "leaves"
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 16), ``shard`` and ``slot`` within the shard, both numbered consecutively from 0.

    Each node is split along the widest of its ``dimensions``, relative to the whole corpus, until the leaves hold
    about ``target_bytes``. If ``shards`` is given, the target is the total size divided by ``shards`` instead.

    Identical texts form one point at their minimum coordinates, so they share a shard. A group is split into equal
    pieces, in id order, only if it is larger than both 1/32 of a shard and the largest document, or has too many rows
    for one task. Ties are broken by text hash. Null texts count as 16 bytes, null numeric values as 0 and null
    categorical values as a separate category. Null ids and duplicate rows each get a slot and are split like any other
    duplicates. With fewer points than shards, the trailing shards are empty. Empty input yields empty output. Existing
    columns with the output names are overwritten.
    """
    if not dimensions:
        raise ValueError("at least one dimension is needed")
    projection = [
        _text_key().alias("text_key"),
        _coordinates(documents, dimensions).alias("coordinates"),
    ]
    by_text = documents.select(*projection).groupBy("text_key")
    groups = materialize(
        by_text.agg(
            count("*").alias("copies"), F.min("coordinates").alias("coordinates")
        ),
        "groups",
    )
    groups = groups.withColumn("size", F.col("text_key.size"))
    total_bytes, max_row_bytes = (
        value or 1
        for value in groups.selectExpr("sum(size * copies)", "max(size)").first()
    )
    shards = math.ceil(total_bytes / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    # A piece is identified by the index of its first row within the duplicate group.
    piece_bytes = max(max_row_bytes, MAX_GROUP_SHARE * total_bytes / shards)
    piece_rows = least(floor(piece_bytes / F.col("size")), lit(ROWS_PER_SHARD))
    pieces = groups.withColumn(
        "piece", explode(sequence(lit(0), F.col("copies") - 1, piece_rows))
    )
    row_count = least(piece_rows, expr("copies - piece"))
    points = pieces.withColumns(
        {"row_count": row_count, "weight": row_count * F.col("size")}
    ).select(POINT_COLUMNS)
    hot_keys = broadcast_top_keys(
        groups.filter(F.col("copies") > piece_rows), "size * copies"
    ).select("text_key")
    return _assign_row_slots(
        documents,
        hot_keys,
        _assign_points_to_shards(points, len(dimensions), shards),
        piece_rows,
    )


def _with_distributed_row_number(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a zero-based row number per ``key``, ordered by id. Scales even when most rows are identical."""
    packed = df.select(
        key,
        "doc_id",
        monotonically_increasing_id().alias("tie"),
        struct("*").alias("row"),
    )
    # Materialize first so that retried tasks see the same tie-breakers.
    numbered = add_row_numbers(
        materialize(packed, "heavy-groups"), [key], ["doc_id", "tie"]
    )
    return numbered.select("row.*", (F.col("seq") - 1).alias(output_col))


def _assign_row_slots(
    documents: DataFrame, hot_keys: DataFrame, leaves: DataFrame, piece_rows: Column
) -> DataFrame:
    """Number the rows of each duplicate group, then assign each row its piece's shard and a slot in its range."""
    key, row_num, piece, shard, rows_before = temp_cols = [
        temp_column_name() for _ in range(5)
    ]
    keyed = documents.withColumns({key: _text_key(), "size": _row_size_bytes()})
    regular, skewed = (
        keyed.join(hot_keys.toDF(key), key, how) for how in ("left_anti", "left_semi")
    )
    leaves = leaves.toDF(key, piece, shard, rows_before)
    offset = F.col(row_num) - F.col(piece)

    # Join on the key alone to reuse the window's shuffle.
    regular = regular.withColumn(
        row_num, row_number().over(Window.partitionBy(key).orderBy("doc_id")) - 1
    ).join(leaves, key)
    skewed = _with_distributed_row_number(skewed, key, row_num).withColumn(
        piece, F.col(row_num) - F.col(row_num) % piece_rows
    )
    assigned = regular.filter(offset.between(0, piece_rows - 1)).unionByName(
        skewed.join(leaves, [key, piece])
    )
    return assigned.withColumns(
        {"shard": F.col(shard), "slot": F.col(rows_before) + offset}
    ).drop(*temp_cols)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
