"""Serialize rows into Arrow IPC blobs ("bundles") for tables that Spark repeatedly transfers to Python.

On each transfer, Spark sorts rows and converts them to Arrow value by value, whereas a binary blob is only copied.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import positions_within_groups

ROWS_PER_BUNDLE = 2_048
BYTES_PER_DEAL = 16 << 20


def _serialize_ipc(rows: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_ipc(blob: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(blob.as_buffer()).read_all()


def bundle(rows: pa.Table, keys: list[str], size: int | None = None) -> pa.Table:
    """Serialize ``rows`` into a table with the ``keys`` columns and a binary ``bundle`` column.

    All rows must share the same key values. Each bundle holds up to ``size`` rows (default ``ROWS_PER_BUNDLE``).
    """
    size = size or ROWS_PER_BUNDLE
    bundles = pa.array(
        [
            _serialize_ipc(rows.slice(start, size))
            for start in range(0, len(rows), size)
        ],
        pa.binary(),
    )
    return pa.table(
        {key: rows[key].slice(0, len(bundles)) for key in keys} | {"bundle": bundles}
    )


def _bundle_by_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    order = np.argsort(rows["block"].to_numpy(), kind="stable")
    block_ids = rows["block"].to_numpy()[order]
    starts = np.flatnonzero(positions_within_groups(block_ids) % ROWS_PER_BUNDLE == 0)
    bundles = [
        _serialize_ipc(rows.take(indices), "zstd")
        for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch(
        {
            "block": pa.array(block_ids[starts], pa.int32()),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def bundles_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows by ``block`` into compressed bundles, buffering about ``BYTES_PER_DEAL`` bytes at a time."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= BYTES_PER_DEAL:
            yield _bundle_by_block(buffer)
            buffer = []
    if buffer:
        yield _bundle_by_block(buffer)


def unbundle(rows: pa.Table) -> pa.Table:
    """Deserialize and concatenate one or more bundles. A table with no ``bundle`` column is returned unchanged."""
    if "bundle" not in rows.column_names:
        return rows
    return pa.concat_tables([_deserialize_ipc(blob) for blob in rows["bundle"]])


def _iter_parts(
    pairs: Iterator[tuple[pa.Scalar, pa.Scalar]], rows_per_part: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for block_bundle, streamed_bundle in pairs:
        if block_bundle.is_valid:
            raise RuntimeError("A block must arrive before the table that passes it.")
        buffer.append(_deserialize_ipc(streamed_bundle))
        row_count += len(buffer[-1])
        if row_count >= rows_per_part:
            yield pa.concat_tables(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def read_block_and_parts(
    batches: Iterator[pa.RecordBatch], rows_per_part: int
) -> tuple[pa.Table | None, Iterator[pa.Table]]:
    """Load the ``own`` bundles into one table and stream the ``passing`` bundles in parts.

    All ``own`` bundles must come first. Each part has roughly ``rows_per_part`` rows.
    """
    pairs = (pair for batch in batches for pair in zip(batch["own"], batch["passing"]))
    block_tables, buffered_pairs = [], []
    for block_bundle, streamed_bundle in pairs:
        if streamed_bundle.is_valid:
            buffered_pairs.append((pa.scalar(None), streamed_bundle))
        if not block_bundle.is_valid:
            break
        block_tables.append(_deserialize_ipc(block_bundle))
    return pa.concat_tables(block_tables) if block_tables else None, _iter_parts(
        chain(buffered_pairs, pairs), rows_per_part
    )
