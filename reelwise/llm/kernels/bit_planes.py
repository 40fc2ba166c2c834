"""SimHash fingerprints and bit-sliced Hamming distance search within buckets."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from reelwise.kernels.arrays import spans
from reelwise.kernels.graphs import local_roots
from reelwise.llm.kernels.texts import as_bytes, chunks

BITS = 64
LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
SHINGLE_SEED = 42
PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 1 << 13


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(as_bytes(texts).to_pylist()):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    ]
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            majority_bits[row] = (
                _unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
            )
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: lane ``l`` of word ``[b, k]`` is bit ``b`` of value ``64 * k + l``."""
    transposed_bits = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % LANES))).T
    )
    return np.packbits(transposed_bits, axis=1, bitorder="little").view("<u8")


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        ALL_LANES << lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    rejected_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the 64 values in its block, ignoring those masked by ``rejected_lanes``.

    Each lane has a bit-sliced counter, one word per bit, initialized to overflow at ``radius + 1`` differing bits.
    A carry-save adder processes two planes at a time. Returns the probe indices and lanes that never overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES * np.uint64(initial_count >> digit & 1))
        for digit in range(counter_bits)
    ]
    probe_indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[bit][blocks] ^ (probes >> bit & 1) * ALL_LANES
            for bit in (plane, plane + 1)
        )
        partial_sum = first_diff ^ second_diff
        counters[0], carry = counters[0] ^ partial_sum, (first_diff & second_diff) | (
            counters[0] & partial_sum
        )
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected_lanes = rejected_lanes | carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            is_active = rejected_lanes != ALL_LANES
            probe_indices, probes, blocks, rejected_lanes, *counters = (
                values[is_active]
                for values in (probe_indices, probes, blocks, rejected_lanes, *counters)
            )
            if not len(probe_indices):
                break
    rows, lanes = np.nonzero(_unpack_bits(~rejected_lanes))
    return probe_indices[rows], lanes


def find_pairs_within_radius(
    values: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < stops[i]`` with values within Hamming distance ``radius``, in bounded batches."""
    planes = to_bit_planes(values)
    indices = np.arange(len(values))
    first_blocks = (indices + 1) // LANES
    block_counts = np.where(
        indices + 1 < stops, (stops - 1) // LANES - first_blocks + 1, 0
    )
    for batch in chunks(block_counts, BLOCKS_PER_BATCH):
        probe_indices = np.repeat(indices[batch], block_counts[batch])
        blocks = spans(first_blocks[batch], block_counts[batch])
        rejected_lanes = ~_lane_mask_from(
            probe_indices + 1 - LANES * blocks
        ) | _lane_mask_from(stops[probe_indices] - LANES * blocks)
        matches, lanes = _match_lanes_within_radius(
            planes, values[probe_indices], blocks, rejected_lanes, radius
        )
        yield probe_indices[matches], LANES * blocks[matches] + lanes


def _spanning_edges(
    buckets: np.ndarray, values: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the graph of same-bucket pairs within ``radius``. ``buckets`` must be sorted."""
    nodes = roots = values[:0]
    for left, right in find_pairs_within_radius(
        values.view(np.uint64), np.searchsorted(buckets, buckets, "right"), radius
    ):
        if len(left):
            components = local_roots(
                pa.table(
                    {
                        "a": np.append(nodes, values[left]),
                        "b": np.append(roots, values[right]),
                    }
                )
            )
            nodes = components["node"].to_numpy()
            roots = components["label"].to_numpy()
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting near-duplicate ``fingerprint`` values from batches sorted by ``bucket``.

    Rows are buffered across batches so that only complete buckets are processed.
    """
    buckets = values = np.empty(0, np.int64)
    for batch in filter(len, batches):
        buckets = np.append(buckets, batch["bucket"])
        values = np.append(values, batch["fingerprint"])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _spanning_edges(
            buckets[:last_bucket_start], values[:last_bucket_start], radius
        )
        buckets = buckets[last_bucket_start:]
        values = values[last_bucket_start:]
    yield _spanning_edges(buckets, values, radius)
