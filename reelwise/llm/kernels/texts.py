"""Utilities for chunking, tokenizing and hashing texts stored as flat UTF-8 buffers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import lengths_to_offsets, spans

CHUNK_BYTES = 1 << 19
TOKEN_BYTES = 8
SPACE = 0x20

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_in_chunks(
    kernel: Callable[..., dict],
    inputs: list[pa.Array],
    schema: pa.Schema,
    chunk_bytes: int,
) -> Iterator[pa.StructArray]:
    """Apply ``kernel`` to chunks sized by the first input, yielding its output columns as struct arrays."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(inputs[0].type) else pc.binary_length
    )
    for rows in chunks(length_fn(inputs[0]).fill_null(0).to_numpy(), chunk_bytes):
        columns = kernel(*[column[rows] for column in inputs])
        yield pa.RecordBatch.from_pydict(columns, schema).to_struct_array()


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and boundary offsets."""
    terminated = pc.binary_join_element_wise(
        as_bytes(texts), *pa.array([b"", terminator], pa.large_binary())
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from a flat buffer and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.LargeBinaryArray:
    return pa.array(
        [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.large_binary(),
    )


def to_code_point_offsets(
    text: bytes | pa.Buffer, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return np.searchsorted(
        np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 != 0b10), byte_offsets
    )


def byte_table(classify: Callable[[bytes], int]) -> bytes:
    """Build a translation table by applying ``classify`` to every byte value."""
    return bytes(classify(bytes([byte])) for byte in range(256))


def translate_bytes(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), np.uint8)


def byte_tokens(data: bytes) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(data), ">u8", data + bytes(TOKEN_BYTES), strides=(1,)).astype(
        np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that any subset of their bits can be used for hash bucketing."""
    for multiplier in MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values ^ (values >> np.uint64(31))


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def span_hashes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span."""
    counts = (stops - starts + TOKEN_BYTES - 1) // TOKEN_BYTES
    positions = np.repeat(starts, counts) + TOKEN_BYTES * spans(
        np.zeros_like(counts), counts
    )
    remaining = np.repeat(stops, counts) - positions
    tokens = byte_tokens(data)[positions] >> (
        8 * np.maximum(TOKEN_BYTES - remaining, 0)
    ).view(np.uint64)
    return segment_sums(
        mix64(tokens + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(counts),
        np.uint64,
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``length`` hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count]
    for offset in range(1, length):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return combined


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of equal, non-zero values."""
    padded = np.pad(values, 1)
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[padded[edges + 1] != 0], edges[padded[edges] != 0]


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. ``data`` holds the space-terminated words; ``offsets`` marks the text boundaries."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    source_starts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Normalise the texts with ``translation_table`` and split them on the resulting spaces."""
        source, text_offsets = flatten_bytes(texts, b" ")
        codes = translate_bytes(source, translation_table)
        keep_mask = codes != SPACE
        starts, stops = find_runs(keep_mask)
        keep_mask[stops] = True
        data = codes[keep_mask].tobytes()
        bounds = lengths_to_offsets(stops - starts + 1)
        offsets = np.searchsorted(starts, text_offsets)
        text_ids = offsets_to_segment_ids(offsets)
        hashes = span_hashes(data, bounds[:-1], bounds[1:] - 1)
        return cls(
            data,
            bounds[:-1],
            bounds[1:] - 1,
            offsets,
            starts - text_offsets[text_ids],
            text_ids,
            hashes,
        )

    def within_one_text(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Filter ``start_indices`` to those whose window of ``length`` words does not cross a text boundary."""
        return start_indices[
            start_indices + length <= self.offsets[self.owners[start_indices] + 1]
        ]

    def phrases(self, start_indices: np.ndarray, length: int) -> pa.LargeBinaryArray:
        """Return the space-separated n-gram of ``length`` words at each of ``start_indices``."""
        return slices(
            self.data,
            self.starts[start_indices],
            self.stops[start_indices + length - 1],
        )
