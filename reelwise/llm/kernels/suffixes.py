"""Suffix selection, range partitioning and sorting for finding duplicate byte strings.

A *window* is a substring of the target match length. Its *anchor* (minimizer) is the position whose *prefix*, the
next few 8-byte tokens, has the smallest hash. Equal windows have the same prefix at the same offset, so only anchored
suffixes need sorting. Each is shuffled with its *segment*: the bytes of the consecutive windows that share its anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import spans
from reelwise.llm.kernels.texts import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    TOKEN_BYTES,
    byte_tokens,
    chunks,
    flatten_bytes,
    mix64,
    find_runs,
    slices,
)

SCAN_BYTES = 1 << 17
POSITION_MASK = np.uint64(2**24 - 1)
WINDOWS_PER_BATCH = 1 << 18


def multikey_ranks(
    tokens: np.ndarray, starts: np.ndarray, length: int, ranks: np.ndarray
) -> np.ndarray:
    """Rank the suffixes at ``starts`` by their first ``length`` bytes with multikey quicksort (Bentley and Sedgewick).

    A suffix's rank is the number of smaller suffixes. ``ranks`` holds the initial ranks in ascending order. Each step
    partitions every unresolved group three ways around a pivot token; suffixes equal to the pivot advance one token.
    """
    rng = np.random.default_rng(0)
    final_ranks = ranks.copy()
    suffixes = np.arange(len(starts))
    depths = np.zeros(len(starts), np.int64)
    while len(suffixes):
        group_starts, group_stops = find_runs(ranks + 1)
        sizes = group_stops - group_starts
        keys = tokens[starts[suffixes] + np.minimum(depths, length - TOKEN_BYTES)]
        pivots = np.repeat(keys[rng.integers(group_starts, group_stops)], sizes)
        sides = (keys >= pivots).astype(np.int8) + (keys > pivots)
        partition_ids = np.repeat(3 * np.arange(len(sizes)), sizes) + sides
        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        final_ranks[suffixes] = ranks = (
            ranks + (counts.cumsum(axis=1) - counts).ravel()[partition_ids]
        )
        depths = depths + TOKEN_BYTES * (sides == 1)
        is_unresolved = (counts.ravel()[partition_ids] > 1) & (depths < length)
        order = np.concatenate(
            [np.flatnonzero(is_unresolved & (sides == side)) for side in range(3)]
        )
        suffixes = suffixes[order]
        ranks = ranks[order]
        depths = depths[order]
    return final_ranks


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class AnchorScheme:
    """Anchors ``length``-byte windows by ``lead``-byte prefixes. ``seed`` varies tie-breaking among equal prefixes."""

    length: int
    lead: int
    seed: int

    def _anchors(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position and segment bounds. Every text must be at least one window long."""
        tokens = byte_tokens(data)
        count = len(data) - self.lead + 1
        hashes = (
            tokens[:count] * GOLDEN_RATIO_64
            ^ tokens[self.lead - TOKEN_BYTES :][:count].byteswap()
        ) * MIX_MULTIPLIERS[0]
        packed_keys = hashes & ~POSITION_MASK | np.arange(1, count + 1, dtype=np.uint64)
        minimizers = (
            _sliding_minima(packed_keys, self.length - self.lead + 1) & POSITION_MASK
        ).view(np.int64)
        boundaries = offsets[1:-1]
        minimizers[
            spans(
                boundaries - self.length + 1, np.full(len(boundaries), self.length - 1)
            )
        ] = 0
        starts, stops = find_runs(minimizers)
        return minimizers[starts] - 1, starts, stops - 1 + self.length

    def _pieces(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield size-bounded chunks of overlapping text pieces as (rows, offsets, bytes), covering each window once."""
        sizes = (
            pc.binary_length(batch["bytes"]).fill_null(0).to_numpy().astype(np.int64)
        )
        counts = np.maximum((sizes - self.length) // SCAN_BYTES + 1, 0)
        rows = np.repeat(np.arange(len(sizes)), counts)
        offsets = SCAN_BYTES * spans(np.zeros_like(counts), counts)
        lengths = np.minimum(sizes[rows] - offsets, SCAN_BYTES + self.length - 1)
        texts = batch["bytes"]
        for chunk in chunks(lengths, SCAN_BYTES):
            ranges = zip(
                rows[chunk].tolist(), offsets[chunk].tolist(), lengths[chunk].tolist()
            )
            pieces = [
                texts[row].as_buffer().slice(offset, size).to_pybytes()
                for row, offset, size in ranges
            ]
            yield rows[chunk], offsets[chunk], pa.array(pieces)

    def suffixes(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Yield sort keys and records for the anchored suffixes in a batch of texts (document, start, bytes).

        Each key is the prefix salted with a hash of the suffix's location, so splitters can divide a skewed prefix.
        Periodic text produces consecutive identical segments; these are emitted once, with the ``end`` of the last.
        """
        for rows, piece_offsets, pieces in self._pieces(batch):
            data, offsets = flatten_bytes(pieces)
            anchors, starts, stops = self._anchors(data, offsets)
            piece_ids = np.searchsorted(offsets, starts, "right") - 1
            segments = slices(data, starts, stops)
            differs = pc.not_equal(segments[1:], segments[:-1]).to_numpy(
                zero_copy_only=False
            )
            run_starts = np.flatnonzero(
                np.append(True, differs | (piece_ids[1:] != piece_ids[:-1]))
            )
            stops = stops[np.append(run_starts[1:], len(stops)) - 1]
            anchors = anchors[run_starts]
            starts = starts[run_starts]
            piece_ids = piece_ids[run_starts]
            documents = batch["document"].take(rows[piece_ids])
            shifts = (batch["start"].to_numpy()[rows] + piece_offsets - offsets[:-1])[
                piece_ids
            ]
            salts = batch["salt"].to_numpy()[rows[piece_ids]]
            tiebreakers = mix64(
                mix64((salts + self.seed).view(np.uint64))
                + (anchors + shifts).view(np.uint64)
            )
            prefixes = np.lib.stride_tricks.sliding_window_view(
                np.frombuffer(data, np.uint8), self.lead
            )[anchors]
            keys = np.hstack(
                [prefixes, tiebreakers.view(np.uint8).reshape(-1, TOKEN_BYTES)]
            )
            records = {
                "document": documents,
                "start": (starts + shifts).astype(np.int32),
                "end": (stops + shifts).astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
                "bytes": segments.take(run_starts).cast(pa.binary()),
            }
            yield keys, pa.record_batch(records)

    def sample_keys(
        self, fraction: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the sort keys of a ``fraction`` of the suffixes, sampled by the last four bytes of their hashes."""
        for batch in batches:
            sampled_keys = []
            for keys, _ in self.suffixes(batch):
                hashes = np.ascontiguousarray(keys[:, -4:]).view(np.uint32).ravel()
                sampled_keys += [
                    key.tobytes() for key in keys[hashes < fraction * 2**32]
                ]
            yield pa.record_batch({"key": pa.array(sampled_keys, pa.binary())})

    def deal(
        self,
        splitters: list[bytes],
        bucket_range: range,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Range-partition suffixes by ``splitters``, keeping the buckets in ``bucket_range``, renumbered from 0."""
        key_type = f"S{self.lead + TOKEN_BYTES}"
        bounds = np.array(splitters, key_type)
        for batch in batches:
            for keys, records in self.suffixes(batch):
                buckets = (
                    np.searchsorted(bounds, keys.view(key_type).ravel()).astype(
                        np.int32
                    )
                    - bucket_range.start
                )
                in_range = (buckets >= 0) & (buckets < len(bucket_range))
                yield records.append_column("bucket", pa.array(buckets)).filter(
                    in_range
                )

    def _shared_windows(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        anchors: np.ndarray,
        prefix_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span of each distinct segment covered by windows that also occur in another segment.

        Equal windows have the same prefix and anchor offset, so only suffixes that match on both are sorted together.
        """
        lengths = np.diff(offsets)
        starts = lengths.copy()
        ends = np.zeros_like(lengths)
        tied = np.flatnonzero(np.bincount(prefix_ranks)[prefix_ranks] > 1)
        tied = tied[np.argsort(prefix_ranks[tied])]
        distances = np.arange(self.length - self.lead + 1)
        for chunk in chunks(np.full(len(distances), len(tied)), WINDOWS_PER_BATCH):
            positions = anchors[tied] - distances[chunk, None]
            distance_idx, tied_idx = np.nonzero(
                (positions >= 0) & (positions + self.length <= lengths[tied])
            )
            segments = tied[tied_idx]
            positions = positions[distance_idx, tied_idx]
            groups = distance_idx * len(lengths) + prefix_ranks[segments]
            ranks = multikey_ranks(
                tokens,
                offsets[segments] + positions,
                self.length,
                np.searchsorted(groups, groups),
            )
            is_shared = np.bincount(ranks)[ranks] > 1
            np.minimum.at(starts, segments[is_shared], positions[is_shared])
            np.maximum.at(ends, segments[is_shared], positions[is_shared] + self.length)
        return starts, ends

    def sort_bucket(
        self, has_neighbours: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans (document, start, end) among one bucket's suffixes, with null ``bytes``.

        The bucket's smallest and largest prefixes may also occur in adjacent buckets. One copy of each segment with
        such a prefix is then yielded with its ``bytes``, for comparison across bucket boundaries.
        """
        if not (non_empty_batches := list(filter(len, batches))):
            return
        bucket = pa.Table.from_batches(non_empty_batches)
        encoded = bucket["bytes"].dictionary_encode().combine_chunks()
        segments = encoded.dictionary
        segment_ids = encoded.indices.to_numpy()
        bucket = bucket.drop_columns("bytes").combine_chunks().to_batches()[0]
        non_empty_batches.clear()

        _, first_rows, counts = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        data, offsets = flatten_bytes(segments)
        tokens = np.ndarray(len(data) - TOKEN_BYTES + 1, ">u8", data, strides=(1,))
        anchors = bucket["anchor"].to_numpy()[first_rows]
        prefix_ranks = multikey_ranks(
            tokens,
            offsets[:-1] + anchors,
            self.lead,
            np.zeros(len(first_rows), np.int64),
        )
        shared_starts, shared_ends = self._shared_windows(
            tokens, offsets, anchors, prefix_ranks
        )

        starts = bucket["start"].to_numpy()
        ends = bucket["end"].to_numpy()
        is_full_duplicate = (counts[segment_ids] > 1) | (
            ends - starts > np.diff(offsets)[segment_ids]
        )
        duplicates = {
            "document": bucket["document"],
            "start": np.where(
                is_full_duplicate, starts, starts + shared_starts[segment_ids]
            ).astype(np.int32),
            "end": np.where(
                is_full_duplicate, ends, starts + shared_ends[segment_ids]
            ).astype(np.int32),
            "bytes": pa.nulls(len(bucket), pa.binary()),
        }
        yield pa.record_batch(duplicates).filter(
            duplicates["start"] < duplicates["end"]
        )
        if has_neighbours:
            boundary_ids = np.flatnonzero(
                (prefix_ranks == 0) | (prefix_ranks == prefix_ranks.max())
            )
            locations = {
                name: bucket[name].take(first_rows[boundary_ids])
                for name in ("document", "start", "end")
            }
            yield pa.record_batch(locations | {"bytes": segments.take(boundary_ids)})
