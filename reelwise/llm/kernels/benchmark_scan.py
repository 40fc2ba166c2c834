"""Matching of word windows (n-grams) in a chunk of texts against a hash set of benchmark windows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import to_list_array, spans
from reelwise.llm.kernels.texts import (
    SPACE,
    Words,
    hashes_to_buckets,
    byte_table,
    to_code_point_offsets,
    span_coverage_mask,
    find_runs,
    segment_sums,
    window_hashes,
)

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
NORMALIZATION_TABLE = byte_table(
    lambda byte: byte.lower()[0] if byte.isalnum() or not byte.isascii() else SPACE
)
SLOTS_PER_WINDOW = 16


class WindowSet(NamedTuple):
    """Distinct benchmark windows sorted by hash, with the ids of the items that contain each window."""

    lengths: list[int]
    is_taken: np.ndarray
    hashes: np.ndarray
    phrases: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(
        cls,
        phrases: pa.Array,
        item_ids: pa.Array,
        hashes: np.ndarray,
        lengths: np.ndarray,
    ) -> "WindowSet":
        order = np.argsort(hashes)
        slot_bits = (SLOTS_PER_WINDOW * len(hashes) + 1).bit_length()
        is_occupied = np.zeros(1 << slot_bits, bool)
        is_occupied[hashes_to_buckets(hashes, slot_bits)] = True
        sorted_phrases = phrases.cast(pa.large_binary()).take(order)
        return cls(
            np.unique(lengths).tolist(),
            is_occupied,
            hashes[order],
            sorted_phrases,
            item_ids.take(order),
        )

    def occurrences(self, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of each match of ``length`` words.

        Candidates are found by hash, then compared byte for byte to rule out collisions.
        """
        hashes = window_hashes(words.hashes, length)
        slots = hashes_to_buckets(hashes, len(self.is_taken).bit_length() - 1)
        starts = words.within_one_text(np.flatnonzero(self.is_taken[slots]), length)
        starts = starts[
            self.hashes.take(np.searchsorted(self.hashes, hashes[starts]), mode="clip")
            == hashes[starts]
        ]
        range_starts, range_stops = (
            np.searchsorted(self.hashes, np.unique(hashes[starts]), side)
            for side in ("left", "right")
        )
        candidates = spans(range_starts, range_stops - range_starts)
        match_indices = (
            pc.index_in(words.phrases(starts, length), self.phrases.take(candidates))
            .fill_null(-1)
            .to_numpy()
        )
        return starts[match_indices >= 0], candidates[match_indices[match_indices >= 0]]


def phrase_hashes(phrases: pa.Array) -> dict:
    """Return the word count and hash of each normalized phrase, using the same hash function as ``scan``."""
    words = Words.of(phrases, NORMALIZATION_TABLE)
    lengths = np.diff(words.offsets)
    hashes = np.zeros(len(phrases), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = window_hashes(words.hashes, length)[
            words.offsets[:-1][lengths == length]
        ]
    return {"length": lengths, "hash": hashes.view(np.int64)}


def _hit_character_spans(
    texts: pa.Array, words: Words, is_hit: np.ndarray
) -> list[list[dict]]:
    """Return the spans of consecutive matched words in each text, as code point offsets."""
    run_starts, run_stops = find_runs(np.where(is_hit, words.owners + 1, 0))
    byte_ends = (words.source_starts + words.stops - words.starts)[run_stops - 1]
    hit_spans = [[] for _ in texts]
    for text_index in np.unique(words.owners[run_starts]).tolist():
        in_text = words.owners[run_starts] == text_index
        char_offsets = to_code_point_offsets(
            texts[text_index].as_buffer(),
            np.stack([words.source_starts[run_starts[in_text]], byte_ends[in_text]]),
        )
        hit_spans[text_index] = [
            {"start": start, "end": end} for start, end in char_offsets.T.tolist()
        ]
    return hit_spans


def scan(
    windows: WindowSet,
    texts: pa.Array,
    previous_hits: pa.ListArray,
    previous_item_ids: pa.ListArray,
) -> dict:
    """Return each text's matched words and benchmark item ids, merged with the matches from previous passes."""
    words = Words.of(texts, NORMALIZATION_TABLE)
    is_hit = np.zeros(len(words.starts), bool)
    is_hit[
        np.repeat(words.offsets[:-1], previous_hits.value_lengths())
        + previous_hits.flatten().to_numpy()
    ] = True
    item_ids = [set(ids) for ids in previous_item_ids.to_pylist()]
    for length in windows.lengths:
        starts, window_indices = windows.occurrences(words, length)
        is_hit |= span_coverage_mask(len(is_hit), starts, starts + length)
        text_indices, group_starts = np.unique(words.owners[starts], return_index=True)
        for text_index, matched_windows in zip(
            text_indices, np.split(window_indices, group_starts[1:])
        ):
            item_ids[text_index].update(
                windows.item_ids.take(np.unique(matched_windows))
                .flatten()
                .unique()
                .to_pylist()
            )
    hits = np.flatnonzero(is_hit)
    return {
        "n_words": np.diff(words.offsets),
        "hit_words": to_list_array(
            segment_sums(is_hit, words.offsets),
            hits - words.offsets[words.owners[hits]],
        ),
        "hit_spans": _hit_character_spans(texts, words, is_hit),
        "item_ids": [sorted(ids) for ids in item_ids],
    }
