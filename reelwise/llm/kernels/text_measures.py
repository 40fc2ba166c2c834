"""Structural statistics and token hashes for each text in a chunk."""

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.texts import (
    GOLDEN_RATIO_64,
    SPACE,
    Words,
    as_bytes,
    hashes_to_buckets,
    byte_table,
    span_coverage_mask,
    flatten_bytes,
    find_runs,
    span_hashes,
    segment_sums,
    translate_bytes,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
# Whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = bytes(
    byte for byte in range(256) if bytes([byte]).isspace() or byte >> 6 == 0b10
)
WHITESPACE_TO_SPACE_TABLE = byte_table(
    lambda byte: SPACE if byte.isspace() else byte[0]
)
TOKEN_CLASS_TABLE = byte_table(
    lambda byte: (
        0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    )
)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-sensitive hash of each alphanumeric or punctuation run, and each text's token offset."""
    data, text_starts = flatten_bytes(texts, b" ")
    starts, stops = find_runs(translate_bytes(data, TOKEN_CLASS_TABLE))
    return span_hashes(data, starts, stops), np.searchsorted(starts, text_starts)


def count_bytes(texts: list[bytes], target_bytes: bytes) -> np.ndarray:
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in texts],
        np.int64,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within their text. Candidates are prefiltered by hash, then compared exactly."""
    starts = words.within_one_text(np.arange(len(words.starts)), REPEAT_WORDS)
    hashes = window_hashes(words.hashes, REPEAT_WORDS)[starts] + words.owners[
        starts
    ].view(np.uint64)
    for _ in range(3):
        hashes = hashes * GOLDEN_RATIO_64
        buckets = hashes_to_buckets(hashes, len(starts).bit_length() + 1)
        is_shared = np.bincount(buckets)[buckets] > 1
        starts = starts[is_shared]
        hashes = hashes[is_shared]
    ngram_ids = (
        words.phrases(starts, REPEAT_WORDS).dictionary_encode().indices.to_numpy()
    )
    _, group_ids, counts = np.unique(
        words.owners[starts] * len(starts) + ngram_ids,
        return_inverse=True,
        return_counts=True,
    )
    starts = starts[counts[group_ids] > 1]
    return span_coverage_mask(len(words.starts), starts, starts + REPEAT_WORDS)


def structure_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts, WHITESPACE_TO_SPACE_TABLE)
    raw_texts = as_bytes(texts).to_pylist()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.array(
            [len(text.translate(None, NON_WORD_BYTES)) for text in raw_texts]
        ),
        "n_symbols": count_bytes(raw_texts, SYMBOLS),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
    }
