"""Count hashed unigrams and bigrams, and compute their mean log-likelihood ratio per text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.text_measures import structure_counts, token_hashes
from reelwise.llm.kernels.texts import (
    CHUNK_BYTES,
    hashes_to_buckets,
    chunks,
    mix64,
    offsets_to_segment_ids,
    window_hashes,
)


def ngram_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    hashes, offsets = token_hashes(texts)
    row_ids = offsets_to_segment_ids(offsets)
    is_bigram = row_ids[1:] == row_ids[:-1]
    ngram_hashes = np.append(hashes, mix64(window_hashes(hashes, 2))[is_bigram])
    return np.append(row_ids, row_ids[1:][is_bigram]), hashes_to_buckets(
        ngram_hashes, bits
    )


def count_ngrams(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per ``bucket``: ``raw`` over all texts and ``target`` over trusted texts."""
    counts = np.zeros(2 << bits, np.int64)
    for batch in batches:
        texts = batch["text"]
        is_trusted = batch["is_trusted"].to_numpy(zero_copy_only=False)
        for rows in chunks(
            pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
        ):
            row_ids, buckets = ngram_buckets(texts[rows], bits)
            counts += np.bincount(
                2 * buckets + is_trusted[rows][row_ids], minlength=len(counts)
            )
    raw = counts[::2] + counts[1::2]
    target = counts[1::2]
    nonempty_buckets = np.flatnonzero(raw)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": raw[nonempty_buckets],
            "target": target[nonempty_buckets],
        }
    )


def measure(log_ratios: np.ndarray, texts: pa.Array) -> dict:
    row_ids, buckets = ngram_buckets(texts, len(log_ratios).bit_length() - 1)
    means = np.bincount(row_ids, log_ratios[buckets], len(texts)) / np.bincount(
        row_ids, minlength=len(texts)
    ).clip(1)
    return structure_counts(texts) | {"log_ratio": means}
