"""Sparse text feature extraction and a factorisation machine classifier (Rendle, 2010)."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import to_list_array, lengths_to_offsets, spans
from reelwise.llm.kernels.descent import minimize_adam
from reelwise.llm.kernels.text_measures import (
    count_bytes,
    structure_counts,
    token_hashes,
)
from reelwise.llm.kernels.texts import (
    as_bytes,
    hashes_to_buckets,
    offsets_to_segment_ids,
)

WORD_BITS = 13
METADATA_BITS = 8
NUM_STATISTICS = 12
# Scaled-up features are regularised less, so with few labels the model favours structure over individual words.
STATISTICS_SCALE = 4
METADATA_OFFSET = 1 << WORD_BITS
STATISTICS_OFFSET = METADATA_OFFSET + (1 << METADATA_BITS)
NUM_FEATURES = STATISTICS_OFFSET + NUM_STATISTICS

FIT_STEPS = 400
LEARNING_RATE = 0.05
BATCH_SIZE = 64
REGULARIZATION = 1e-4


class SparseRows(NamedTuple):
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_ids]
        entry_indices = spans(self.offsets[row_ids], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum the last axis by row. Rows are never empty because each includes the text statistics."""
        return np.add.reduceat(entries, self.offsets[:-1], axis=-1)


def _compute_text_statistics(
    texts: pa.Array, distinct_ratio: np.ndarray, top_token_ratio: np.ndarray
) -> np.ndarray:
    """Return one row of ratios and log-scaled lengths per text, clipped to [0, 1]."""
    text_bytes = as_bytes(texts).to_pylist()
    counts = structure_counts(texts)
    n_words = counts["n_words"].clip(1)
    n_chars = counts["word_chars"].clip(1)
    n_lines = count_bytes(text_bytes, b"\n") + 1
    char_classes = (string.ascii_uppercase, string.digits, string.punctuation)
    columns = [
        *[
            count_bytes(text_bytes, char_class.encode()) / n_chars
            for char_class in char_classes
        ],
        counts["n_symbols"] / n_words,
        count_bytes(text_bytes, b"!?") / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
        np.log(n_words) / 12,
        np.log(n_chars / n_words) / 4,
        n_lines / n_words,
        distinct_ratio,
        top_token_ratio,
    ]
    return np.column_stack(columns).clip(0, 1)


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse rows of hashed tokens (square-root term frequency), one-hot hashed metadata and text statistics."""
    hashes, offsets = token_hashes(texts)
    packed_keys, counts = np.unique(
        offsets_to_segment_ids(offsets) << WORD_BITS
        | hashes_to_buckets(hashes, WORD_BITS),
        return_counts=True,
    )
    (row_ids, buckets), n_tokens = np.divmod(packed_keys, 1 << WORD_BITS), np.diff(
        offsets
    ).clip(1)
    term_freqs = counts / n_tokens[row_ids]
    top_token_ratio = np.zeros(len(texts))
    np.maximum.at(top_token_ratio, row_ids, (counts - 1) / n_tokens[row_ids])
    statistics = _compute_text_statistics(
        texts, np.bincount(row_ids, minlength=len(texts)) / n_tokens, top_token_ratio
    )

    metadata_buckets = hashes_to_buckets(
        metadata.flatten().to_numpy().view(np.uint64), METADATA_BITS
    ).reshape(len(texts), -1)
    dense_ids = np.hstack(
        [
            METADATA_OFFSET + metadata_buckets,
            np.tile(STATISTICS_OFFSET + np.arange(NUM_STATISTICS), (len(texts), 1)),
        ]
    )
    dense_values = np.hstack(
        [np.ones(metadata_buckets.shape), STATISTICS_SCALE * statistics]
    )
    lengths = np.bincount(row_ids, minlength=len(texts))
    insert_at = np.repeat(np.cumsum(lengths), dense_ids.shape[1])
    values = np.insert(np.sqrt(term_freqs), insert_at, dense_values.ravel()).astype(
        np.float32
    )
    return SparseRows(
        lengths_to_offsets(lengths + dense_ids.shape[1]),
        np.insert(buckets, insert_at, dense_ids.ravel()),
        values,
    )


def feature_columns(texts: pa.Array, metadata: pa.ListArray) -> dict:
    rows = extract_features(texts, metadata)
    lengths = np.diff(rows.offsets)
    features = rows.features.astype(np.int16)
    return {
        "features": to_list_array(lengths, features),
        "values": to_list_array(lengths, rows.values),
    }


class Machine(NamedTuple):
    """A factorisation machine with a bias, linear weights and ``factors`` [rank, feature] for pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Interactions take linear time as (squared sum - sum of squares) / 2 per factor."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        interactions = sum(sums**2 - rows.sums(terms**2)) / 2
        logits = (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_ids = offsets_to_segment_ids(rows.offsets)
        entry_grads = errors[row_ids] * rows.values
        factor_grads = [
            np.bincount(rows.features, entry_grads * other_terms, NUM_FEATURES)
            for other_terms in sums[:, row_ids] - terms
        ]
        return (
            errors.sum(keepdims=True),
            np.bincount(rows.features, entry_grads, NUM_FEATURES),
            np.array(factor_grads),
        )

    @classmethod
    def fit(cls, rows: SparseRows, labels: np.ndarray, rank: int) -> "Machine":
        """Minimise L2-regularised logistic loss on seeded mini-batches. If a class is missing, only the bias is set."""
        rng = np.random.default_rng(0)
        n_positive = labels.sum()
        prior_log_odds = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        if n_positive in (0, len(labels)):
            return cls(
                prior_log_odds, np.zeros(NUM_FEATURES), np.zeros((rank, NUM_FEATURES))
            )
        model = cls(
            prior_log_odds,
            np.zeros(NUM_FEATURES),
            rng.normal(0, 0.01, (rank, NUM_FEATURES)),
        )

        def compute_gradients() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            batch = rng.integers(len(labels), size=BATCH_SIZE)
            bias_grad, weight_grads, factor_grads = model.gradients(
                rows.take(batch), labels[batch]
            )
            return (
                bias_grad,
                weight_grads + REGULARIZATION * model.weights,
                factor_grads + REGULARIZATION * model.factors,
            )

        minimize_adam(model, compute_gradients, FIT_STEPS, LEARNING_RATE)
        return model

    def score(self, texts: pa.Array, metadata: pa.ListArray) -> dict:
        return {"score": self.probabilities(extract_features(texts, metadata))}
