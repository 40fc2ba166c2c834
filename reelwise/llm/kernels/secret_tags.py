"""Detect secrets in a chunk of texts using regex patterns and a CRF tagger."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import lengths_to_offsets
from reelwise.llm.kernels.chain import BEGIN, INSIDE, OUTSIDE, Chain
from reelwise.llm.kernels.texts import (
    hashes_to_buckets,
    byte_table,
    to_code_point_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    span_hashes,
    segment_sums,
    translate_bytes,
)

# Maps each secret kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGER_KIND = "crf"

HEX_LETTER, OTHER_LETTER, CAPITAL, DIGIT, NON_ASCII, PUNCTUATION = (
    1 << bit for bit in range(6)
)
# Lower bin edges for token length and for the number of switches between lowercase, uppercase and digits.
LENGTH_BIN_EDGES = np.array([2, 4, 6, 9, 13, 16, 20, 24, 32])
SWITCH_BIN_EDGES = np.array([1, 2, 3, 5, 9])
NUM_WORD_SHAPES = (
    2 * PUNCTUATION * (len(LENGTH_BIN_EDGES) + 1) * (len(SWITCH_BIN_EDGES) + 1)
)
# Word shapes are followed by one shape per punctuation byte; the last shape marks a text boundary.
NUM_SHAPES = NUM_WORD_SHAPES + 129
WORD_BITS = 15
PREFIX_BYTES = 4
FILE_BITS = 6
FEATURE_SIZES = (
    [n_variants * NUM_SHAPES for n_variants in (4, 1, 1, 1, 2, 2, 1, 1)]
    + [1 << WORD_BITS] * 4
    + [64 << FILE_BITS] * 2
)
FEATURE_OFFSETS = lengths_to_offsets(np.array(FEATURE_SIZES))


def _character_class(byte: bytes) -> int:
    if byte.islower():
        return HEX_LETTER if byte <= b"f" else OTHER_LETTER
    if byte.isalnum():
        return DIGIT if byte.isdigit() else CAPITAL
    if byte.isascii():
        return 0 if byte.isspace() else PUNCTUATION
    return NON_ASCII


CHARACTER_CLASS_TABLE = byte_table(_character_class)
CASE_TABLE = byte_table(lambda byte: _character_class(byte) & (CAPITAL | DIGIT))


def _word_shapes(
    classes: np.ndarray, lengths: np.ndarray | int, switches: np.ndarray | int
) -> np.ndarray:
    shapes = classes.astype(np.int64)
    for bin_edges, values in (
        (LENGTH_BIN_EDGES, lengths),
        (SWITCH_BIN_EDGES, switches),
    ):
        bin_lookup = np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 1), "right")
        shapes = shapes * (len(bin_edges) + 1) + bin_lookup.take(values, mode="clip")
    return shapes


@dataclass(frozen=True)
class Tokens:
    """Token byte offsets for a batch of texts. A token is an alphanumeric run or a single punctuation character."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, text_starts = flatten_bytes(texts, b"\n")
        classes = translate_bytes(data, CHARACTER_CLASS_TABLE)
        is_punctuation = classes == PUNCTUATION
        in_word = np.pad((classes != 0) & ~is_punctuation, 1)
        starts = np.flatnonzero(is_punctuation | in_word[1:-1] & ~in_word[:-2])
        stops = np.flatnonzero(is_punctuation | in_word[1:-1] & ~in_word[2:]) + 1
        return cls(
            data, text_starts, starts, stops, np.searchsorted(starts, text_starts)
        )

    def _values(self, file_kinds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield an array of per-token values for each feature group in ``FEATURE_SIZES``."""
        starts = self.starts
        stops = self.stops
        row_ids = offsets_to_segment_ids(self.offsets)
        classes = np.bitwise_or.reduceat(
            translate_bytes(self.data, CHARACTER_CLASS_TABLE), starts
        )
        switches = np.cumsum(
            np.diff(translate_bytes(self.data, CASE_TABLE), prepend=np.uint8(0)) != 0,
            dtype=np.int32,
        )
        is_word = classes != PUNCTUATION
        token_switches = switches[stops - 1] - switches[starts]
        word_shapes = _word_shapes(classes, stops - starts, token_switches)
        shapes = np.where(
            is_word,
            word_shapes,
            np.frombuffer(self.data, np.uint8)[starts] + np.int64(NUM_WORD_SHAPES),
        )
        is_adjacent = np.pad(starts[1:] == stops[:-1], 1)
        yield 4 * shapes + 2 * is_adjacent[:-1] + is_adjacent[1:]
        # Coarser shapes that omit the length or switch count generalise to formats not seen in training.
        yield from (
            _word_shapes(classes, 0, token_switches),
            _word_shapes(classes & DIGIT, stops - starts, 0),
        )

        first_tokens = np.flatnonzero(~is_adjacent[:-1])
        last_tokens = np.flatnonzero(~is_adjacent[1:])
        run_starts = starts[first_tokens]
        run_stops = stops[last_tokens]
        run_shapes = _word_shapes(
            np.bitwise_or.reduceat(classes, first_tokens),
            run_stops - run_starts,
            switches[run_stops - 1] - switches[run_starts],
        )
        yield np.repeat(run_shapes, last_tokens - first_tokens + 1)

        def shift_shapes(shift: int) -> np.ndarray:
            window = slice(2 + shift, 2 + shift + len(shapes))
            return np.where(
                np.pad(row_ids, 2, constant_values=-1)[window] == row_ids,
                np.pad(shapes, 2)[window],
                NUM_SHAPES - 1,
            )

        yield from (
            2 * shift_shapes(-1) + is_adjacent[:-1],
            2 * shift_shapes(1) + is_adjacent[1:],
            shift_shapes(-2),
            shift_shapes(2),
        )

        word_buckets = np.pad(
            hashes_to_buckets(
                span_hashes(self.data.lower(), starts[is_word], stops[is_word]),
                WORD_BITS,
            ),
            2,
        )
        word_row_ids = np.pad(row_ids[is_word], 2, constant_values=-1)
        next_word = np.cumsum(is_word) + 2
        for positions in (next_word - is_word - 2, next_word - is_word - 1, next_word):
            yield word_buckets[positions] * (word_row_ids[positions] == row_ids)
        yield hashes_to_buckets(
            span_hashes(self.data, starts, np.minimum(stops, starts + PREFIX_BYTES)),
            WORD_BITS,
        )

        n_tokens = np.diff(self.offsets)
        layouts = 8 * np.minimum(np.log2(n_tokens + 1) // 2, 7) + 7 * segment_sums(
            ~is_word, self.offsets
        ) // n_tokens.clip(1)
        for file_feature in (layouts.astype(np.int64), file_kinds % (1 << FILE_BITS)):
            yield 64 * file_feature[row_ids] + classes

    def features(self, file_kinds: np.ndarray) -> Iterator[np.ndarray]:
        """Return feature ids for each token's shape, neighbouring shapes and words, prefix, and file layout and kind."""
        return (
            offset + values
            for offset, values in zip(FEATURE_OFFSETS, self._values(file_kinds))
        )


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[dict]]:
    """Return each text's leftmost regex matches that meet the minimum secret length, ordered by pattern.

    Spans use code point offsets and cover only the secret, or the entire match if ``whole_matches`` is set.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    start, end = match.span(0 if whole_matches else match.lastindex)
                    spans_by_row[row].append({"kind": kind, "start": start, "end": end})
    return spans_by_row


def predict_secret_spans(
    chain: Chain, texts: pa.Array, file_kinds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row index and code point spans for each text in which the CRF predicts secrets."""
    tokens = Tokens.of(texts)
    if not len(tokens.starts):
        return
    tags = chain.viterbi(
        chain.emissions(tokens.features(file_kinds)), np.unique(tokens.offsets)[:-1]
    )
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero(
        (tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)
    )
    byte_spans = np.column_stack(
        [tokens.starts[first_tokens], tokens.stops[last_tokens]]
    )
    row_ids = np.searchsorted(tokens.offsets, first_tokens, "right") - 1
    for row in np.unique(row_ids).tolist():
        yield row, to_code_point_offsets(
            texts[row].as_buffer(), byte_spans[row_ids == row] - tokens.text_starts[row]
        )


def find_secrets(
    chain: Chain, texts: pa.Array, file_kinds: pa.Array, whole_matches: bool = False
) -> dict:
    spans_by_row = find_pattern_spans(texts, whole_matches)
    n_tagged = np.zeros(len(texts), np.int64)
    for row, spans in predict_secret_spans(chain, texts, file_kinds.to_numpy()):
        n_tagged[row] = len(spans)
        is_matched = np.zeros(spans.max(), bool)
        for span in spans_by_row[row]:
            is_matched[span["start"] : span["end"]] = True
        new_spans = (
            (start, end)
            for start, end in spans.tolist()
            if not is_matched[start:end].all()
        )
        spans_by_row[row] += [
            {"kind": TAGGER_KIND, "start": start, "end": end}
            for start, end in new_spans
        ]
    return {
        "secrets": [
            sorted(spans, key=lambda span: span["start"]) for spans in spans_by_row
        ],
        "n_tagged": n_tagged,
    }
