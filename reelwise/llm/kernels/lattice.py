"""N-best segmentation of texts into subword pieces, and decoding of token ids back to text.

Every path has a boundary between two bytes that are never adjacent within a piece, such as a letter and a space.
Splitting at these boundaries turns a text's lattice into a sequence of small *word* lattices. Forward Viterbi scores
are computed once per distinct word in a chunk, vectorised across words.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import to_list_array, lengths_to_offsets, spans
from reelwise.llm.kernels.texts import (
    as_bytes,
    to_binary_array,
    byte_table,
    chunks,
    flatten_bytes,
    offsets_to_segment_ids,
    translate_bytes,
)

LATTICE_BYTES = 1 << 15
# This sentinel byte never occurs in valid UTF-8, so no piece contains it.
WORD_END = b"\xff"
UTF8_LENGTH_TABLE = byte_table(
    lambda byte: 1 + (byte >= b"\xc0") + (byte >= b"\xe0") + (byte >= b"\xf0")
)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each token, plus the ids of regular pieces and byte-fallback tokens."""

    surfaces: pa.LargeBinaryArray
    scores: np.ndarray
    piece_ids: np.ndarray
    byte_ids: np.ndarray

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Child nodes indexed by ``256 * node + byte`` (0 if none), and the piece ending at each node (-1 if none)."""
        transitions, terminals = {}, []
        for surface in self.surfaces.take(self.piece_ids).to_pylist():
            node = 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminals.append(node)
        children = np.zeros(
            256 * (len(transitions) + 1), np.min_scalar_type(len(transitions))
        )
        pieces = np.full(len(transitions) + 1, -1)
        children[list(transitions)], pieces[terminals] = (
            list(transitions.values()),
            self.piece_ids,
        )
        return children, pieces.astype(np.int32)

    @cached_property
    def is_boundary(self) -> np.ndarray:
        """A mask indexed by ``256 * byte + next_byte``, true if the pair never occurs within a character or piece."""
        codes = np.frombuffer(
            flatten_bytes(self.surfaces.take(self.piece_ids), WORD_END)[0], np.uint8
        )
        is_boundary = np.ones((256, 256), bool)
        is_boundary[codes[:-1], codes[1:]] = is_boundary[:, 0x80:0xC0] = False
        return is_boundary.ravel()

    def edges(self, data: bytes, positions: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece matching at ``positions``, shortest first.

        Out-of-vocabulary characters fall back to byte tokens.
        """
        (children, pieces), codes = self.trie, np.frombuffer(data, np.uint8)
        starts = positions
        nodes = np.zeros(len(positions), np.int64)
        matches = []
        is_known = np.zeros(len(data), bool)
        char_lengths = translate_bytes(data, UTF8_LENGTH_TABLE)
        while len(starts):
            length = len(matches) + 1
            nodes = children[256 * nodes + codes[starts + (length - 1)]]
            active = np.flatnonzero(nodes)
            starts = starts[active]
            nodes = nodes[active].astype(np.int64)
            terminals = np.flatnonzero((ids := pieces[nodes]) >= 0)
            match_starts = starts[terminals]
            is_known[match_starts[char_lengths[match_starts] == length]] = True
            matches.append((match_starts, match_starts + length, ids[terminals]))
        unknown = positions[~is_known[positions]]
        return [
            np.concatenate(part)
            for part in zip(
                (unknown, unknown + 1, self.byte_ids[codes[unknown]]), *matches
            )
        ]

    def decode(self, token_ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added by encoding. Invalid ids map to id 0."""
        ids = token_ids.flatten().fill_null(0).to_numpy()
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, 0)
        )
        piece_lists = to_list_array(
            token_ids.value_lengths().fill_null(0).to_numpy(), pieces
        )
        joined = pc.binary_join(piece_lists, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text.removeprefix(b" ") for text in joined.to_pylist()], pa.large_binary()
        )


class Lattice:
    """Subword lattices for distinct words. Nodes are byte positions; word ``w`` spans ``firsts[w]`` to ``lasts[w]``.

    An edge's *loss* is the best score at its end node minus the best score reaching that node through the edge.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_bytes(words, WORD_END)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.owners = offsets_to_segment_ids(offsets)
        self.starts, self.ends, self.ids = vocabulary.edges(
            data, np.delete(np.arange(len(data)), self.lasts)
        )
        scores = vocabulary.scores[self.ids]
        self.forward = self._viterbi(scores)
        path_scores = self.forward[self.starts] + scores
        self.losses = (
            np.where(np.isfinite(path_scores), self.forward[self.ends], 0) - path_scores
        )

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Return the best path score to each node from the start of its word."""
        depths = (np.arange(len(self.owners)) - self.firsts[self.owners])[self.ends]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts = self.starts[order]
        ends = self.ends[order]
        scores = scores[order]
        depth_offsets = lengths_to_offsets(np.bincount(depths)).tolist()
        forward = np.full(len(self.owners), -np.inf)
        forward[self.firsts] = 0
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            np.maximum.at(
                forward, ends[low:high], forward[starts[low:high]] + scores[low:high]
            )
        return forward

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the length, token ids and score of each word's best path, and its margin over the second best.

        Ties are broken in favour of the longer final piece, consistent with the A* search.
        """
        backpointers = np.full(len(self.owners), -1)
        optimal_edges = np.flatnonzero(self.losses == 0)
        np.maximum.at(backpointers, self.ends[optimal_edges], optimal_edges)
        on_path = np.zeros(len(backpointers), bool)
        nodes = self.lasts
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self.starts[backpointers[nodes]]
        path = np.flatnonzero(on_path)
        is_alternative = on_path[self.ends]
        margins = np.full(len(self.firsts), np.inf)
        is_alternative[backpointers[path]] = False
        np.minimum.at(
            margins, self.owners[self.ends[is_alternative]], self.losses[is_alternative]
        )
        return (
            np.bincount(self.owners[path]),
            self.ids[backpointers[path]],
            self.forward[self.lasts],
            margins,
        )

    @cached_property
    def _incoming(self) -> list[memoryview]:
        """Incoming edges in CSR layout: per-node offsets, then edge losses, starts and ids sorted by end node."""
        reachable_edges = np.flatnonzero(np.isfinite(self.losses))
        edges = reachable_edges[np.argsort(self.ends[reachable_edges], kind="stable")]
        offsets = lengths_to_offsets(
            np.bincount(self.ends[edges], minlength=len(self.owners))
        )
        return [
            values.data
            for values in (
                offsets,
                self.losses[edges],
                self.starts[edges],
                self.ids[edges],
            )
        ]

    def backward_a_star(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield paths through a word sequence, best first, as (loss relative to the best path, token ids per word).

        Each hypothesis is a path suffix. The forward score of its first node is an exact heuristic for the prefix,
        so its priority is the best score minus the suffix's losses, and complete paths are popped in score order.
        """
        word_starts = self.firsts[word_ids].tolist()
        word_ends = self.lasts[word_ids].tolist()
        (offsets, losses, starts, ids), lifo_counter = self._incoming, count(-1, -1)
        heap = [(0.0, 0, len(word_ids) - 1, word_ends[-1], None)] if word_ends else []
        while heap:
            loss, _, word, node, suffix = heapq.heappop(heap)
            if node == word_starts[word] and word == 0:
                path = [[] for _ in word_starts]
                while suffix:
                    word, piece, suffix = suffix
                    path[word].append(piece)
                yield loss, path
                continue
            if node == word_starts[word]:
                word, node = word - 1, word_ends[word - 1]
            for edge in range(offsets[node], offsets[node + 1]):
                extended_suffix = word, ids[edge], suffix
                heapq.heappush(
                    heap,
                    (
                        loss + losses[edge],
                        next(lifo_counter),
                        word,
                        starts[edge],
                        extended_suffix,
                    ),
                )


def _split_words(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words and return them with per-text offsets.

    Non-empty texts are prefixed with a space so that the first word is tokenised like any other.
    """
    data, text_starts = flatten_bytes(
        pa.array([text and b" " + text for text in as_bytes(texts).to_pylist()])
    )
    codes = np.pad(np.frombuffer(data, np.uint8), 1).astype(np.uint16)
    is_start = vocabulary.is_boundary[codes[:-1] << 8 | codes[1:]]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
        starts, text_starts
    )


def _find_best_word_paths(vocabulary: Vocabulary, words: pa.Array) -> list[np.ndarray]:
    """Compute ``best_paths`` for all words, in batches small enough for each lattice to fit in the CPU cache."""
    batches = list(chunks(pc.binary_length(words).to_numpy(), LATTICE_BYTES)) or [
        slice(0)
    ]
    return [
        np.concatenate(arrays)
        for arrays in zip(
            *[Lattice(vocabulary, words[batch]).best_paths() for batch in batches]
        )
    ]


def encode(vocabulary: Vocabulary, n_best: int, texts: pa.Array) -> dict:
    """Return each text's best token ids and score, the next-best segmentations as edits, and a round-trip check.

    Only the ``n_best - 1`` words with the smallest margin over their second-best path can differ among a text's
    ``n_best`` paths: changing any other word ranks below that many single-word changes, so the search skips them.
    """
    words, offsets = _split_words(vocabulary, texts)
    word_ids = words.indices.to_numpy()
    path_lengths, path_ids, path_scores, margins = _find_best_word_paths(
        vocabulary, words.dictionary
    )
    ids = path_ids[
        spans(lengths_to_offsets(path_lengths)[word_ids], path_lengths[word_ids])
    ]
    token_offsets = lengths_to_offsets(path_lengths[word_ids])
    scores = np.bincount(
        offsets_to_segment_ids(offsets), path_scores[word_ids], len(texts)
    ).astype(float)

    candidate_positions = [
        start
        + np.sort(
            np.argsort(margins[word_ids[start:stop]], kind="stable")[: n_best - 1]
        )
        for start, stop in zip(offsets, offsets[1:])
    ]
    candidate_ids = np.unique(word_ids[np.concatenate(candidate_positions)])
    lattice = Lattice(vocabulary, words.dictionary.take(candidate_ids))

    def iter_alternatives(positions: np.ndarray, score: float) -> Iterator[dict]:
        best_path = [
            (start, end, ids[start:end].tolist())
            for start, end in token_offsets[positions[:, None] + (0, 1)].tolist()
        ]
        for loss, path in islice(
            lattice.backward_a_star(
                np.searchsorted(candidate_ids, word_ids[positions])
            ),
            1,
            n_best,
        ):
            edits = [
                (start, end, alt_ids)
                for (start, end, best_ids), alt_ids in zip(best_path, path)
                if alt_ids != best_ids
            ]
            yield {"score": score - loss, "edits": edits}

    token_ids = to_list_array(np.diff(token_offsets[offsets]), ids)
    return {
        "token_ids": token_ids,
        "score": scores,
        "alternatives": [
            list(iter_alternatives(positions, score))
            for positions, score in zip(candidate_positions, scores.tolist())
        ],
        "round_trip": pc.equal(vocabulary.decode(token_ids), as_bytes(texts)),
    }


def decode(vocabulary: Vocabulary, token_ids: pa.ListArray) -> dict:
    return {
        "text": [
            text.decode(errors="replace")
            for text in vocabulary.decode(token_ids).to_pylist()
        ]
    }
