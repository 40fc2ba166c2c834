"""SentencePiece encoding with n-best segmentations, and decoding.

Forward Viterbi scores over the piece lattice provide an exact heuristic for a backward A* search, as in Kudo's subword
regularisation (2018). Only the pieces and scores are read from the model file. No shuffle is required.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size
from sentencepiece import SentencePieceProcessor

from reelwise.llm.frames import with_kernel_columns
from reelwise.llm.kernels import lattice
from reelwise.llm.kernels.lattice import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
N_BEST = 4
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Log-probability penalty (in nats) for each byte of an unknown character, relative to the rarest piece.
BYTE_PENALTY = 10.0
# Scores are rounded to multiples of this so that sums are exact and ties do not depend on summation order.
RESOLUTION = 2.0**-20
# Larger than the default chunk size, because each distinct word is segmented only once per chunk.
CHUNK_BYTES = 4 << 20


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. Integer BPE scores are only ranks, so convert them using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model, by default the one in ``TOKENIZER_DIR``.

    The model must have byte fallback. For a BPE model, the most likely path is a valid encoding but may differ from
    the one produced by applying the merge rules.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        n: model.id_to_piece(n).replace(SPACE_MARK, " ").encode()
        for n in ids
        if not any(f(n) for f in special_checks)
    }
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the model needs byte fallback")

    id_to_bytes = pieces | {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
    surfaces = pa.array(
        [
            id_to_bytes[n] if n in id_to_bytes else model.decode([n]).encode()
            for n in ids
        ],
        pa.large_binary(),
    )
    piece_scores = _log_probabilities(np.array([model.get_score(n) for n in pieces]))
    scores = np.full(len(ids), piece_scores.min() - BYTE_PENALTY)
    scores[list(pieces)] = piece_scores
    rounded_scores = np.round(scores / RESOLUTION) * RESOLUTION
    return Vocabulary(
        surfaces,
        rounded_scores,
        np.array(list(pieces), np.int32),
        np.array(byte_ids, np.int32),
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST
) -> DataFrame:
    """Add the ``n_best`` most likely segmentations of each full text, or all of them if there are fewer.

    ``token_ids`` and ``score`` hold the best segmentation. ``alternatives`` lists the rest in order, each as a
    ``score`` and ``edits`` (start, end, token_ids) that replace ranges of the best; ``nth_best_segmentation`` applies
    them. Ties are broken deterministically. ``round_trip`` indicates whether the best decodes to the original text.

    Encoding is lossless: texts are not normalised, and unknown characters fall back to bytes. Null and empty texts get
    no token ids and a score of 0. Rows are encoded independently, regardless of id, and empty input returns an empty
    result. Existing columns with the same names as the outputs are overwritten.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    edits_type = "array<struct<start: int, end: int, token_ids: array<int>>>"
    schema = f"token_ids array<int>, score double, alternatives array<struct<score: double, edits: {edits_type}>>"
    kernel = partial(lattice.encode, vocabulary, n_best)
    return with_kernel_columns(
        documents,
        kernel,
        f"{schema}, round_trip boolean",
        "text",
        chunk_bytes=CHUNK_BYTES,
    )


def nth_best_segmentation(rank: int) -> Column:
    """Return the token ids of the ``rank``-th best segmentation (1-based) in ``encode`` output, or null if absent."""
    if rank == 1:
        return col("token_ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["token_ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), col("token_ids"), apply_edit
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``text`` column.

    Null and empty arrays decode to an empty string, and control ids are skipped. Null and unknown ids decode to the
    model's unknown-token placeholder, and invalid UTF-8 bytes decode to U+FFFD.
    """
    return with_kernel_columns(
        encoded, partial(lattice.decode, vocabulary), "text string", token_ids
    )
