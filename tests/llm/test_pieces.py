import os

import pytest
from pyspark.sql.functions import array, array_compact
from sentencepiece import SentencePieceProcessor

from reelwise.llm import pieces, queries
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def _best_scores(vocabulary, text: str, n_best: int) -> list[float]:
    """Return the top segmentation scores from an n-best Viterbi search over the whole text."""
    scores = {
        vocabulary.surfaces[n].as_py().decode(): vocabulary.scores[n]
        for n in vocabulary.piece_ids
    }
    text, best = " " + text, [[0.0]]
    for character in text:
        scores.setdefault(
            character,
            sum(
                vocabulary.scores[vocabulary.byte_ids[byte]]
                for byte in character.encode()
            ),
        )
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 16, 0), end) if text[start:end] in scores
        ]
        candidates = [
            score + scores[text[start:end]] for start in starts for score in best[start]
        ]
        best.append(sorted(candidates, reverse=True)[:n_best])
    return best[-1]


def test_n_best_segmentations_are_optimal_distinct_and_lossless(
    spark, vocabulary, library
):
    texts = [
        "a",
        "the the the",
        "  Tokenisation\tof 日本語 😀  ",
        "aaaaaaaaaaaa",
        generate_text(1, 150, 12),
    ]
    segmentations = array_compact(
        array(*[pieces.nth_best_segmentation(rank) for rank in range(1, 8)])
    )
    for row in (
        pieces.encode(documents(spark, enumerate(texts)), vocabulary, 6)
        .withColumn("paths", segmentations)
        .collect()
    ):
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert (
            scores
            == _best_scores(vocabulary, row.text, 6)
            == [vocabulary.scores[ids].sum() for ids in row.paths]
        )
        assert len(set(map(tuple, row.paths))) == len(scores)
        assert {library.decode(ids) for ids in row.paths} == {row.text}


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = make_edge_case_rows()
    encoded = pieces.encode(
        with_clashing_columns(documents(spark, rows), "token_ids", "score"), vocabulary
    )
    decoded = pieces.decode(encoded.drop("text"), vocabulary)
    assert_rows_equal(
        decoded.select("doc_id", "text", "round_trip"),
        [(doc_id, text or "", True) for doc_id, text in rows],
    )
    assert_clashing_columns_preserved(decoded)


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0],
        [*hello_ids, None],
        [*hello_ids, -5],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded = pieces.decode(
        make_df(spark, enumerate(sequences), "n int, token_ids array<int>"), vocabulary
    )
    text_with_unk = library.decode([*hello_ids, 0])
    assert_rows_equal(
        decoded.select("n", "text"),
        enumerate(["", "", "hello", text_with_unk, text_with_unk, text_with_unk, "�"]),
    )


def test_handles_empty_table_and_null_text(spark, vocabulary):
    assert pieces.encode(documents(spark, []), vocabulary).collect() == []
    assert_rows_equal(
        pieces.encode(documents(spark, [(1, None)]), vocabulary),
        [(1, None, [], 0.0, [], True)],
    )


def test_query_round_trips_with_token_count_close_to_bpe(spark, data_dir, library):
    result = queries.piece_segmentations(spark, data_dir).collect()
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    assert {
        row.doc_id: library.decode(row.token_ids) for row in result if row.round_trip
    } == texts
    assert sum(row.n_tokens for row in result) < 1.05 * sum(
        map(len, library.encode(list(texts.values())))
    )
