import hashlib
import re

import pytest

from reelwise.llm import queries
from reelwise.llm.decontamination import decontaminate, mark_contamination
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

QUESTION = "Which river flows through the old town before it reaches the sea?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION + " Name it."),
    (2, "Short ÉTÉ item"),
    (3, "?!"),
    (4, None),
    (None, "an item without any id"),
    (5, generate_text(5, 300)),
]
ROWS = [
    (1, f"Été: {QUESTION.upper().replace(' ', ' -_ ')} 😀 Fin"),
    (2, "Which river flows through the old town before it"),
    (3, "reaches the sea. short ÉTÉ item; short été item, Short"),
    (4, "ÉTÉ item: an item without any id"),
    (5, generate_text(6, 30) + " " + generate_text(5, 300)[400:900]),
]


def _tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = _tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        results.append((doc_id, len(words), sorted(hits), sorted(matched_ids)))
    return results


def _make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 15_000])
def test_mark_contamination_matches_brute_force_across_broadcast_limits(
    spark, max_broadcast_bytes
):
    rows = ROWS + make_edge_case_rows()
    corpus = with_clashing_columns(documents(spark, rows), "n_words", "item_ids")
    marked = mark_contamination(
        corpus,
        _make_benchmark_df(spark, BENCHMARK_ITEMS),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_rows_equal(
        marked.select("doc_id", "n_words", "hit_words", "item_ids"),
        _brute_force(rows, BENCHMARK_ITEMS),
    )


def test_removes_spans_by_code_point_offset(spark):
    cleaned = decontaminate(
        documents(spark, [*ROWS[:3], (7, None)]),
        _make_benchmark_df(spark, BENCHMARK_ITEMS),
        remove="spans",
    )
    assert_rows_equal(
        cleaned,
        [
            (1, "Été: ? 😀 Fin"),
            ROWS[1],
            (3, "reaches the sea. ; short été item, Short"),
            (7, None),
        ],
    )


def test_dropping_contaminated_documents_preserves_other_rows_and_columns(spark):
    corpus = with_clashing_columns(
        documents(spark, ROWS + make_edge_case_rows(50)), "hit_words"
    )
    cleaned = decontaminate(corpus, _make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert cleaned.columns == corpus.columns
    assert_rows_equal(
        cleaned, [row for row in corpus.collect() if row.doc_id not in (1, 3, 4, 5)]
    )


def test_handles_empty_tables(spark):
    assert (
        mark_contamination(
            documents(spark, []), _make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert_rows_equal(
        decontaminate(documents(spark, ROWS), _make_benchmark_df(spark, [])), ROWS
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, matched_ids in _brute_force(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)
