import math
import random

import pytest

from reelwise.llm import queries
from reelwise.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)


def _brute_force(rows: list[tuple], min_run: int, line_chars: int = 100) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.split("\n") if text else []
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(non_blank_lines)):
            for stop in range(
                start + 1, min(start + min_run, len(non_blank_lines)) + 1
            ):
                indices, run = zip(*non_blank_lines[start:stop])
                if (
                    run in seen
                    and sum(math.ceil(len(line) / line_chars) for line in run)
                    >= min_run
                ):
                    removed.update(range(indices[0], indices[-1] + 1))
                seen.add(run)
        cleaned_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (doc_id, cleaned_text, len(lines), sorted(removed))
    return [results[row] for row in rows]


def test_removes_duplicate_runs_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\n\ny"),
        (3, "a\nb\nz"),
        (4, "b\nc\nd"),
    ]
    cleaned = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(cleaned, [rows[0], (2, "x\n\ny"), rows[2], (4, "")])


@pytest.mark.parametrize(("gram_lines", "window"), [(1, 1), (2, 2), (2, 4)])
def test_detects_all_duplicate_runs_of_guaranteed_length(spark, gram_lines, window):
    rng = random.Random(window)
    lines = [*"abcd", "", "two units", "three or more units"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 30))))
        for doc_id in range(120)
    ]
    cleaned = remove_repeated_lines(
        documents(spark, rows), gram_lines, window, line_chars=5
    )
    assert_rows_equal(
        cleaned, _brute_force(rows, gram_lines + window - 1, line_chars=5)
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (7, "same\n" * 60_000)]
    cleaned = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows), "n_lines")
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "removed_lines"),
        _brute_force(rows, 3),
    )
    assert_clashing_columns_preserved(cleaned)


def test_handles_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = _brute_force(read_table_rows(data_dir, "documents", "doc_id", "text"), 3)
    assert any(removed for *_, removed in expected)
    result = queries.deduplicated_lines(spark, data_dir)
    assert_rows_equal(
        result,
        [
            (doc_id, n_lines, len(removed), text)
            for doc_id, text, n_lines, removed in expected
        ],
    )
