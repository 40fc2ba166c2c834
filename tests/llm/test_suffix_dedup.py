import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.kernels.suffixes import multikey_ranks
from reelwise.llm.kernels.texts import byte_tokens
from reelwise.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def _brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    def get_sliding_windows(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]

    counts = Counter(window for _, text in rows for window in get_sliding_windows(text))
    results = []
    for doc_id, text in rows:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(get_sliding_windows(text)):
            if counts[window] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                text,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def test_multikey_quicksort_ranks_match_sorted_suffixes():
    data = bytes(random.Random(0).choices(b"\x00a\xff", weights=[1, 30, 1], k=700))
    suffixes = [data[start : start + 21] for start in range(680)]
    ranks = multikey_ranks(
        byte_tokens(data), np.arange(680), 21, np.zeros(680, np.int64)
    )
    assert ranks.tolist() == [sorted(suffixes).index(suffix) for suffix in suffixes]


def test_handles_min_length_boundary_and_edge_case_rows(spark):
    passage = re.sub("[^a-z ]", "", generate_text(1, 200))
    rows = [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D"),
        (3, f"E{passage[300:499]}F"),
        (4, passage[300:499]),
    ]
    rows += [
        (5, "é" * 100),
        (6, "ö" * 101),
        (7, generate_text(902, 120_000, 12)[100_000:150_000]),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_strings(
        with_clashing_columns(documents(spark, rows), "kept_bytes")
    )
    expected = _brute_force(rows, 200)
    assert [row[2] for row in expected[:6]] == [
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [],
        [(0, 202)],
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "removed_spans", "kept_bytes"), expected
    )
    assert_clashing_columns_preserved(result)


@pytest.mark.parametrize(("min_bytes", "bucket_suffixes"), [(200, 150), (45, 1000)])
def test_detects_duplicates_when_prefixes_span_multiple_buckets(
    spark, min_bytes, bucket_suffixes
):
    rng = random.Random(min_bytes)
    passage = generate_text(2, 45)
    rows = [
        (
            n,
            generate_text(n, 8)
            + passage[rng.randrange(60) : -rng.randrange(1, 90)]
            + generate_text(-n, 6),
        )
        for n in range(250)
    ]
    rows += [
        (n, "".join(rng.choices("ab", weights=[40, 1], k=300))) for n in range(250, 280)
    ]
    result = remove_repeated_strings(documents(spark, rows), min_bytes, bucket_suffixes)
    assert_rows_equal(result, _brute_force(rows, min_bytes))


def test_handles_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in _brute_force(
            read_table_rows(data_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert_rows_equal(queries.repeated_strings(spark, data_dir), expected)
