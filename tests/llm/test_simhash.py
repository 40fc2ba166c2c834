import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelwise.llm import queries
from reelwise.llm.kernels.bit_planes import find_pairs_within_radius
from reelwise.llm.simhash import (
    drop_near_duplicates,
    label_fingerprint_components,
    near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def _fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def _connected_components(values: set[int]) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for a, b in combinations(values, 2):
        if ((a ^ b) % 2**64).bit_count() <= 3 and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def _brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, _fingerprint(text)) for doc_id, text in rows]
    components = _connected_components({value for _, value in fingerprints})
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def _make_fingerprint_cluster(count: int, max_flips: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping random bits of one base fingerprint."""
    rng = random.Random(1)
    base = rng.getrandbits(64)
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, max_flips)))
        for _ in range(count)
    }
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    values = np.array(_make_fingerprint_cluster(150, 4) * 2).view(np.uint64)
    stops = np.where(np.arange(len(values)) < 200, 200, len(values))
    actual_pairs = {
        pair
        for left, right in find_pairs_within_radius(values, stops, radius)
        for pair in zip(left, right)
    }
    candidate_pairs = (
        (i, j) for i in range(len(values)) for j in range(i + 1, stops[i])
    )
    assert actual_pairs == {
        (i, j)
        for i, j in candidate_pairs
        if int(values[i] ^ values[j]).bit_count() <= radius
    }


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = _make_fingerprint_cluster(400, 5)
    labels = label_fingerprint_components(
        make_df(spark, [(value,) for value in values], "fingerprint bigint"),
        max_bucket=50,
    )
    components = {}
    for value, label in labels.collect():
        components.setdefault(label, set()).add(value)
    expected = {
        component
        for component in _connected_components(set(values)).values()
        if len(component) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_groups_near_duplicates_and_edge_case_rows(spark):
    original = generate_text(1, 3000)
    rows = [
        (5, original),
        (3, original + " more"),
        (4, original.replace("the", "THE")),
        (6, "two words"),
        *make_edge_case_rows(),
    ]
    groups = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows), "fingerprint")
    )
    expected = _brute_force(rows)
    assert [row[2] for row in expected[:4]] == [3, 3, 3, 6]
    assert_rows_equal(
        groups,
        [
            (doc_id, (value + 2**63) % 2**64 - 2**63, group)
            for doc_id, value, group in expected
        ],
    )


def test_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows(50)
    corpus = with_clashing_columns(documents(spark, rows), "fingerprint")
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [rows[index] for index in (0, 3, 4, 5, 6, 8, 9, 12)],
    )


def test_handles_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = _brute_force(read_table_rows(data_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected_hex)
