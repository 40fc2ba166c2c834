import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, when

from reelwise.llm import queries
from reelwise.llm.sharding import assign_shards, write_shards
from reelwise.operators import skew
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)


def _get_shard_sizes(rows: list) -> list[int]:
    """Assert that shard and slot numbers are contiguous from zero, then return the size of each shard."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_splits_square_grid_into_quadrants_of_target_size(spark):
    rows = [(8 * x + y, f"{x}{y}..", x, 1000.0 * y) for x in range(8) for y in range(8)]
    grid = make_df(spark, rows, "doc_id bigint, text string, x int, y double")
    sharded = assign_shards(grid, ["x", "y"], target_bytes=320).collect()
    assert _get_shard_sizes(sharded) == [320] * 4
    assert all(row.shard == 2 * (row.x >= 4) + (row.y >= 4000) for row in sharded)


def test_splits_skewed_source_and_group_but_colocates_small_groups(spark):
    rows = [
        (n, "copy" if n % 3 == 0 else f"{n // 6:04d}", "hot" if n % 7 else f"s{n % 5}")
        for n in range(3000)
    ]
    corpus = make_df(spark, rows, "doc_id bigint, text string, source string")
    sharded = assign_shards(corpus, ["source"], shards=7).collect()
    sizes = _get_shard_sizes(sharded)
    assert len(sizes) == 7 and max(sizes) < 1.15 * sum(sizes) / 7
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded}
    )
    assert {text for text, num_shards in shards_per_text.items() if num_shards > 1} == {
        "copy"
    }


@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_balances_identical_rows_with_duplicate_or_null_ids(
    spark, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    rows = (
        [(None, None)] * 1200
        + [(7, "copy")] * 1000
        + [(n, f"{n:04d}") for n in range(500)]
    )
    sharded = assign_shards(
        documents(spark, rows).repartition(3), [length("text")], shards=4
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    sizes = _get_shard_sizes(sharded)
    assert len(sizes) == 4 and max(sizes) < 1.05 * sum(sizes) / 4


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = make_edge_case_rows()
    corpus = with_clashing_columns(documents(spark, rows), "size", "shard", "slot")
    non_finite_key = when(col("doc_id") == 9002, float("nan")).when(
        col("doc_id") == 9003, float("inf")
    )
    sharded = assign_shards(corpus, [non_finite_key, "text", "doc_id"], shards=3)
    assert len(_get_shard_sizes(sharded.collect())) == 3
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        stored.select("doc_id", "text", "size"),
        [(*row, len((row[1] or "").encode()) + 16) for row in rows],
    )
    assert_clashing_columns_preserved(stored)


def test_handles_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), ["doc_id"], shards=2).collect() == []
    sharded = assign_shards(
        documents(spark, [(1, "a"), (2, "b")]), ["doc_id"], shards=4
    )
    assert _get_shard_sizes(sharded.collect()) == [17, 17]


def test_query_produces_forty_balanced_shards(spark, data_dir):
    result = queries.balanced_shards(spark, data_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted((*row[:4], row.grown_shard) for row in result) == expected
    sizes = _get_shard_sizes(result)
    assert len(sizes) == 40
    assert all(
        abs(size - sum(sizes) / 40) <= max(row.size for row in result) for size in sizes
    )
