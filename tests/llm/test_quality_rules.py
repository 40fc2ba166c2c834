import math
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from reelwise.llm import queries
from reelwise.llm.quality_rules import PSEUDO_COUNT, QualityRules, mark_trusted
from reelwise.llm.queries_sql import TEXT_METRICS_SQL
from tests.helpers import make_arrow_table, assert_rows_equal, make_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)


def _assert_metrics_match(result, table) -> None:
    expected = duckdb.connect().register("documents", table).sql(TEXT_METRICS_SQL)
    assert_rows_equal(result.select(*expected.columns), expected.fetchall())


def _ngrams(text: str) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


@pytest.mark.parametrize("max_broadcast_ids", [0, 10])
def test_log_ratio_matches_exact_ngram_counts(spark, max_broadcast_ids):
    texts = {
        1: "the cat sat on the mat, the end",
        2: "BUY!! now!! the cat!!",
        3: "a dog sat on the cat",
    }
    corpus = documents(spark, texts.items())
    trusted_ids = make_df(spark, [(1,), (1,), (None,), (8,)], "doc_id bigint")
    rules = QualityRules.fit(
        mark_trusted(corpus, trusted_ids, max_broadcast_ids), col("is_trusted")
    )
    raw_counts = Counter(ngram for text in texts.values() for ngram in _ngrams(text))
    target_counts = Counter(_ngrams(texts[1]))
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + PSEUDO_COUNT)
            / (scale * raw_counts[ngram] + PSEUDO_COUNT)
        )
        for ngram in raw_counts
    }
    expected = [
        (n, sum(map(log_ratios.get, _ngrams(text))) / len(_ngrams(text)))
        for n, text in texts.items()
    ]
    assert_rows_equal(rules.judge(corpus).select("doc_id", "log_ratio"), expected)


def test_handles_edge_case_rows_without_trusted_documents(spark):
    texts = [text for _, text in make_edge_case_rows()] + [
        "a a a a a a",
        "a b c d e",
        "a b c d e",
        "x\n\n \n \nx\nx\r\n<#>",
    ]
    corpus = with_clashing_columns(
        documents(spark, enumerate(texts)), "kept", "n_words"
    )
    result = QualityRules.fit(corpus, lit(None).cast("boolean")).judge(corpus)
    _assert_metrics_match(
        result, make_arrow_table(enumerate(texts), "doc_id bigint, text string")
    )
    assert result.filter("kept = base_failed OR log_ratio != 0").collect() == []
    assert_clashing_columns_preserved(result)


def test_handles_empty_table_and_duplicate_rows(spark):
    rules = QualityRules.fit(documents(spark, []), lit(True))
    assert rules.judge(documents(spark, [])).collect() == []
    result = rules.judge(documents(spark, make_edge_case_rows(50))).select(
        "doc_id", "text", "kept"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, text, len((text or "").split()) >= 10)
            for doc_id, text in make_edge_case_rows(50)
        ],
    )


def test_query_metrics_match_sql_and_verdicts_agree_with_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    _assert_metrics_match(result, pq.read_table(f"{data_dir}/documents.parquet"))
    verdicts = dict(result.filter("n_words >= 10").select("doc_id", "kept").collect())
    labels = [
        (doc_id, label)
        for doc_id, label in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if doc_id in verdicts
    ]
    assert sum(verdicts[doc_id] == label for doc_id, label in labels) > 0.95 * len(
        labels
    )
