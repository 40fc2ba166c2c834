import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reelwise.llm import queries
from reelwise.llm.kernels.factorization import (
    NUM_FEATURES,
    Machine,
    SparseRows,
    extract_features,
)
from reelwise.llm.quality_classifier import QualityClassifier
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def _make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = Machine(
        np.array([0.3]),
        rng.normal(0, 0.2, NUM_FEATURES),
        rng.normal(0, 0.2, (4, NUM_FEATURES)),
    )
    rows = extract_features(pa.array([generate_text(1, 30)]), pa.array([[7, -9]]))
    entries = list(zip(rows.features, rows.values.astype(float)))
    margin = 0.3 + sum(model.weights[feature] * value for feature, value in entries)
    margin += sum(
        model.factors[:, a] @ model.factors[:, b] * x * y
        for (a, x), (b, y) in combinations(entries, 2)
    )
    assert model.probabilities(rows) == pytest.approx([1 / (1 + np.exp(-margin))])


def test_learns_pairwise_feature_interactions():
    rows = SparseRows(
        np.arange(0, 10, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    labels = np.array([1, 0, 0, 1])
    assert Machine.fit(rows, labels, rank=4).probabilities(rows) == pytest.approx(
        labels, abs=0.1
    )


def test_fit_is_independent_of_held_out_labels_and_partitioning(spark):
    corpus = documents(
        spark,
        [
            (n, generate_text(n, 40).upper() if n % 4 == 0 else generate_text(n, 40))
            for n in range(200)
        ],
    )
    labels = [(n, int(n % 4 != 0)) for n in range(200)]
    flipped_labels = [
        (n, 1 - label if _is_held_out(n) else label) for n, label in labels
    ]
    baseline = QualityClassifier.fit(
        corpus, _make_labels_df(spark, labels), max_labelled=100
    )
    refitted = QualityClassifier.fit(
        corpus.repartition(5),
        _make_labels_df(spark, flipped_labels[::-1]),
        max_labelled=100,
    )
    assert np.array_equal(baseline.machine.factors, refitted.machine.factors)
    assert (
        sorted(baseline.classify(corpus).select("doc_id", "predicted").collect())
        == labels
    )


def test_handles_edge_case_rows_and_labels(spark):
    corpus = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "score", "quality", "metadata"
    )
    labels = _make_labels_df(
        spark,
        [(n, n % 2) for n in range(9001, 9009)]
        + [(9007, 0), (None, 1), (9004, None), (9006, 7)],
    )
    scored = QualityClassifier.fit(corpus, labels, [lit(None).cast("string")]).classify(
        corpus
    )
    rows = scored.select("text", "score").collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len(set(rows)) == len({row.text for row in rows})
    assert_clashing_columns_preserved(scored)


def test_predicts_positive_when_fitted_without_labels(spark):
    classifier = QualityClassifier.fit(documents(spark, []), _make_labels_df(spark, []))
    assert classifier.classify(documents(spark, [])).collect() == []
    assert classifier.classify(documents(spark, [(1, None)])).collect() == [
        (1, None, 0.5, 1)
    ]


def test_query_predicts_held_out_labels(spark, data_dir):
    result = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == _is_held_out(n) and row.predicted == (row.score >= 0.3)
        for n, row in result.items()
    )
    held_out = [
        (n, label)
        for n, label in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if _is_held_out(n)
    ]
    assert sum(result[n].predicted == label for n, label in held_out) > 0.95 * len(
        held_out
    )
