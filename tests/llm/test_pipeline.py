import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelwise.llm import pieces
from tests.helpers import make_arrow_table, assert_rows_equal, make_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
GOOD_DOCS = {n: generate_text(n, 30 + 9 * n, 15) for n in range(60)} | {
    60: generate_text(60, 3000)
}
# Synthetic low-quality documents and a leaked benchmark question.
JUNK_DOCS = {
    n: generate_text(n, 80).upper().replace(" ", "!! ") for n in range(100, 130)
}
QUESTION = generate_text(500, 25)
INJECTED_DOCS = {
    200: GOOD_DOCS[10],
    201: generate_text(201, 40) + "\n" + GOOD_DOCS[11],
    202: GOOD_DOCS[60] + " kalo",
    203: generate_text(203, 60) + " " + QUESTION,
}


def _make_rows(texts) -> list[tuple]:
    return [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in GOOD_DOCS)) for doc_id in GOOD_DOCS | JUNK_DOCS]
    pq.write_table(
        make_arrow_table(
            _make_rows((GOOD_DOCS | JUNK_DOCS | INJECTED_DOCS).items()), SCHEMA
        ),
        directory / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int"),
        directory / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_pipeline_drops_expected_documents_per_stage_and_encodes_output(
    spark, corpus_dir, tmp_path
):
    encoded = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    remaining_ids = set(GOOD_DOCS | JUNK_DOCS | INJECTED_DOCS)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES,
        [set(JUNK_DOCS), {200}, {202}, {203}, set()],
        strict=True,
    ):
        remaining_ids -= removed_ids
        assert sorted(pq.read_table(tmp_path / name)["doc_id"].to_pylist()) == sorted(
            remaining_ids
        ), name
    decoded = pieces.decode(encoded, pieces.load_vocabulary())
    expected = _make_rows((GOOD_DOCS | {201: generate_text(201, 40)}).items())
    assert_rows_equal(
        decoded.select("doc_id", "text", "lang", "source", "n_chars"), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, corpus_dir, name, stage):
    corpus = with_clashing_columns(
        make_df(spark, _make_rows(make_edge_case_rows()), SCHEMA),
        "score",
        "predicted",
        "n_lines",
        "n_words",
    )
    result = stage(spark, corpus, corpus_dir)
    assert_clashing_columns_preserved(result)
    assert result.dtypes == corpus.dtypes or name == "sentencepiece"
    assert stage(spark, make_df(spark, [], SCHEMA), corpus_dir).collect() == []
