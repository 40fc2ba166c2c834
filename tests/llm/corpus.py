"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "ve", "ón", "ß", "ist", "or", "pe"]
COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = [
    "document",
    "key",
    "count",
    "bucket",
    "label",
    "first",
    "start",
    "words",
    "position",
    "weight",
    "a.b",
]


def generate_text(seed: int, num_words: int, words_per_line: int | None = None) -> str:
    """Generate random pseudo-words mixed with common words, in lines of ``words_per_line`` words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) + "."
        for start in range(0, num_words, step)
    )


def make_edge_case_rows(long_text_words: int = 120_000) -> list[tuple]:
    """Return rows covering null, empty, blank, very long and non-Latin texts, null and duplicate ids, and duplicate rows."""
    duplicate_text = generate_text(901, 80, 8)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\x0b"),
        (9004, "x"),
        (9005, "ÄÖ İK 日本語のテキスト 😀 a b\x00c ▁\x85 end\r\n"),
        (9006, generate_text(902, long_text_words, 12)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(903, 50, 8)),
        (None, generate_text(904, 60, 8)),
        (None, duplicate_text),
        (None, None),
        (-(2**62), "a" * 3000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert df.select(
        *[f"`{name}`" for name in CLASHING_COLUMNS]
    ).distinct().collect() == [("mine",) * len(CLASHING_COLUMNS)]


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
