"""Secret detection using fixed patterns and a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO tag based on its shape, neighbouring tokens and file. It requires no labelled
data (see ``kernels.secret_examples``). Scanning reads each text once and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64

from reelwise.kernels.arrays import to_ragged_array
from reelwise.llm.frames import (
    with_kernel_columns,
    bounded_sample,
    apply_preserving_columns,
)
from reelwise.llm.kernels.chain import Chain
from reelwise.llm.kernels.secret_examples import WINDOW_TOKENS, training_windows
from reelwise.llm.kernels.secret_tags import FEATURE_SIZES, find_secrets
from reelwise.llm.spans import replace_spans

TRAINING_DOCUMENTS = 1_000
REDACTED = "<SECRET>"


def _kernel_inputs(file_kind: str | None) -> list[Column]:
    kind_hash = xxhash64(file_kind) if file_kind else lit(0).cast("bigint")
    return [make_valid_utf8("text").alias("text"), kind_hash.alias("file_kind")]


@dataclass(frozen=True)
class SecretScanner:
    """A fitted CRF secret tagger. ``file_kind`` names an optional feature column, such as source or file type."""

    chain: Chain
    file_kind: str | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        file_kind: str | None = None,
        max_documents: int = TRAINING_DOCUMENTS,
    ) -> "SecretScanner":
        """Train on up to ``max_documents`` texts, at most six windows each. With no examples, the CRF tags nothing."""
        sample = bounded_sample(
            documents.select(*_kernel_inputs(file_kind)), max_documents
        )
        schema = "windows array<struct<features: array<int>, tags: array<int>>>"
        examples = with_kernel_columns(
            sample, training_windows, schema, "text", "file_kind"
        ).selectExpr("inline(windows)")
        features, tags = (
            to_ragged_array(column)[1] for column in examples.toArrow().columns
        )
        features = features.reshape(-1, len(FEATURE_SIZES), WINDOW_TOKENS).transpose(
            1, 2, 0
        )
        return cls(
            Chain.fit(features, tags.reshape(-1, WINDOW_TOKENS).T, sum(FEATURE_SIZES)),
            file_kind,
        )

    def scan(self, documents: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Add ``secrets`` (kind, start, end; in code points, end exclusive) and ``n_tagged``, the CRF detection count.

        The patterns match values assigned to a password, secret, token or API key (``assign``), cloud access key ids
        (``access``) and long hexadecimal strings (``hex``). Pattern matches are always kept; CRF spans they do not
        cover are added as ``crf``. Spans are sorted by start, then by kind in the order listed here. Null and empty
        texts have no spans, and long texts are decoded as a single sequence. Rows are scanned independently,
        regardless of id. Empty input yields empty output. Existing columns with the output names are overwritten.

        An ``assign`` span covers only the value. With ``whole_matches``, it starts at the variable name instead.
        """
        schema = (
            "secrets array<struct<kind: string, start: int, end: int>>, n_tagged bigint"
        )
        kernel = partial(find_secrets, self.chain, whole_matches=whole_matches)
        return with_kernel_columns(
            documents, kernel, schema, *_kernel_inputs(self.file_kind)
        )

    def redact(self, documents: DataFrame, replacement: str = REDACTED) -> DataFrame:
        """Replace every detected secret in ``text`` with ``replacement``."""
        return apply_preserving_columns(
            documents,
            ["text", self.file_kind],
            lambda texts: replace_spans(self.scan(texts), "secrets", replacement),
        )
