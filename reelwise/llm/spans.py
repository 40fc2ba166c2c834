"""Character span replacement in document text."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from reelwise.llm.frames import with_kernel_columns
from reelwise.llm.kernels.cutting import replace_characters


def replace_spans(
    documents: DataFrame, spans: Column | str, replacement: str
) -> DataFrame:
    """Replace each span of ``text`` (``start`` to exclusive ``end``, in code points) with ``replacement``.

    Overlapping or adjacent spans are merged before replacement. Null texts remain null.
    """
    kernel = partial(replace_characters, replacement)
    return with_kernel_columns(
        documents, kernel, "text string", make_valid_utf8("text"), spans
    )
