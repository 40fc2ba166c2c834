"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, isnull, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.llm.kernels.texts import CHUNK_BYTES, apply_in_chunks

# Oversample by this factor before applying the limit, so that a sample is rarely smaller than requested.
OVERSAMPLING_FACTOR = 1.2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def apply_preserving_columns(
    df: DataFrame,
    visible_columns: list[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which may drop rows or modify ``visible_columns``, and return exactly the input columns."""
    aliases = [
        name if name in visible_columns else temp_column_name() for name in df.columns
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return F.transform(array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Return the document join and sort key: the id (nulls last), then a text hash to distinguish duplicate ids."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_kernel_columns(
    df: DataFrame,
    kernel: Callable[..., dict],
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by running ``kernel`` on Arrow arrays of the ``inputs``.

    Only the inputs are serialized to Python. Each kernel call receives about ``chunk_bytes`` of the first input,
    or a single larger value, so its memory usage is independent of batch and partition size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from apply_in_chunks(
                kernel, batch.flatten(), arrow_schema, chunk_bytes
            )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    kernel_udf = arrow_udf(run_kernel, spark_schema).asNondeterministic()
    columns = [col(column) if isinstance(column, str) else column for column in inputs]
    input_struct = struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(columns)]
    )
    result_column = temp_column_name()
    result_df = df.withColumn(result_column, kernel_udf(input_struct))
    return result_df.withColumns(
        {name: col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def join_by_document_key(
    documents: DataFrame, values_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``values_df`` (``document_key``, value), adding the value as ``output_column``, or null if unmatched.

    Uses a shuffle hash join to avoid sorting the document texts.
    """
    join_key = temp_column_name()
    lookup_df = values_df.toDF(join_key, output_column).hint("shuffle_hash")
    return documents.join(lookup_df, document_key() == col(join_key), "left").drop(
        join_key
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing their values, so the result is independent of partitioning."""
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.where(sample_key <= OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
