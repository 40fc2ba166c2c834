"""Double-precision vector arithmetic on array columns.

Spark interprets its array functions element by element. Arrow UDFs are several times faster at the
vector dimensions used here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from reelwise.kernels.vectors import dense_rows, paired_products, unit_rows


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null."""
    return arrow_udf(paired_products, "double")(left, right)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are returned unchanged."""
    return arrow_udf(unit_rows, "array<double>")(vector)


def sparse_to_dense(indices: Column | str, values: Column | str, size: int) -> Column:
    """Convert parallel ``indices`` and ``values`` arrays to a dense vector with ``size`` elements."""
    return arrow_udf(dense_rows, "array<double>")(indices, values, lit(size))
