"""Row-wise vector arithmetic on Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import matrix_to_list_array


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def paired_products(left: pa.Array, right: pa.Array) -> pa.Array:
    both_valid = pc.and_(left.is_valid(), right.is_valid())
    dot_products = np.einsum(
        "ij,ij->i",
        as_matrix(left.filter(both_valid)),
        as_matrix(right.filter(both_valid)),
    )
    return pc.replace_with_mask(
        pa.nulls(len(left), pa.float64()), both_valid, pa.array(dot_products)
    )


def unit_rows(vectors: pa.Array) -> pa.Array:
    matrix = as_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix_to_list_array(matrix / np.where(norms > 0, norms, 1))


def dense_rows(positions: pa.Array, values: pa.Array, widths: pa.Array) -> pa.Array:
    matrix = np.zeros((len(positions), widths[0].as_py()))
    matrix[
        positions.value_parent_indices().to_numpy(), positions.flatten().to_numpy()
    ] = values.flatten().to_numpy()
    return matrix_to_list_array(matrix)
