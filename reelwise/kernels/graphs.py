"""Connected components within a single bounded-size graph partition."""

import numpy as np
import pyarrow as pa

# Odd multiplier that permutes 64-bit ids (Fibonacci hashing: 2^64 divided by the golden ratio).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def local_roots(edges: pa.Table) -> pa.Table:
    """Return each ``node`` in the edge list (``a``, ``b``) with the root of its component as ``label``.

    Roots are chosen by hashed id, so that chains of consecutive ids contract as fast as any others
    when roots from several partitions are merged in later rounds.
    """
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, first_indices, node_indices = np.unique(
        endpoints.view(np.uint64) * HASH_MULTIPLIER,
        return_index=True,
        return_inverse=True,
    )
    nodes, parents, (left, right) = (
        endpoints[first_indices],
        np.arange(len(first_indices)),
        node_indices.reshape(2, -1),
    )
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        needs_merge = parents[left] != parents[right]
        left = parents[left[needs_merge]]
        right = parents[right[needs_merge]]
    return pa.table({"node": nodes, "label": nodes[parents]})
