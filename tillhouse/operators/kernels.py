"""Executor-side path compression for connected components, run on a bounded number of edges at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compress_paths(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Process `(node, root)` edges in chunks of `limit`, linking each node to the smallest in its local component."""
    buffer = np.empty((2, 0), dtype=np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        while buffer.shape[1] >= limit:
            yield _to_star_edges(buffer[:, :limit])
            buffer = buffer[:, limit:]
    if buffer.size:
        yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    left, right = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})
