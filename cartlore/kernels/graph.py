"""Local connected components over the edges of one partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import coalesce_batches, factorize, whole

# Number of edges to buffer before processing a chunk.
CHUNK_EDGES = 1 << 22


def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each chunk's ``[high, low]`` edges to point at their component's smallest node."""
    for edges in coalesce_batches(batches, len, CHUNK_EDGES):
        nodes, endpoints = factorize(
            pa.concat_arrays([whole(edges["high"]), whole(edges["low"])])
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
        )
