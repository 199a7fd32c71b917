"""Solving for latent factors, and top-k inner product search over a block of item vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from cartlore.kernels.lists import flatten, parent_indices, matrix_to_list_array, whole

# Maximum number of scores held in memory at once.
CHUNK_SCORES = 1 << 22


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten(vectors)[1].to_numpy().astype(np.float64).reshape(len(vectors), -1)


def make_factor_solver(
    gram: list[float], rank: int, alpha: float, reg_param: float
) -> Callable:
    """Build the function that solves aggregated implicit ALS normal equations for factor vectors.

    Each row aggregates the fixed-side vectors of one user's or item's interactions: the upper
    triangle of their summed outer products, their sum, and their count. ``gram`` is the same
    triangle computed over all fixed-side vectors.
    """

    def solve(equations: pa.Array) -> pa.Array:
        outer_products, sums, counts = np.split(
            _to_matrix(equations), [len(gram), -1], axis=1
        )
        (rows, columns), lhs = np.triu_indices(rank), np.empty((len(sums), rank, rank))
        lhs[:, rows, columns] = lhs[:, columns, rows] = gram + alpha * outer_products
        lhs += reg_param * counts[:, :, None] * np.eye(rank)
        vectors = np.linalg.solve(lhs, (1 + alpha) * sums[:, :, None])
        return matrix_to_list_array(vectors[:, :, 0].astype(np.float32))

    return solve


def make_dot_product_ranker(item_block: Broadcast, k: int) -> Callable:
    """Build the partition function that selects each row's top ``k`` items by dot product.

    Maps ``[key, vector, excluded]`` to ``[key, item, score]``.
    """

    def rank_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = whole(item_block.value["item"])
        item_vectors = _to_matrix(item_block.value["vector"])
        step = max(1, CHUNK_SCORES // len(items))
        top_k = min(k, len(items))
        for batch in batches:
            for start in range(0, len(batch), step):
                chunk = batch.slice(start, step)
                scores = _to_matrix(chunk["vector"]) @ item_vectors.T
                lengths, excluded = flatten(chunk["excluded"])
                scores[
                    parent_indices(lengths),
                    pc.index_in(excluded, value_set=items).to_numpy(),
                ] = -np.inf
                columns = np.argpartition(scores, -top_k, axis=1)[:, -top_k:].ravel()
                rows = np.repeat(np.arange(len(chunk)), top_k)
                top_items = {
                    "key": chunk["key"].take(rows),
                    "item": items.take(columns),
                }
                top_items["score"] = scores[rows, columns]
                yield pa.record_batch(top_items).filter(
                    pa.array(np.isfinite(top_items["score"]))
                )

    return rank_items
