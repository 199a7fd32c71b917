"""Kernels for PCA projection and the recursive join of two intervals of grid-ordered vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import matrix_to_list_array, whole
from cartlore.llm.kernels.links import LinkAccumulator

# Intervals with at most this many vectors are compared with a single matrix product.
LEAF_VECTORS = 512
# Tolerance that exceeds the double-precision rounding error of a squared distance.
SLACK = 1e-9


def cosine_to_epsilon(min_cosine: float) -> float:
    """Return the maximum distance between unit vectors with cosine similarity >= ``min_cosine``."""
    return (2 - 2 * min_cosine + SLACK) ** 0.5


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows, np.linalg.norm(rows, axis=1, keepdims=True)


def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a task's unit vectors, each augmented with a trailing 1.

    Yields the flattened matrix as ``[cell, total]`` rows.
    """
    totals = None
    for batch in batches:
        augmented = np.column_stack(
            [np.divide(*_scale_vectors(batch[0])), np.ones(len(batch))]
        )
        totals = augmented.T @ augmented + (0 if totals is None else totals)
    if totals is not None:
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})


def project(axes: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Normalize the vectors and project them onto the columns of ``axes``."""
    return matrix_to_list_array(np.divide(*_scale_vectors(vectors)) @ axes)


def join_intervals(
    axes: np.ndarray, min_cosine: float, tile: pa.Table, left: slice, right: slice
) -> pa.Table:
    """Count the links between two intervals, bisecting them and pruning pairs beyond epsilon."""
    rows, norms = _scale_vectors(whole(tile["vector"]))
    points = rows @ axes / norms
    unit_f32 = (rows / norms).astype(np.float32)
    prefilter_threshold = min_cosine - (rows.shape[1] + 4) * np.finfo(np.float32).eps
    links = LinkAccumulator(tile)
    stack = [(left, right)]

    @cache
    def get_bounds(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

    while stack:
        lhs, rhs = stack.pop()
        (lhs_min, lhs_max), (rhs_min, rhs_max) = get_bounds(
            lhs.start, lhs.stop
        ), get_bounds(rhs.start, rhs.stop)
        gaps = np.maximum(lhs_min - rhs_max, rhs_min - lhs_max).clip(0)
        if np.linalg.norm(gaps) > cosine_to_epsilon(min_cosine):
            continue
        child_pairs = [
            (a, b)
            for a in _split_interval(lhs)
            for b in _split_interval(rhs)
            if a.start <= b.start
        ]
        if len(child_pairs) > 1:
            stack += child_pairs
            continue
        is_candidate = unit_f32[lhs] @ unit_f32[rhs].T >= prefilter_threshold
        lhs_idx = lhs.start + np.flatnonzero(is_candidate.any(axis=1))
        rhs_idx = rhs.start + np.flatnonzero(is_candidate.any(axis=0))
        cosines = rows[lhs_idx] @ rows[rhs_idx].T / (norms[lhs_idx] * norms[rhs_idx].T)
        lhs_matches, rhs_matches = np.nonzero(
            (cosines >= min_cosine) & (lhs_idx[:, None] < rhs_idx)
        )
        links.add(lhs_idx[lhs_matches], rhs_idx[rhs_matches])
    return links.summary()


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
