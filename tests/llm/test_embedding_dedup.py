import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlore.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from cartlore.llm.kernels import grid
from tests.llm.corpus import brute_force_components, with_clashing_columns
from tests.support.frames import make_frame, explain_plan, collect_rows

RNG = np.random.default_rng(1)
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 6,
    [1.0] * 5 + [None],
    [1.0] * 5 + [math.nan],
    [math.inf] * 6,
]
VECTORS = [
    *RNG.normal(size=(160, 6)).tolist(),
    *RNG.normal(1, 0.3, size=(50, 6)).tolist(),
    *[[1.0] * 6] * 100,
    *INVALID_VECTORS * 2,
    [1e200] * 6,
    [1e-200] * 6,
    # Lower-dimensional vectors with a cosine similarity of exactly 0.9.
    [9.0, 3.0, 3.0, 1.0],
    [2.0, 0.0, 0.0, 0.0],
]
ROWS = [*zip(RNG.permutation(len(VECTORS)).tolist(), VECTORS), (None, VECTORS[0])]
ROWS += [ROWS[1], (None, [5.0])]


def vector_frame(spark, rows):
    return with_clashing_columns(
        make_frame(spark, "vec_id long, embedding array<double>", rows)
    )


def is_cosine_similar(left, right):
    if any(
        vector is invalid for vector in (left, right) for invalid in INVALID_VECTORS
    ) or len(left) != len(right):
        return False
    left_norm = math.hypot(*left)
    right_norm = math.hypot(*right)
    return sum(x / left_norm * (y / right_norm) for x, y in zip(left, right)) >= 0.9


@pytest.mark.parametrize("block_vectors", [8192, 20], ids=["one block", "many blocks"])
def test_links_and_components_match_brute_force(spark, block_vectors):
    ids, vectors = zip(*ROWS)
    result_df = find_near_duplicate_vectors(
        vector_frame(spark, ROWS), block_vectors=block_vectors
    )
    expected = brute_force_components(
        ids, lambda a, b: is_cosine_similar(vectors[a], vectors[b])
    )
    assert collect_rows(result_df) == Counter(expected)


def test_prunes_distant_blocks_without_cross_join(spark):
    points = [(n // 2, [float(n), 0.0]) for n in range(200)]
    pairs_df = find_candidate_block_pairs(
        make_frame(spark, "block long, point array<double>", points), 2, reach=1.5
    )
    assert "NestedLoop" not in explain_plan(pairs_df)
    assert "Cartesian" not in explain_plan(pairs_df)
    neighbours = ((a, b) for a in range(100) for b in range(100) if abs(a - b) <= 1)
    assert collect_rows(pairs_df) == Counter(neighbours)


def test_prunes_distant_intervals_without_missing_links(monkeypatch):
    angles = np.sort(RNG.uniform(0, 6, 400))
    comparisons = []
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    tile = pa.table(
        {"vector": vectors.tolist(), "node": np.arange(400), "copies": [1] * 400}
    )
    original_add = grid.LinkAccumulator.add
    monkeypatch.setattr(
        grid.LinkAccumulator,
        "add",
        lambda *args: comparisons.append(original_add(*args)),
    )
    monkeypatch.setattr(grid, "LEAF_VECTORS", 13)
    link_stats = grid.join_intervals(np.eye(2), 0.9, tile, slice(0, 400), slice(0, 400))
    assert link_stats["n_links"].to_pylist() == list(
        (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    )
    assert len(comparisons) < 32 * 32 / 2 / 3


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no usable row"])
def test_handles_input_without_valid_vectors(spark, rows):
    result_df = find_near_duplicate_vectors(vector_frame(spark, rows))
    assert list(collect_rows(result_df)) == [(1, 0, 1, True)] * len(rows)
