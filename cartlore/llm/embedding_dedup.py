"""Near-duplicate vector detection by epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with high cosine similarity lie within a distance epsilon, and projection never
increases that distance. Vectors are sorted by their cell in an epsilon-wide grid over the leading
principal axes. Intervals of this order are joined recursively, first by Spark down to block level
and then within tasks. Interval pairs whose bounding boxes are more than epsilon apart are pruned.

The result is exact. The cost is near linear when most variance lies along a few axes, and
quadratic when it is spread evenly over many, because no interval pairs can then be pruned.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.llm.columns import make_chunked_udf
from cartlore.llm.kernels.grid import (
    join_intervals,
    moments,
    project,
    cosine_to_epsilon,
)
from cartlore.llm.links import (
    LINK_COUNT_SCHEMA,
    compare_in_tiles,
    with_duplicate_clusters,
)
from cartlore.plans.limits import get_shuffle_partitions
from cartlore.plans.materialize import checkpoint, union_all
from cartlore.plans.ordering import with_position
from cartlore.plans.sizing import prepare_lookup_table, measured

# Number of subintervals that Spark splits an interval of blocks into at each recursion level.
FAN_OUT = 8


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    n_axes: int = 8,
    block_vectors: int = 8192,
) -> DataFrame:
    """Return ``[vec_id, n_links, component_id, kept]`` for each ``[vec_id, embedding]`` row.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at
    least ``min_cosine``. Null, empty and zero vectors, and those with a null or non-finite
    element, are never linked. ``n_links`` counts the other directly linked rows, including
    duplicate rows. ``component_id`` is the smallest id in the connected component, and that
    vector is marked ``kept``; a null id is kept only if the component has no other id. Other
    columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1 or min(n_axes, block_vectors) < 1:
        raise ValueError(
            "min_cosine must be in [-1, 1], and n_axes and block_vectors positive"
        )
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0") for salt in (0, 1)
    )
    rows = vectors.select(
        "vec_id",
        vector.alias("vector"),
        F.when(is_valid, F.unhex(F.concat(*hashes))).alias("node"),
    )
    nodes = checkpoint(
        rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            F.first("vector").alias("vector"),
        )
    )
    dim_counts = nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    link_counts = [
        _grid_order_join(
            nodes.filter(F.size("vector") == dim), min_cosine, n_axes, block_vectors
        )
        for dim, _ in dim_counts
    ] or [vectors.sparkSession.createDataFrame([], LINK_COUNT_SCHEMA)]
    clustered = with_duplicate_clusters(
        rows.drop("vector"), "vec_id", nodes, union_all(link_counts)
    )
    is_kept = F.col("vec_id").eqNullSafe(F.col("class_id")).alias("kept")
    return clustered.select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"), is_kept
    )


def _grid_order_join(
    nodes: DataFrame, min_cosine: float, n_axes: int, block_size: int
) -> DataFrame:
    axes = _principal_axes(nodes, n_axes)
    epsilon = cosine_to_epsilon(min_cosine)
    points = nodes.withColumn(
        "point", make_chunked_udf(partial(project, axes), "array<double>")("vector")
    )
    cells = points.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / epsilon))
    )
    ordered = with_position(cells, ["cell", "point", "node"], "position")
    ordered = ordered.withColumn("block", F.expr(f"position div {block_size}"))
    pairs = find_candidate_block_pairs(ordered, axes.shape[1], epsilon)
    members = ordered.select("node", "copies", "vector", "position", "block")
    join_kernel = partial(join_intervals, axes, min_cosine)
    return compare_in_tiles(
        members.join(prepare_lookup_table(pairs), "block"), join_kernel, "position"
    )


def _principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as matrix columns."""
    partial_moments = nodes.select("vector").mapInArrow(
        moments, "cell long, total double"
    )
    totals = (
        partial_moments.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    gram = totals["total"].to_numpy().reshape(round(len(totals) ** 0.5), -1)
    sums, count = gram[-1, :-1], gram[-1, -1]
    eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] - np.outer(sums, sums) / count
    ).eigenvectors
    return np.ascontiguousarray(eigenvectors[:, ::-1][:, :n_axes])


def find_candidate_block_pairs(
    points: DataFrame, n_axes: int, reach: float
) -> DataFrame:
    """Find pairs of blocks whose bounding boxes are at most ``reach`` apart.

    Takes ``[block, point]`` rows and returns ``[block, partner]`` pairs in both directions.
    """
    bounds = (
        F.array(*(F.min(F.col("low")[axis]) for axis in range(n_axes))).alias("low"),
        F.array(*(F.max(F.col("high")[axis]) for axis in range(n_axes))).alias("high"),
    )
    point_boxes = points.selectExpr("block", "point AS low", "point AS high")
    blocks = measured(point_boxes.groupBy("block").agg(*bounds))
    levels = [blocks.rows]
    while FAN_OUT ** len(levels) < blocks.n_rows:
        parent = F.expr(f"block div {FAN_OUT}").alias("block")
        levels.append(levels[-1].groupBy(parent).agg(*bounds))
    gaps = (
        F.expr(
            f"greatest(0, low[{axis}] - far_high[{axis}], far_low[{axis}] - high[{axis}])"
        )
        for axis in range(n_axes)
    )
    within_epsilon = sum(gap * gap for gap in gaps) <= reach * reach
    pairs = points.sparkSession.range(1).selectExpr("id AS block", "id AS partner")
    for boxes in reversed(levels):
        boxes_by_key = {
            "block": boxes,
            "partner": boxes.toDF("partner", "far_low", "far_high"),
        }
        for join_key, side_boxes in boxes_by_key.items():
            children = F.sequence(
                F.col(join_key) * FAN_OUT, (F.col(join_key) + 1) * FAN_OUT - 1
            )
            pairs = pairs.withColumn(join_key, F.explode(children)).join(
                side_boxes, join_key
            )
        pairs = pairs.filter(within_epsilon).select("block", "partner")
        if boxes is not blocks.rows:
            pairs = pairs.repartition(get_shuffle_partitions(pairs), "block", "partner")
    return pairs
