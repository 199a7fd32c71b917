"""Shared helpers for similarity joins: tiled block comparison and duplicate clustering.

Identical rows are deduplicated into one node with a ``copies`` count. Nodes are partitioned into
blocks of bounded size, and a tile compares one block with itself or with one other block. Each pair
of nodes is thus compared in at most one tile, and a large group of similar rows is spread across
many tasks. A tile returns one row per linked node, never the individual pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.components import connected_components
from cartlore.plans.materialize import checkpoint
from cartlore.plans.sizing import prepare_lookup_table

LINK_COUNT_SCHEMA = "node binary, relative binary, n_links long"


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.Table, slice, slice], pa.Table],
    order: str = "node",
) -> DataFrame:
    """Group rows into tiles by ``block`` and ``partner`` and return ``LINK_COUNT_SCHEMA`` rows.

    ``compare`` receives a tile's rows, sorted by block and ``order``, and the two row ranges to
    compare. The ranges are equal when a block is compared with itself.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), (order, "ascending")])
        blocks = tile["block"].to_numpy()
        left = slice(0, int((blocks == blocks[0]).sum()))
        right = slice(int((blocks < blocks[-1]).sum()), len(tile))
        return compare(tile, left, right)

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        members.withColumns(tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, LINK_COUNT_SCHEMA)
    )


def with_duplicate_clusters(
    df: DataFrame, id_col: str, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``component`` to ``df``, joining on ``node``.

    ``nodes`` has ``[node, copies, first_id]``. ``class_id`` is the smallest id in a cluster. If ids
    are not unique, only ``component`` distinguishes clusters; it is null for rows without links.
    """
    link_counts = checkpoint(link_counts)
    degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("outside"))
    linked_nodes = degrees.join(
        connected_components(link_counts.select("node", "relative")), "node"
    )
    duplicate_nodes = nodes.join(
        prepare_lookup_table(linked_nodes), "node", "left"
    ).select(
        "node",
        "first_id",
        F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"),
    )
    duplicate_nodes = checkpoint(duplicate_nodes.filter("n_links > 0"))
    cluster_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    clusters = duplicate_nodes.join(
        prepare_lookup_table(cluster_ids), "component"
    ).drop("first_id")
    return df.join(prepare_lookup_table(clusters), "node", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", id_col),
        }
    )
