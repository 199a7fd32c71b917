"""Exact top-k inner product search that avoids scoring every item for every query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.vectors import make_dot_product_ranker
from cartlore.plans.limits import BROADCAST_VALUES
from cartlore.plans.materialize import checkpoint
from cartlore.plans.ordering import top_k_per_group
from cartlore.plans.tasks import broadcast_table, releasing, build_task_schema

FIRST_BLOCK_ITEMS = 2_048


def norm(vector: str) -> Column:
    """Return the Euclidean norm of an array column."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")


def find_top_k_items(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Return ``[key, place, item, score]`` for each query's top ``k`` items by inner product.

    ``queries`` is ``[key, vector]`` and ``items`` is ``[item, vector]``. The ``[key, item]`` pairs
    in ``excluded`` are skipped. Items are broadcast in bounded blocks, in descending order of norm.
    A score is at most the product of the two norms, so a query terminates early once no remaining
    item can exceed its k-th score, which usually takes one block (Teflioudi et al., "LEMP: fast
    retrieval of large entries in a matrix product", 2015).
    """
    max_block_size = max(1, BROADCAST_VALUES.of(items) // (dimensions + 1))
    with_norms = remaining = checkpoint(
        items.select("item", "vector", norm("vector").alias("norm"))
    )
    schema = build_task_schema(
        queries.select("key"), items.select("item"), score="double"
    )
    top_k = None
    block_size = min(FIRST_BLOCK_ITEMS, max_block_size)
    while True:
        block = remaining.orderBy(F.desc("norm"), F.desc("item")).limit(block_size)
        broadcast_block = broadcast_table(block)
        if not len(broadcast_block.value):
            broadcast_block.destroy()
            break
        block_exclusions = excluded.join(
            F.broadcast(block.select("item")), "item", "left_semi"
        )
        excluded_by_key = block_exclusions.groupBy("key").agg(
            F.collect_set("item").alias("excluded")
        )
        scores = queries.join(excluded_by_key, "key", "left").mapInArrow(
            make_dot_product_ranker(broadcast_block, k), schema
        )
        if top_k is not None:
            scores = scores.unionByName(top_k.drop("place"))
        with releasing(broadcast_block):
            top_k = checkpoint(
                top_k_per_group(scores, ["key"], [F.desc("score"), "item"], k)
            )
            if len(broadcast_block.value) < block_size:
                break
            norm_bound, last_item = (
                broadcast_block.value[name][-1].as_py() for name in ("norm", "item")
            )
        kth_scores = top_k.filter(F.col("place") == k).select("key", "score")
        can_improve = F.col("score").isNull() | (
            F.col("score") < norm("vector") * norm_bound
        )
        queries = checkpoint(
            queries.join(kth_scores, "key", "left").filter(can_improve).drop("score")
        )
        if queries.isEmpty():
            break
        is_unscored_tie = (F.col("norm") == norm_bound) & (F.col("item") < last_item)
        remaining = with_norms.filter((F.col("norm") < norm_bound) | is_unscored_tie)
        block_size = min(8 * block_size, max_block_size)
    if top_k is None:
        top_k = queries.sparkSession.createDataFrame([], f"{schema}, place int")
    return top_k.select("key", "place", "item", "score")
