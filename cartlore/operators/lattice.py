"""Itemset lattice operations: immediate subsets and candidate generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlore.plans.limits import get_task_slots


def singleton_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the single-item itemsets, with ``item`` in place of ``items``."""
    return (
        itemsets.filter("size(items) = 1")
        .withColumn("item", F.get("items", 0))
        .drop("items")
    )


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items to one row per ``member``, with the others in ``rest``.

    Spark estimates the size of itemsets from the source baskets, which can be many times smaller.
    The merge hint stops downstream joins from broadcasting either side based on that estimate.
    """
    return (
        itemsets.filter("size(items) > 1")
        .withColumn("member", F.explode("items"))
        .withColumn("rest", F.expr("array_remove(items, member)"))
        .hint("merge")
    )


def sibling_unions(
    itemsets: DataFrame, by: Sequence[str] = (), broadcast: bool = False
) -> DataFrame:
    """Return ``[*by, items]`` for unions of frequent itemsets that differ only in their last item.

    An itemset has at most one such sibling per frequent item, a number bounded by the support
    threshold regardless of the basket count. Set ``broadcast`` only if ``itemsets`` is known to be
    small. Otherwise siblings are joined on row number to avoid skew: single items are all siblings
    and would share one join key.
    """
    prefix_keys = [*by, "stem"]
    prefix = F.expr("slice(items, 1, size(items) - 1) AS stem")
    suffixes = itemsets.select(*by, prefix, F.element_at("items", -1).alias("high"))
    if broadcast:
        repartitioned = suffixes.repartition(
            get_task_slots(itemsets), *prefix_keys, "high"
        )
        low_suffixes = F.broadcast(repartitioned.withColumnRenamed("high", "low"))
        siblings = repartitioned.join(low_suffixes, prefix_keys).filter("low < high")
    else:
        row_number = F.row_number().over(
            Window.partitionBy(*prefix_keys).orderBy("high")
        )
        numbered = suffixes.withColumn("number", row_number)
        siblings = (
            numbered.filter("number > 1")
            .repartition(get_task_slots(itemsets), *prefix_keys, "number")
            .withColumn("number", F.expr("explode(sequence(1, number - 1))"))
            .join(
                numbered.withColumnRenamed("high", "low").hint("merge"),
                [*prefix_keys, "number"],
            )
        )
    return siblings.select(*by, F.concat("stem", F.array("low", "high")).alias("items"))


def next_candidates(
    itemsets: DataFrame, by: Sequence[str] = (), broadcast: bool = False
) -> DataFrame:
    """Return ``[*by, items]`` for the candidates whose immediate subsets are all in ``itemsets``.

    If ``itemsets`` is known to be small, set ``broadcast`` to avoid shuffling the subsets.
    """
    frequent = itemsets.select(*by, F.col("items").alias("rest"))
    return (
        leave_one_out(sibling_unions(itemsets, by, broadcast))
        .join(
            F.broadcast(frequent) if broadcast else frequent, [*by, "rest"], "left_semi"
        )
        .groupBy(*by, "items")
        .count()
        .filter("count = size(items)")
        .drop("count")
    )
