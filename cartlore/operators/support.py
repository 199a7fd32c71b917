"""Support counting for a given list of itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import distinct_items
from cartlore.kernels.patterns import make_support_counter
from cartlore.operators.containment import containment_join, join_rare_patterns
from cartlore.operators.counting import with_weights
from cartlore.plans.materialize import checkpoint, union_all
from cartlore.plans.sizing import SizedFrame, measured
from cartlore.plans.tasks import releasing, build_task_schema


def count_support(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add an exact ``freq`` to each itemset: the total weight of the baskets containing it.

    Every basket contains the empty set. Itemsets are deduplicated for counting, and ``itemsets``
    is read twice.
    """
    join_keys = [*by, "items"]
    distinct_itemsets = measured(itemsets.select(*join_keys).distinct())
    count_fn = count_occurring if distinct_itemsets.fits_workers else _count_by_rarity
    return itemsets.join(
        count_fn(baskets, distinct_itemsets, by), join_keys, "left"
    ).fillna(0, ["freq"])


def count_occurring(
    baskets: DataFrame, itemsets: SizedFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``[*by, items, freq]`` for the itemsets that occur in at least one basket.

    ``itemsets`` must have distinct ``[*by, items]`` rows. If they fit in a few broadcasts, they are
    counted map-side and only partial counts are shuffled. Otherwise a containment join is used.
    """
    blocks = itemsets.broadcast_blocks()
    baskets = (
        with_weights(baskets, by)
        if len(blocks) == 1
        else checkpoint(with_weights(baskets, by))
    )
    if not blocks:
        return _count_by_join(baskets, itemsets, by)
    schema = build_task_schema(itemsets.rows, freq="long")
    partial_counts = (
        baskets.mapInArrow(make_support_counter(block, list(by)), schema)
        for block in blocks
    )
    with releasing(*blocks):
        return checkpoint(_sum_by_itemset(union_all(partial_counts), "freq", by))


def _count_by_rarity(
    baskets: DataFrame, itemsets: SizedFrame, by: Sequence[str]
) -> DataFrame:
    """Count itemsets containing a rare item by joining on that item; broadcast only the rest."""
    basket_sets = checkpoint(
        with_weights(baskets, by).withColumn("items", distinct_items("items"))
    )
    patterns = itemsets.rows.withColumnRenamed("items", "itemset")
    joined, common_patterns = join_rare_patterns(
        basket_sets, patterns, "itemset", by=by
    )
    rare_matches = joined.select(*by, F.col("itemset").alias("items"), "weight")
    remaining = measured(
        itemsets.rows.filter("size(items) = 0").union(common_patterns.rows)
    )
    return checkpoint(
        _sum_by_itemset(rare_matches, "weight", by).unionByName(
            count_occurring(basket_sets, remaining, by)
        )
    )


def _count_by_join(
    baskets: DataFrame, itemsets: SizedFrame, by: Sequence[str]
) -> DataFrame:
    patterns = itemsets.rows.withColumnRenamed("items", "itemset")
    matches = containment_join(baskets, patterns, "itemset", by=by).select(
        *by, "itemset", "weight"
    )
    total_weights = _sum_by_itemset(
        baskets.withColumn("items", F.slice("items", 1, 0)), "weight", by
    )
    empty_sets = itemsets.rows.filter("size(items) = 0").join(
        total_weights, [*by, "items"]
    )
    return _sum_by_itemset(
        matches.toDF(*by, "items", "weight"), "weight", by
    ).unionByName(empty_sets)


def _sum_by_itemset(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, "items").agg(F.sum(value_col).alias("freq"))
