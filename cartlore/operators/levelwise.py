"""Level-wise frequent itemset mining.

Implements Apriori (Agrawal and Srikant, "Fast algorithms for mining association rules", 1994).
It takes one pass per itemset size, but never counts an itemset that has an infrequent subset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.counting import BasketStats
from cartlore.operators.lattice import (
    next_candidates,
    sibling_unions,
    singleton_itemsets,
)
from cartlore.plans.limits import SLICE_VALUES, get_task_slots
from cartlore.plans.materialize import (
    repartition_and_checkpoint,
    union_all,
    with_row_id,
)
from cartlore.plans.sizing import SizedFrame, prepare_lookup_table, measured


def mine_levelwise(
    stats: BasketStats,
    frequent: SizedFrame,
    size: int,
    max_size: int | None,
    count_candidates: Callable[[SizedFrame, int], DataFrame],
) -> DataFrame:
    """Extend the ``frequent`` itemsets of up to ``size`` items with all larger frequent itemsets.

    ``count_candidates`` takes candidates and their size, and returns ``[*by, items, freq]``.
    """
    levels = [frequent]
    # A candidate of k items needs k frequent subsets in the previous level.
    while size != max_size and levels[-1].n_rows > size:
        candidates = measured(_generate_candidates(levels[-1], size, stats.by))
        size = size + 1
        if not candidates.n_rows:
            break
        levels.append(measured(stats.keep_frequent(count_candidates(candidates, size))))
    return union_all(level.rows for level in levels)


def mine_by_joins(stats: BasketStats, max_size: int | None = None) -> DataFrame:
    """Mine frequent itemsets as ``[*by, items, freq]`` using only joins and aggregations.

    Each candidate is joined to the basket blocks that contain its last item. A bitwise AND of its
    items' bitmaps then finds all matching baskets in a block.
    """
    by = stats.by
    singletons = measured(
        stats.frequent_items.withColumn("items", F.array("item")).drop("item")
    )
    blocks = _build_bitmap_blocks(stats, singletons.rows).withColumn(
        "last", F.explode(F.map_keys("bits"))
    )

    def count_candidates(candidates: SizedFrame, size: int) -> DataFrame:
        keyed = candidates.for_join().withColumn("last", F.element_at("items", -1))
        intersection = " & ".join(f"bits[items[{index}]]" for index in range(size))
        freq = F.expr(f"sum(weight * bit_count({intersection})) AS freq")
        return blocks.join(keyed, [*by, "last"]).groupBy(*by, "items").agg(freq)

    return mine_levelwise(stats, singletons, 1, max_size, count_candidates)


def _generate_candidates(
    frequent: SizedFrame, size: int, by: Sequence[str]
) -> DataFrame:
    """Generate the next level's candidates from the frequent itemsets of ``size`` items."""
    level = frequent.rows.filter(F.size("items") == size)
    # A broadcast join leaves unions in the task that produced them, so they must fit there even
    # if all itemsets are siblings.
    max_values_per_task = frequent.n_rows * frequent.n_values / get_task_slots(level)
    broadcast = frequent.fits_broadcast and max_values_per_task <= SLICE_VALUES.of(
        level
    )
    # Pairs need no pruning: their only immediate subsets are the two they were built from.
    generate = sibling_unions if size == 1 else next_candidates
    return generate(level, by, broadcast)


def _build_bitmap_blocks(stats: BasketStats, singletons: DataFrame) -> DataFrame:
    """Pack baskets of equal weight into blocks of up to 64.

    Returns ``[*by, weight, bits]``, where ``bits`` maps each item to a 64-bit basket bitmap.
    """
    group_cols = [*stats.by, "weight"]
    # Without weights or scopes the sort key is constant, but Spark cannot see that through a cache.
    needs_sort = stats.by or stats.has_weights
    ordered = (
        stats.baskets.sortWithinPartitions(*group_cols) if needs_sort else stats.baskets
    )
    baskets = with_row_id(ordered, "basket")
    return repartition_and_checkpoint(
        baskets.withColumn("item", F.explode("items"))
        .join(
            prepare_lookup_table(singleton_itemsets(singletons)),
            [*stats.by, "item"],
            "left_semi",
        )
        .groupBy(*group_cols, F.expr("basket div 64 AS block"), "item")
        .agg(F.expr("bit_or(1L << int(basket % 64)) AS holders"))
        .groupBy(*group_cols, "block")
        .agg(F.expr("map_from_entries(collect_list(struct(item, holders))) AS bits"))
        .drop("block")
    )
