"""Exact frequent itemset mining over a basket table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import item_set
from cartlore.functions.thresholds import DEFAULT_MIN_SUPPORT, validate_positive
from cartlore.operators.counting import BasketStats, census_of, merge_duplicate_baskets
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.levelwise import mine_levelwise, mine_by_joins
from cartlore.operators.shards import ShardGrid
from cartlore.operators.support import count_occurring
from cartlore.plans.limits import estimate_task_count
from cartlore.plans.materialize import checkpoint, repartition_and_checkpoint
from cartlore.plans.sizing import SizedFrame, measured

STRATEGIES = ("sharded", "join", "mllib")


def mine_itemsets(
    baskets: DataFrame | BasketStats,
    min_support: float = DEFAULT_MIN_SUPPORT,
    *,
    min_count: int = 1,
    max_size: int | None = None,
    by: Sequence[str] = (),
    strategy: str = "sharded",
    n_groups: int | None = None,
    cache_input: bool = True,
) -> DataFrame:
    """Eagerly mine and checkpoint frequent itemsets as ``[*by, items, freq, n_baskets]``.

    An itemset is frequent if it occurs in at least ``min_count`` baskets and in at least a
    ``min_support`` fraction of the scope's ``n_baskets``, which includes empty baskets.

    Args:
        baskets: rows with an ``items`` array and an optional integer ``weight``. Order, duplicates
            and nulls within an array are ignored, and a null array is an empty basket. To mine the
            same baskets repeatedly, pass their ``BasketStats`` to reuse the item counts.
        max_size: maximum number of items per itemset; unlimited by default.
        by: grouping columns. Each group (scope) is mined separately with its own threshold.
        strategy: "sharded" mines bounded shards with bitmaps. "join" counts level by level using
            only joins, and suits short itemsets. "mllib" is Spark's built-in FP-growth, included as
            a baseline; it supports neither weights nor scopes, and loads all baskets of a group
            into one task. All strategies return the same rows.
        n_groups: number of groups to split the search into; by default, enough to use every core.
        cache_input: disable when ``baskets`` is already cheap to read two or three times.
    """
    validate_positive("max_size", max_size)
    validate_positive("n_groups", n_groups)
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    has_stats = isinstance(baskets, BasketStats)
    has_weights = baskets.has_weights if has_stats else "weight" in baskets.columns
    if strategy == "mllib" and (by or has_weights):
        raise ValueError("the mllib strategy supports neither scopes nor weights")
    if has_stats:
        if list(by) != baskets.by:
            raise ValueError(
                f"by must be that of the census, {baskets.by}, not {list(by)}"
            )
        return mine_from_stats(
            baskets.at(min_support, min_count), max_size, strategy, n_groups
        )
    with census_of(baskets, min_support, min_count, by, cache_input) as stats:
        return mine_from_stats(stats, max_size, strategy, n_groups)


def mine_from_stats(
    stats: BasketStats,
    max_size: int | None = None,
    strategy: str = "sharded",
    n_groups: int | None = None,
) -> DataFrame:
    """Mine itemsets like ``mine_itemsets``, from precomputed stats that the caller can reuse."""
    if strategy == "sharded":
        itemsets = mine_with_dictionary(
            stats, ItemDictionary.of_frequent(stats), max_size, n_groups
        )
    elif strategy == "join":
        itemsets = mine_by_joins(stats, max_size)
    else:
        itemsets = _mine_with_mllib(stats, max_size, n_groups)
    return checkpoint(
        stats.scopes.attach(itemsets.select(*stats.by, "items", "freq"), "n_baskets")
    )


def mine_with_dictionary(
    stats: BasketStats,
    dictionary: ItemDictionary,
    max_size: int | None = None,
    n_groups: int | None = None,
) -> DataFrame:
    """Return ``[*by, items, freq]`` for the frequent itemsets over the items in ``dictionary``.

    Tries sharded mining first and falls back to level-wise mining if the slices abort.
    """
    grid = ShardGrid(stats, dictionary, n_groups)
    if (itemsets := grid.mine(max_size)) is not None:
        return itemsets

    @cache
    def get_merged_baskets() -> DataFrame:
        return repartition_and_checkpoint(
            merge_duplicate_baskets(dictionary.restrict(stats.baskets))
        )

    def count_candidates(candidates: SizedFrame, _: int) -> DataFrame:
        return count_occurring(get_merged_baskets(), candidates, stats.by)

    return mine_levelwise(
        stats, measured(grid.mine(max_size=2)), 2, max_size, count_candidates
    )


def _mine_with_mllib(
    stats: BasketStats, max_size: int | None, n_groups: int | None
) -> DataFrame:
    # Subtract 0.5 so that MLlib rounds the threshold up to exactly min_count.
    support = min(1.0, (stats.min_count - 0.5) / max(stats.n_baskets, 1))
    n_groups = n_groups or estimate_task_count(stats.baskets, stats.totals.n_values)
    sets = stats.baskets.select(item_set("items").alias("items"))
    model = FPGrowth(minSupport=support, numPartitions=n_groups).fit(sets)
    itemsets = model.freqItemsets.withColumn("items", F.sort_array("items"))
    return stats.keep_frequent(
        itemsets.filter(F.size("items") <= max_size) if max_size else itemsets
    )
