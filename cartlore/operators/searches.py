"""Alternatives to mining at one fixed threshold: per-anchor, top-k and sample-based mining."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.thresholds import validate_positive, validate_fraction
from cartlore.operators.counting import (
    BasketStats,
    census_of,
    merge_duplicate_baskets,
    with_weights,
)
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.mining import (
    mine_with_dictionary,
    mine_from_stats,
    mine_itemsets,
)
from cartlore.plans.materialize import checkpoint, repartition_and_checkpoint
from cartlore.plans.ordering import with_rank
from cartlore.plans.sizing import prepare_lookup_table, measured

# The top-k search is seeded with roughly this factor times k triples of the most frequent items.
SEED_CANDIDATE_FACTOR = 20
# Oversample by this factor so that resampling is rarely needed.
OVERSAMPLING_FACTOR = 1.05


def build_conditional_bases(baskets: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``[anchor, items, weight]``: each anchor item's baskets, with the anchor removed."""
    return (
        with_weights(baskets)
        .withColumn("anchor", F.explode("items"))
        .join(
            prepare_lookup_table(anchors.select(F.col("item").alias("anchor"))),
            "anchor",
            "left_semi",
        )
        .select(
            "anchor", F.array_remove("items", F.col("anchor")).alias("items"), "weight"
        )
    )


def mine_conditional_itemsets(
    baskets: DataFrame, anchor_support: float, min_share: float, min_count: int = 1
) -> DataFrame:
    """Mine frequent itemsets within the baskets of each item that meets ``anchor_support``.

    Returns ``[anchor, items, freq, n_baskets]``. ``n_baskets`` counts the baskets containing the
    anchor, and ``freq`` counts those that also contain ``items`` (at least ``min_share`` of them).
    """
    validate_fraction("min_share", min_share)
    with census_of(baskets, anchor_support) as stats:
        candidate_stats = stats.at(0, math.ceil(min_share * stats.min_count))
        deduplicated = merge_duplicate_baskets(
            ItemDictionary.of_frequent(candidate_stats).restrict(stats.baskets)
        )
        bases = build_conditional_bases(
            repartition_and_checkpoint(deduplicated), stats.frequent_items
        )
    return mine_itemsets(
        bases, min_share, min_count=min_count, by=["anchor"], cache_input=False
    )


def mine_top_k(baskets: DataFrame, k: int, min_count: int = 2) -> DataFrame:
    """Return the ``k`` most frequent itemsets of size 2 or more, with ties, ranked in ``place``.

    The k-th highest count in any collection of itemsets is a safe lower bound for the true top k.
    Pairs and triples of the most frequent items give an initial threshold, which is tightened by
    mining all pairs before the size limit is removed.
    """
    validate_positive("k", k)
    with census_of(baskets, min_count=min_count) as stats:
        seed_itemsets = _count_top_item_combinations(stats, k)
        threshold = _kth_highest_freq(seed_itemsets, k)
        for size in count(2):
            short_itemsets = _drop_singletons(
                mine_from_stats(stats.at(0, threshold or min_count), max_size=size)
            )
            threshold = _kth_highest_freq(
                short_itemsets.unionByName(
                    seed_itemsets.filter(F.size("items") > size)
                ),
                k,
            )
            if threshold or short_itemsets.filter(F.size("items") == size).isEmpty():
                break
        itemsets = (
            _drop_singletons(mine_from_stats(stats.at(0, threshold)))
            if threshold
            else short_itemsets
        )
    return with_rank(itemsets, ["freq"], [F.desc("freq")], "place").filter(
        F.col("place") <= k
    )


def required_sample_size(
    error: float, risk: float = 1e-3, n_itemsets: int = 1_000_000
) -> int:
    """Return the Hoeffding sample size for estimating ``n_itemsets`` supports within ``error``."""
    if not (0 < error < 1 and 0 < risk < 1):
        raise ValueError(
            f"error and risk must lie strictly between 0 and 1, not {error}, {risk}"
        )
    return math.ceil(math.log(2 * n_itemsets / risk) / (2 * error**2))


def mine_sample(
    df: DataFrame,
    min_support: float,
    error: float,
    to_baskets: Callable[[DataFrame], DataFrame] = lambda baskets: baskets,
    seed: int = 0,
) -> DataFrame:
    """Mine ``[items, est_support]`` from a random sample of unweighted baskets sized for ``error``.

    ``to_baskets`` runs only on the sampled rows and must produce at most one basket per row. If it
    filters out too many rows, a larger sample is drawn.
    """
    target_size = required_sample_size(error)
    fraction = OVERSAMPLING_FACTOR * target_size / max(df.count(), 1)
    while True:
        sample = measured(
            to_baskets(df.sample(min(fraction, 1.0), seed)).select("items")
        )
        if fraction >= 1 or sample.n_rows >= target_size:
            break
        fraction *= OVERSAMPLING_FACTOR * target_size / max(sample.n_rows, 1)
    itemsets = mine_itemsets(sample.rows, min_support, cache_input=False)
    return itemsets.select(
        "items", (F.col("freq") / F.col("n_baskets")).alias("est_support")
    )


def _drop_singletons(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter("size(items) > 1").select("items", "freq")


def _count_top_item_combinations(stats: BasketStats, k: int) -> DataFrame:
    """Return exact counts for pairs and triples of the most frequent items."""
    n_items = math.ceil((6 * SEED_CANDIDATE_FACTOR * k) ** (1 / 3))
    top_items = ItemDictionary(
        stats.items.orderBy(F.desc("freq"), "item").limit(n_items)
    )
    return checkpoint(
        _drop_singletons(mine_with_dictionary(stats, top_items, max_size=3))
    )


def _kth_highest_freq(itemsets: DataFrame, k: int) -> int | None:
    """Return the k-th highest ``freq``, or None if there are fewer than ``k`` itemsets."""
    n_itemsets, min_freq = (
        itemsets.orderBy(F.desc("freq"))
        .limit(k)
        .agg(F.count("*"), F.min("freq"))
        .first()
    )
    return min_freq if n_itemsets == k else None
