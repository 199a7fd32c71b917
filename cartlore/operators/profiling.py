"""Profiling statistics for input data and mined itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.containment import containment_join
from cartlore.operators.counting import census_of
from cartlore.operators.dictionary import ItemDictionary
from cartlore.plans.materialize import repartition_and_checkpoint, with_row_id

# HyperLogLog sketches with 2 ** 14 buckets count distinct users with a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a size quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def item_support(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return ``[item, freq, support, rank]`` per item; ``rank`` is null for infrequent items."""
    with census_of(baskets, min_support, cache_input=False) as stats:
        ranks = ItemDictionary.of_frequent(stats).table.drop("freq")
    support = (F.col("freq") / stats.n_baskets).alias("support")
    return stats.items.join(ranks, "item", "left").select(
        "item", "freq", support, "rank"
    )


def size_quantiles(
    sets: DataFrame, percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return approximate percentiles of the size of ``items`` as ``[*by, pct, est_size, n_sets]``."""
    quantiles = [pct / 100 for pct in percentiles]
    sizes = F.percentile_approx(F.size("items"), quantiles, QUANTILE_ACCURACY).alias(
        "est_size"
    )
    summary = sets.groupBy(*by).agg(sizes, F.count("*").alias("n_sets"))
    with_percentiles = summary.withColumn("pct", F.lit(list(percentiles)))
    return with_percentiles.select(
        *by, F.inline(F.arrays_zip("pct", "est_size")), "n_sets"
    )


def with_reach(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add ``est_users``, the approximate distinct count of users with the itemset in a basket.

    Baskets with the same frequent items are aggregated into one ``user_id`` sketch before the join.
    """
    user_baskets = baskets.select("user_id", "items").dropna(subset=["user_id"])
    grouped_baskets = (
        ItemDictionary.of_itemsets(itemsets).restrict(user_baskets).groupBy("items")
    )
    sketches = grouped_baskets.agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )
    numbered = with_row_id(itemsets, "itemset_no")
    patterns = numbered.select("itemset_no", F.col("items").alias("itemset"))
    matches = containment_join(
        repartition_and_checkpoint(sketches), patterns, "itemset"
    )
    est_users = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users")
    reach = matches.groupBy("itemset_no").agg(est_users)
    return (
        numbered.join(reach, "itemset_no", "left")
        .drop("itemset_no")
        .fillna(0, ["est_users"])
    )
