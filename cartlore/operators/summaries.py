"""Condensed representations of a complete set of frequent itemsets, and its negative border."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import join_items
from cartlore.operators.counting import census_of
from cartlore.operators.lattice import leave_one_out, next_candidates
from cartlore.operators.mining import mine_from_stats
from cartlore.operators.support import count_support
from cartlore.plans.materialize import checkpoint
from cartlore.plans.ordering import top_k_per_group


def filter_closed_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep itemsets with no superset of equal ``freq``; all other counts can be derived from them."""
    non_closed = leave_one_out(itemsets).select(
        *by, F.col("rest").alias("items"), "freq"
    )
    return itemsets.join(non_closed.distinct(), [*by, "items", "freq"], "left_anti")


def filter_maximal_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep itemsets with no frequent superset."""
    non_maximal = leave_one_out(itemsets).select(*by, F.col("rest").alias("items"))
    return itemsets.join(non_maximal.distinct(), [*by, "items"], "left_anti")


def top_k_itemsets_per_item(itemsets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent itemsets containing each ``item``, shortest first on ties."""
    order_by = [F.desc("freq"), F.size("items"), join_items("items")]
    return top_k_per_group(
        itemsets.withColumn("item", F.explode("items")), ["item"], order_by, k
    )


def count_negative_border(baskets: DataFrame, min_support: float) -> DataFrame:
    """Count support for infrequent itemsets of size 2 or more whose proper subsets are all frequent.

    Returns ``[items, freq, shortfall]``, where ``shortfall`` is the number of additional baskets
    needed to meet the threshold.
    """
    with census_of(baskets, min_support) as stats:
        itemsets = mine_from_stats(stats)
        border = checkpoint(
            next_candidates(itemsets).join(itemsets, "items", "left_anti")
        )
        border_counts = checkpoint(count_support(stats.baskets, border))
    return border_counts.withColumn("shortfall", stats.min_count - F.col("freq"))


def compare_itemsets(first: DataFrame, second: DataFrame) -> DataFrame:
    """Full outer join on ``items``, returning ``first_freq`` and ``second_freq`` (null if absent)."""
    left = first.select("items", F.col("freq").alias("first_freq"))
    return left.join(
        second.select("items", F.col("freq").alias("second_freq")), "items", "full"
    )
