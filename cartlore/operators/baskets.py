"""Build baskets and profiles from tables with one row per item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import collect_item_set
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.lattice import singleton_itemsets
from cartlore.plans.sizing import prepare_lookup_table


def collect_baskets(
    df: DataFrame, keys: Sequence[str], item: Column | str
) -> DataFrame:
    """Collect each key's item set as ``[*keys, items]``, ignoring rows with a null key or item."""
    pairs = df.select(*keys, item).toDF(*keys, "_item").dropna()
    return pairs.groupBy(*keys).agg(collect_item_set("_item").alias("items"))


def collect_pruned_baskets(
    df: DataFrame, key: str, item: str, min_support: float
) -> DataFrame:
    """Like ``collect_baskets``, but drop items with too few rows to reach ``min_support``.

    Every key keeps its basket. Few items remain regardless of table size, so a hot key does not
    produce one huge array.
    """
    pairs = df.select(key, item).dropna()
    n_baskets = pairs.agg(F.count_distinct(key)).scalar()
    candidates = (
        pairs.groupBy(item)
        .count()
        .filter(F.col("count") >= n_baskets * float(min_support))
    )
    lookup = prepare_lookup_table(candidates.select(item, F.col(item).alias("_kept")))
    return (
        pairs.join(lookup, item, "left")
        .groupBy(key)
        .agg(collect_item_set("_kept").alias("items"))
    )


def build_pruned_receipt_baskets(
    receipts: DataFrame, min_support: float, *columns: str
) -> DataFrame:
    """Build ``[*columns, items]`` per ``basket_id``, less items that cannot reach ``min_support``.

    Counts that include redelivered receipts are an upper bound, so items can be pruned before
    deduplication. Its shuffle then carries only the ranks of the remaining items.
    """
    n_baskets = receipts.agg(F.count_distinct("basket_id")).scalar()
    purchases = receipts.select(F.explode("item_ids").alias("item")).dropna()
    counts = purchases.groupBy("item").agg(F.count("*").alias("freq"))
    dictionary = ItemDictionary(
        counts.filter(F.col("freq") >= n_baskets * float(min_support))
    )
    baskets = receipts.select("basket_id", *columns, F.col("item_ids").alias("items"))
    return dictionary.decode(dictionary.encode(baskets).distinct()).drop("basket_id")


def scans_to_baskets(scans: DataFrame) -> DataFrame:
    """Aggregate a self-scan feed into ``[basket_id, user_id, started_at, items, n_scans]``.

    Scans are deduplicated by ``scan_id``. An unreadable scan is counted but adds no item.
    """
    return (
        scans.filter(F.col("basket_id").isNotNull())
        .select("scan_id", "basket_id", "user_id", "item_id", "scanned_at")
        .dropDuplicates(["scan_id"])
        .groupBy("basket_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("scanned_at").alias("started_at"),
            collect_item_set("item_id").alias("items"),
            F.count("*").alias("n_scans"),
        )
    )


def roll_up(baskets: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Roll each basket up to every hierarchy level, as ``[basket_id, level_name, items]``.

    ``hierarchy`` has a unique ``item`` and one column per level. An item with no value at a level
    is omitted from that level, and a basket with no remaining items is kept as an empty basket.
    """
    levels = [name for name in hierarchy.columns if name != "item"]
    return (
        baskets.select("basket_id", F.explode_outer("items").alias("item"))
        .join(hierarchy, "item", "left")
        .groupBy("basket_id")
        .agg(*(collect_item_set(level).alias(level) for level in levels))
        .unpivot("basket_id", levels, "level_name", "items")
    )


def build_history_profiles(purchases: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Build ``[user_id, n_items, items]`` profiles for scoring from ``[user_id, item]`` rows.

    ``n_items`` counts all of a user's distinct items. ``items`` keeps those that occur in the mined
    ``itemsets``, the only ones a rule can reference, so a shared account's row stays small however
    much it buys. A null item is ignored, but its user still gets a profile.
    """
    frequent_items = prepare_lookup_table(
        singleton_itemsets(itemsets).select("item", F.col("item").alias("_known"))
    )
    return (
        purchases.select("user_id", "item")
        .dropna(subset=["user_id"])
        .distinct()
        .join(frequent_items, "item", "left")
        .groupBy("user_id")
        .agg(
            F.count("item").alias("n_items"), collect_item_set("_known").alias("items")
        )
    )


def find_home_stores(receipts: DataFrame) -> DataFrame:
    """Return ``[user_id, store_id]`` for the store where each user has the most baskets.

    Ties go to the lowest ``store_id``.
    """
    visits = receipts.select("basket_id", "user_id", "store_id").dropna().distinct()
    top_store = F.min_by("store_id", F.struct(-F.col("count"), "store_id")).alias(
        "store_id"
    )
    return (
        visits.groupBy("user_id", "store_id").count().groupBy("user_id").agg(top_store)
    )
