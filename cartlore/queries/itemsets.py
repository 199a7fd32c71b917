"""Queries that mine, summarize and count itemsets."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.sets import item_set
from cartlore.functions.thresholds import DEFAULT_MIN_SUPPORT
from cartlore.jobs.itemset_store import ItemsetStore
from cartlore.jobs.table_run import cross_check_miners
from cartlore.operators import searches, summaries
from cartlore.operators.baskets import collect_pruned_baskets, roll_up
from cartlore.operators.counting import census_of, merge_duplicate_baskets
from cartlore.operators.cover import select_compressing_patterns
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.mining import mine_from_stats, mine_itemsets
from cartlore.operators.profiling import with_reach
from cartlore.operators.sequences import mine_sequences
from cartlore.operators.shards import build_conditional_prefixes
from cartlore.operators.support import count_support
from cartlore.operators.utility import mine_by_revenue
from cartlore.plans.materialize import repartition_and_checkpoint
from cartlore.queries.common import (
    CUTOFF,
    MIN_SCOPE_COUNT,
    itemset_and_size_columns,
    mine_receipts,
    output_folder,
    read_minable_baskets,
    set_as_text,
)
from cartlore.sources.tables import (
    as_tallies,
    read_baskets,
    read_repartitioned,
    read_table,
)
from cartlore.sources.text import line_baskets, read_line_baskets
from cartlore.sources.warehouse import (
    read_brand_baskets,
    read_brand_payments,
    read_user_day_baskets,
    read_word_baskets,
)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine all frequent itemsets from the receipts, with their count and support."""
    itemsets = mine_receipts(spark, data_dir, min_support)
    return itemsets.select(
        *itemset_and_size_columns(), "freq", F.expr("freq / n_baskets AS support")
    )


def itemset_counts_by_size(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Count frequent itemsets and rules by size, and report the minimum support count."""
    with census_of(
        read_minable_baskets(spark, data_dir, min_support), min_support
    ) as stats:
        itemsets = mine_from_stats(stats)
    counts = itemsets.groupBy(F.size("items").alias("n_items")).agg(
        F.count("*").alias("n_itemsets")
    )
    with_rules = counts.withColumn(
        "n_rules", F.expr("if(n_items > 1, n_items * n_itemsets, 0)")
    )
    return stats.scopes.attach(with_rules, "n_baskets", "min_count")


def low_support_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005, min_count: int = 20
) -> DataFrame:
    """Mine the self-scan baskets at a low support threshold, which yields many long itemsets."""
    scans = read_table(spark, data_dir, "basket_scans")
    baskets = collect_pruned_baskets(scans, "basket_id", "item_id", min_support)
    return _format_itemsets(mine_itemsets(baskets, min_support, min_count=min_count))


def weighted_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets from the franchise data, weighting each row by its basket count."""
    weighted_baskets = as_tallies(
        read_repartitioned(spark, data_dir, "weighted_baskets")
    )
    return _format_itemsets(mine_itemsets(weighted_baskets, min_support))


def itemsets_per_store(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets separately for each store."""
    baskets = read_baskets(spark, data_dir, "store_id")
    itemsets = mine_itemsets(
        baskets, min_support, min_count=MIN_SCOPE_COUNT, by=["store_id"]
    )
    return itemsets.select(
        "store_id", set_as_text("items", "itemset"), "freq", "n_baskets"
    )


def category_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine itemsets at category and aisle level to find patterns too rare at item level."""
    catalog = read_table(spark, data_dir, "item_catalog")
    hierarchy = catalog.selectExpr(
        "item_id AS item", "category_id AS category", "aisle_id AS aisle"
    )
    baskets = roll_up(read_baskets(spark, data_dir), hierarchy)
    itemsets = mine_itemsets(baskets, min_support, by=["level_name"])
    return itemsets.select("level_name", *itemset_and_size_columns(), "freq")


def conditional_itemsets(
    spark: SparkSession,
    data_dir: str,
    anchor_support: float = DEFAULT_MIN_SUPPORT,
    min_share: float = 0.2,
) -> DataFrame:
    """For each frequent item, mine frequent itemsets from the baskets that contain it."""
    baskets = read_baskets(spark, data_dir)
    itemsets = searches.mine_conditional_itemsets(
        baskets, anchor_support, min_share, MIN_SCOPE_COUNT
    )
    formatted = itemsets.select("anchor", set_as_text("items"), "freq", "n_baskets")
    return formatted.toDF("anchor_id", "itemset", "freq", "anchor_freq")


def top_k_itemsets(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Return the ``k`` most frequent itemsets of two or more items, including ties."""
    top_k = searches.mine_top_k(read_baskets(spark, data_dir), k)
    return top_k.select(*itemset_and_size_columns(), "freq", F.col("place").cast("int"))


def sampled_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    error: float = 0.01,
) -> DataFrame:
    """Mine a sample of the basket lines, estimating itemset support to within ``error``."""
    lines = read_repartitioned(spark, data_dir, "basket_lines")
    itemsets = searches.mine_sample(lines, min_support, error, to_baskets=line_baskets)
    return itemsets.select(*itemset_and_size_columns(), "est_support")


def document_word_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.45
) -> DataFrame:
    """Mine sets of words that frequently co-occur in documents."""
    return _format_itemsets(
        mine_itemsets(read_word_baskets(spark, data_dir), min_support)
    )


def order_brand_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Mine sets of brands that are frequently ordered together."""
    return _format_itemsets(
        mine_itemsets(read_brand_baskets(spark, data_dir), min_support)
    )


def high_revenue_itemsets(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine brand sets that earn at least ``min_share`` of total revenue when ordered together."""
    itemsets = mine_by_revenue(read_brand_payments(spark, data_dir), min_share)
    return itemsets.selectExpr(
        "array_join(items, '|') AS itemset",
        "size(items) AS n_items",
        "freq",
        "revenue AS revenue_cents",
    )


def user_day_event_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine event types that co-occur for the same user and day, using the join strategy."""
    itemsets = mine_itemsets(
        read_user_day_baskets(spark, data_dir), min_support, strategy="join"
    )
    return itemsets.select(F.array_join("items", "|").alias("event_types"), "freq")


def top_patterns_per_item(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` itemsets by support containing each frequent item in the basket lines."""
    itemsets = mine_itemsets(read_line_baskets(spark, data_dir), min_support)
    top_k = summaries.top_k_itemsets_per_item(itemsets, k)
    return top_k.select(
        F.col("item").alias("item_id"), "place", set_as_text("items", "itemset"), "freq"
    )


def closed_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Mine closed itemsets at low support; they determine the counts of all frequent itemsets."""
    return _format_itemsets(
        summaries.filter_closed_itemsets(mine_receipts(spark, data_dir, min_support))
    )


def maximal_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine the basket lines for frequent itemsets that have no frequent superset."""
    itemsets = mine_itemsets(read_line_baskets(spark, data_dir), min_support)
    return _format_itemsets(summaries.filter_maximal_itemsets(itemsets))


def negative_border(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return the minimal infrequent item combinations and their shortfall in support count."""
    border = summaries.count_negative_border(read_baskets(spark, data_dir), min_support)
    return border.select(*itemset_and_size_columns(), "freq", "shortfall")


def compressing_pattern_set(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_patterns: int = 20,
) -> DataFrame:
    """Select a small set of frequent itemsets that best compresses the basket lines."""
    patterns = select_compressing_patterns(
        read_line_baskets(spark, data_dir), min_support, n_patterns
    )
    return patterns.select(
        "step", *itemset_and_size_columns(), "freq", "n_uses", "n_saved"
    )


def watch_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact support of every itemset on the watchlist, frequent or not."""
    watchlist = read_table(spark, data_dir, "watch_sets")
    itemsets = watchlist.select("set_id", item_set("item_ids").alias("items"))
    n_baskets = (
        read_table(spark, data_dir, "baskets")
        .agg(F.count_distinct("basket_id"))
        .scalar()
    )
    return count_support(read_baskets(spark, data_dir), itemsets).select(
        "set_id",
        F.size("items").alias("n_items"),
        "freq",
        F.try_divide("freq", n_baskets).alias("support"),
    )


def approx_itemset_reach(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Estimate the number of distinct users who bought each frequent itemset."""
    baskets = repartition_and_checkpoint(
        read_minable_baskets(spark, data_dir, min_support, "user_id")
    )
    itemset_reach = with_reach(
        baskets, mine_itemsets(baskets, min_support, cache_input=False)
    )
    return itemset_reach.select(set_as_text("items", "itemset"), "freq", "est_users")


def incremental_itemset_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Merge the latest receipts into the itemset store and report added, kept and dropped sets."""
    baskets = read_baskets(spark, data_dir, "received_at")
    store = ItemsetStore(spark, output_folder(spark, output), min_support)
    store.deliver(baskets.filter(F.col("received_at") < cutoff))
    changes = store.deliver(baskets.filter(F.col("received_at") >= cutoff))
    return changes.select(
        set_as_text("items", "itemset"), "old_freq", "new_freq", "status"
    )


def miner_cross_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
    second: str = "join",
) -> DataFrame:
    """Compare the results of two miners on the basket lines, by itemset size.

    The first searches shards depth-first in NumPy. ``second`` is either "join", which counts
    level-wise in Spark SQL, or "mllib".
    """
    baskets = read_line_baskets(spark, data_dir)
    return cross_check_miners(
        baskets, min_support, output_folder(spark, output), second
    )


def group_prefixes(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_groups: int = 4,
) -> DataFrame:
    """Build the weighted rank prefixes needed to mine each item group independently."""
    with census_of(
        read_minable_baskets(spark, data_dir, min_support), min_support
    ) as stats:
        encoded = ItemDictionary.of_frequent(stats).encode(stats.baskets)
        deduplicated = repartition_and_checkpoint(merge_duplicate_baskets(encoded))
    prefixes = merge_duplicate_baskets(
        build_conditional_prefixes(deduplicated, n_groups)
    )
    return prefixes.select(
        F.col("group").alias("group_id"), set_as_text("prefix", "ranks"), "weight"
    )


def purchase_sequences(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine frequent sequences of two or more items that users buy over successive visits."""
    receipts = read_table(spark, data_dir, "baskets")
    visits = receipts.withColumnsRenamed({"bought_at": "at", "item_ids": "items"})
    n_steps = F.size("sequence")
    sequences = mine_sequences(visits, min_support, MIN_SCOPE_COUNT).filter(n_steps > 1)
    return sequences.select(
        set_as_text("sequence", "item_sequence"), n_steps.alias("n_steps"), "n_users"
    )


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(*itemset_and_size_columns(), "freq")
