"""Queries that generate and evaluate rule-based item recommendations."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.sets import join_items, size_band
from cartlore.functions.thresholds import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from cartlore.jobs.resumable_run import ResumableRun
from cartlore.jobs.settings import RunSettings
from cartlore.jobs.table_run import run_tables
from cartlore.operators import evaluation, serving
from cartlore.operators.allocation import allocate_offers
from cartlore.operators.baskets import (
    collect_pruned_baskets,
    build_history_profiles,
    find_home_stores,
)
from cartlore.operators.counting import census_of
from cartlore.operators.cover import greedy_cover
from cartlore.operators.mining import mine_from_stats, mine_itemsets
from cartlore.operators.recommend import (
    NO_RECOMMENDATION,
    Recommender,
    match_rules,
    recommend,
)
from cartlore.operators.rule_book import build_item_audiences
from cartlore.operators.rules import generate_rules, generate_serving_rules
from cartlore.plans.materialize import (
    checkpoint,
    repartition_and_checkpoint,
    summarized,
)
from cartlore.queries.common import (
    CUTOFF,
    MIN_SCOPE_COUNT,
    mine_receipts,
    output_folder,
    read_minable_baskets,
    read_supplied_rules,
)
from cartlore.sources import warehouse
from cartlore.sources.tables import read_baskets, read_profiles, read_table
from cartlore.sources.text import read_stored_lines

log = logging.getLogger(__name__)


def mine_and_recommend_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from the receipts and recommend the top item not in each user's profile."""
    settings = RunSettings(min_support, min_confidence)
    baskets = read_minable_baskets(spark, data_dir, min_support)
    profiles = read_profiles(spark, data_dir)
    return run_tables(
        baskets, profiles, output_folder(spark, output), settings
    ).recommendations


def resume_from_saved_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Train and save rules, then resume from them in a new run to generate recommendations."""
    output_dir = output_folder(spark, output)
    settings = RunSettings(min_support)
    lines = read_stored_lines(spark, data_dir, "basket_lines")
    ResumableRun(spark, output_dir, settings).train(lines)
    return ResumableRun(spark, output_dir, settings).finish(
        lines, read_profiles(spark, data_dir)
    )


def top_recommendations_explained(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` items per user, each with its shortest highest-confidence antecedent."""
    tie_break_cols = {
        "n_needed": F.size("antecedent"),
        "because": join_items("antecedent"),
    }
    rules = _mine_receipt_rules(spark, data_dir, min_support).withColumns(
        tie_break_cols
    )
    top_recs = Recommender(rules, tie_break=list(tie_break_cols)).top(
        read_profiles(spark, data_dir), k
    )
    return top_recs.drop("n_needed").withColumnRenamed("because", "antecedent")


def available_recommendations_with_fallback(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Recommend the top in-stock item per user, falling back to popularity if no rule applies."""
    catalog = read_table(spark, data_dir, "item_catalog")
    in_stock = catalog.filter("in_stock").select(F.col("item_id").alias("item"))
    with census_of(read_baskets(spark, data_dir), min_support) as stats:
        rules = generate_rules(mine_from_stats(stats))
    available_items = checkpoint(stats.items.join(in_stock, "item"))
    return serving.recommend_available(
        read_profiles(spark, data_dir), rules, available_items
    )


def chained_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_steps: int = 5,
) -> DataFrame:
    """Recommend a sequence of items per user, adding each to the profile before the next step."""
    rules = _mine_receipt_rules(spark, data_dir, min_support)
    return serving.recommend_in_sequence(read_profiles(spark, data_dir), rules, n_steps)


def recommend_with_store_rules(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Recommend the top item per user using rules mined from their most visited store."""
    group_cols = ["store_id"]
    baskets = read_baskets(spark, data_dir, *group_cols)
    itemsets = mine_itemsets(
        baskets, min_support, min_count=MIN_SCOPE_COUNT, by=group_cols
    )
    home_stores = find_home_stores(read_table(spark, data_dir, "baskets"))
    profiles = read_profiles(spark, data_dir).join(home_stores, "user_id", "left")
    return recommend(profiles, generate_rules(itemsets, by=group_cols), by=group_cols)


def recommend_from_purchase_history(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Recommend items using rules and user profiles derived solely from scan events."""
    scans = read_table(spark, data_dir, "basket_scans").withColumnRenamed(
        "item_id", "item"
    )
    baskets = collect_pruned_baskets(scans, "basket_id", "item", min_support)
    itemsets = mine_itemsets(baskets, min_support)
    profiles = build_history_profiles(scans.dropna(subset=["item"]), itemsets)
    scored = recommend(profiles, generate_rules(itemsets))
    return scored.withColumn("n_items", F.col("n_items").cast("int"))


def order_brand_recommendations(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Recommend one new brand per customer with urgent orders, or 0 if no rule applies."""
    orders = warehouse.read_brand_baskets(spark, data_dir)
    return _recommend_to_urgent_customers(spark, data_dir, orders, min_support)


def order_nation_recommendations(
    spark: SparkSession, data_dir: str, min_support: float = 0.03
) -> DataFrame:
    """Recommend one new supplier nation (key + 1) per customer with urgent orders, or 0 if none."""
    orders = warehouse.read_nation_baskets(spark, data_dir)
    return _recommend_to_urgent_customers(spark, data_dir, orders, min_support)


def document_word_recommendations(
    spark: SparkSession, data_dir: str, min_support: float = 0.3
) -> DataFrame:
    """Recommend a missing word per document, running the full pipeline on large, dense baskets.

    Documents are pruned to the words that can appear in a rule, then rebalanced by size.
    """
    documents = checkpoint(warehouse.read_word_baskets(spark, data_dir))
    itemsets = mine_itemsets(documents, min_support, cache_input=False)
    return serving.recommend_for_large_sets(
        documents.withColumn("band", size_band(F.size("items"))), itemsets
    )


def allocate_limited_offers(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    profiles_per_offer: int = 20,
) -> DataFrame:
    """Allocate at most one offer per user by descending confidence, subject to per-item quotas."""
    rules = generate_serving_rules(mine_receipts(spark, data_dir, min_support))
    return allocate_offers(read_profiles(spark, data_dir), rules, profiles_per_offer)


def greedy_item_cover(
    spark: SparkSession, data_dir: str, n_steps: int = 20
) -> DataFrame:
    """Select default items for cold-start users by greedily maximizing basket coverage."""
    return greedy_cover(read_baskets(spark, data_dir), n_steps).withColumnRenamed(
        "item", "item_id"
    )


def applicable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per profile and applicable supplied rule."""
    matches = match_rules(
        read_profiles(spark, data_dir), read_supplied_rules(spark, data_dir)
    )
    return matches.select("user_id", "rule_id", "consequent", "confidence")


def item_audiences(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` users per item, ranked by the confidence of the supplied rules."""
    audiences = build_item_audiences(
        read_profiles(spark, data_dir), read_supplied_rules(spark, data_dir), k
    )
    return audiences.selectExpr(
        "rec AS item_id", "place", "user_id", "confidence", "audience_size"
    )


def profile_rule_closure(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.8
) -> DataFrame:
    """Infer all implied items per user by forward chaining the high-confidence supplied rules."""
    rules = read_supplied_rules(spark, data_dir).filter(
        F.col("confidence") >= min_confidence
    )
    implied_items = serving.infer_implied_items(read_profiles(spark, data_dir), rules)
    return implied_items.withColumnsRenamed({"item": "item_id", "depth": "round_no"})


def coverage_by_size_band(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute recommendation coverage and mean confidence per profile size band."""
    rules = _mine_receipt_rules(spark, data_dir, min_support)
    return evaluation.coverage_by_band(read_profiles(spark, data_dir), rules)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    supports: Sequence[float] = (0.05, 0.07, 0.092, 0.2),
    confidences: Sequence[float] = (0.0, 0.5, 0.8),
) -> DataFrame:
    """Compute model size and profile coverage over a grid of support and confidence thresholds."""
    baskets = read_minable_baskets(spark, data_dir, min(supports))
    profiles = read_profiles(spark, data_dir)
    return evaluation.sweep_thresholds(baskets, profiles, supports, confidences)


def backtest_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on pre-cutoff receipts and check if each user later bought the recommended item."""
    baskets = read_baskets(spark, data_dir, "user_id", "bought_at")
    backtest_results = evaluation.backtest(baskets, cutoff, min_support)
    outcomes, counts = summarized(
        backtest_results, users=F.count("*"), hits=F.count_if("hit")
    )
    log.info(
        "hit rate %.4f: %d of %d users",
        counts.hits / max(counts.users, 1),
        counts.hits,
        counts.users,
    )
    return outcomes


def leave_one_out_accuracy(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_folds: int = 5,
) -> DataFrame:
    """Compute the hit rate on held-out basket items for each cross-validation fold."""
    return evaluation.cross_validate(
        read_baskets(spark, data_dir), min_support, n_folds
    )


def _mine_receipt_rules(
    spark: SparkSession, data_dir: str, min_support: float
) -> DataFrame:
    return generate_rules(mine_receipts(spark, data_dir, min_support))


def _recommend_to_urgent_customers(
    spark: SparkSession, data_dir: str, orders: DataFrame, min_support: float
) -> DataFrame:
    orders = repartition_and_checkpoint(orders)
    itemsets = mine_itemsets(orders, min_support, cache_input=False)
    profiles = build_history_profiles(
        warehouse.read_urgent_purchases(spark, data_dir, orders), itemsets
    )
    scored = recommend(profiles, generate_rules(itemsets)).fillna(
        NO_RECOMMENDATION, ["rec"]
    )
    return scored.select(F.col("user_id").alias("o_custkey"), "rec")
