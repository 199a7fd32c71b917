"""Queries on mined or supplied association rules and on item pairs."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.thresholds import DEFAULT_MIN_SUPPORT
from cartlore.jobs.table_run import export_model_text
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.pairs import (
    find_affinity_groups,
    co_occurrences,
    find_substitutes,
)
from cartlore.operators.rule_book import count_rule_support, compute_rule_usage
from cartlore.operators.rules import (
    compare_rules,
    drop_dominated,
    generate_rules,
    with_interest_measures,
)
from cartlore.queries.common import (
    CUTOFF,
    mine_receipts,
    output_folder,
    read_supplied_rules,
    set_as_text,
)
from cartlore.sources.tables import read_baskets, read_profiles
from cartlore.sources.text import read_line_baskets
from cartlore.sources.warehouse import read_user_day_baskets

# Item pairs that co-occur in fewer baskets than this are treated as noise.
MIN_PAIR_COUNT = 3


def confident_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine high-confidence rules with a support threshold low enough to include niche items."""
    itemsets = mine_receipts(spark, data_dir, min_support)
    return generate_rules(itemsets, min_confidence).withColumn(
        "antecedent", set_as_text("antecedent")
    )


def rule_interest_measures(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute lift, leverage and conviction to separate association from consequent popularity."""
    itemsets = mine_receipts(spark, data_dir, min_support)
    return with_interest_measures(generate_rules(itemsets), itemsets).select(
        set_as_text("antecedent"),
        "consequent",
        "confidence",
        "lift",
        "leverage",
        "conviction",
    )


def undominated_rules(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine rules from basket lines and drop dominated ones, which never affect a recommendation."""
    rules = generate_rules(
        mine_itemsets(read_line_baskets(spark, data_dir), min_support)
    )
    return drop_dominated(rules).select(
        set_as_text("antecedent"), "consequent", "confidence"
    )


def render_model_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Export itemsets and rules as human-readable text lines."""
    itemsets = mine_receipts(spark, data_dir, min_support)
    lines = export_model_text(
        itemsets, generate_rules(itemsets), output_folder(spark, output)
    )
    return lines.select("kind", "label", "freq", "confidence", "line")


def rule_changes_between_periods(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Report added rules, removed rules and confidence changes across the cutoff."""
    baskets = read_baskets(spark, data_dir, "bought_at")
    period_baskets = baskets.withColumn("old", F.col("bought_at") < cutoff)
    rules = generate_rules(
        mine_itemsets(period_baskets, min_support, by=["old"]), by=["old"]
    )
    changes = compare_rules(rules.filter("old"), rules.filter("NOT old"))
    return changes.withColumn("antecedent", set_as_text("antecedent"))


def user_day_event_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine association rules between event types, using one basket per user per day."""
    rules = generate_rules(
        mine_itemsets(read_user_day_baskets(spark, data_dir), min_support)
    )
    antecedent = F.array_join("antecedent", "|").alias("antecedent")
    return rules.select(antecedent, "consequent", "freq", "confidence")


def audit_rule_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplied rule's stated confidence with the confidence observed in receipts."""
    counts = count_rule_support(
        read_baskets(spark, data_dir), read_supplied_rules(spark, data_dir)
    )
    return counts.select(
        "rule_id",
        "antecedent_freq",
        "freq",
        F.col("confidence").alias("stated_confidence"),
        F.try_divide("freq", "antecedent_freq").alias("observed_confidence"),
    )


def rule_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles each supplied rule matches and ranks first for, to find unused rules."""
    return compute_rule_usage(
        read_profiles(spark, data_dir), read_supplied_rules(spark, data_dir)
    )


def bought_together_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequently co-occurring items for each item."""
    return co_occurrences(
        read_baskets(spark, data_dir), MIN_PAIR_COUNT, top=k
    ).selectExpr(
        "item AS item_id",
        "place",
        "other AS other_id",
        "freq",
        "freq / item_freq AS confidence",
    )


def substitute_item_pairs(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    max_lift: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find pairs of frequent items that co-occur much less often than expected by chance."""
    return find_substitutes(read_baskets(spark, data_dir), min_support, max_lift)


def item_affinity_groups(
    spark: SparkSession, data_dir: str, min_overlap: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find connected components of items linked by Jaccard similarity >= ``min_overlap``."""
    groups = find_affinity_groups(
        read_baskets(spark, data_dir), MIN_PAIR_COUNT, min_overlap
    )
    return groups.withColumnRenamed("item", "item_id")
