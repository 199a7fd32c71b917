"""Coverage and hit-rate evaluation for rule-based recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartlore.functions.sets import array_literal, size_band
from cartlore.functions.thresholds import validate_fraction, min_support_count
from cartlore.operators.counting import census_of
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.mining import mine_from_stats, mine_itemsets
from cartlore.operators.recommend import recommend
from cartlore.operators.rules import generate_rules
from cartlore.plans.materialize import (
    cached,
    checkpoint,
    repartition_and_checkpoint,
    union_all,
)


def coverage_by_band(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute coverage, distinct recommendations and mean confidence per profile size ``band``."""
    banded = profiles.select(size_band(F.size("items")).alias("band"), "items")
    return (
        recommend(banded, rules)
        .groupBy("band")
        .agg(
            F.count("*").alias("n_profiles"),
            F.count("rec").alias("n_served"),
            F.count_distinct("rec").alias("n_distinct_recs"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def sweep_thresholds(
    baskets: DataFrame,
    profiles: DataFrame,
    supports: Sequence[float],
    confidences: Sequence[float],
) -> DataFrame:
    """Count itemsets, rules and served profiles for every pair of support and confidence.

    The baskets are mined once, at the lowest support. A profile is served if its best rule meets
    the confidence threshold, so profiles are scored only once per support.
    """
    for threshold in (*supports, *confidences):
        validate_fraction("every support and confidence", threshold)

    def explode_values(values: Sequence[float]) -> Column:
        return F.explode(array_literal(sorted(set(values)), DoubleType()))

    with census_of(baskets, min(supports)) as stats:
        itemsets = mine_from_stats(stats)
    min_count = min_support_count(F.col("min_support"), F.lit(stats.n_baskets))

    def filter_per_support(df: DataFrame) -> DataFrame:
        return df.withColumn("min_support", explode_values(supports)).filter(
            F.col("freq") >= min_count
        )

    rules = filter_per_support(generate_rules(itemsets, min(confidences)))
    profiles_per_support = profiles.select(
        explode_values(supports).alias("min_support"), "items"
    )
    metric_dfs = {
        "n_itemsets": filter_per_support(itemsets).withColumn("confidence", F.lit(1.0)),
        "n_rules": rules,
        "n_served": recommend(profiles_per_support, rules, by=["min_support"]),
    }
    # Add a placeholder row per support so that threshold pairs with no results still appear.
    one_row = stats.scopes.table
    placeholders = one_row.select(
        explode_values(supports).alias("min_support"), F.lit(1.0).alias("confidence")
    )
    is_confident = F.col("confidence") >= F.col("min_confidence")
    return (
        union_all(
            df.select("min_support", "confidence", F.lit(kind).alias("kind"))
            for kind, df in {**metric_dfs, "setting": placeholders}.items()
        )
        .withColumn("min_confidence", explode_values(confidences))
        .groupBy("min_support", "min_confidence", min_count.alias("min_count"))
        .agg(
            *(
                F.count_if(is_confident & (F.col("kind") == kind)).alias(kind)
                for kind in metric_dfs
            )
        )
    )


def backtest(baskets: DataFrame, cutoff: datetime, min_support: float) -> DataFrame:
    """Train on baskets before ``cutoff`` and check each recommendation against later purchases.

    ``baskets`` has ``user_id``, ``bought_at`` and ``items``. Returns ``[user_id, rec, hit]``, only
    for users with baskets on both sides of the cutoff.
    """
    labeled = baskets.select(
        "user_id", (F.col("bought_at") < cutoff).alias("early"), "items"
    )
    with cached(labeled) as labeled:
        itemsets = mine_itemsets(
            labeled.filter("early"), min_support, cache_input=False
        )
        # Keep only items that can appear in a rule, so rows stay small even for shared accounts.
        users = checkpoint(
            ItemDictionary.of_itemsets(itemsets)
            .restrict(labeled.dropna(subset=["user_id", "early"]))
            .select("user_id", "early", F.explode_outer("items").alias("item"))
            .groupBy("user_id")
            .agg(
                F.expr("collect_set(item) FILTER (WHERE early) AS items"),
                F.expr("collect_set(item) FILTER (WHERE NOT early) AS later"),
                F.expr("min(early) < max(early) AS on_both_sides"),
            )
            .filter("on_both_sides")
        )
    hit = F.coalesce(F.array_contains("later", F.col("rec")), F.lit(False))
    return recommend(users, generate_rules(itemsets)).select(
        "user_id", "rec", hit.alias("hit")
    )


def cross_validate(baskets: DataFrame, min_support: float, n_folds: int) -> DataFrame:
    """Hold out each basket item in turn and predict it using rules mined from the other folds.

    A basket's ``fold`` is its ``basket_id`` modulo ``n_folds``. Returns ``n_trials``,
    ``n_answered``, ``n_hits`` and ``hit_rate`` for each fold.
    """
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    fold = F.pmod("basket_id", F.lit(n_folds)).cast("int")
    fold_baskets = _aggregate_fold_baskets(
        baskets.select(fold.alias("fold"), "items"), min_support
    )
    other_folds = F.expr(
        f"explode(array_remove(sequence(0, {n_folds - 1}), fold)) AS fold"
    )
    training = fold_baskets.select(other_folds, "items", "weight")
    itemsets = mine_itemsets(training, min_support, by=["fold"], cache_input=False)
    # Holding out any pruned item leaves the same profile, so one null represents all of them.
    trials = fold_baskets.withColumn(
        "hidden", F.expr("explode(items || array(NULL))")
    ).selectExpr(
        "fold",
        "hidden",
        "if(hidden IS NULL, n_dropped, n_tested) AS n",
        "coalesce(array_remove(items, hidden), items) AS items",
    )
    return (
        recommend(
            trials.filter("n > 0"), generate_rules(itemsets, by=["fold"]), by=["fold"]
        )
        .groupBy("fold")
        .agg(
            F.sum("n").alias("n_trials"),
            F.expr("sum(if(rec IS NULL, 0, n)) AS n_answered"),
            F.expr("sum(if(rec = hidden, n, 0)) AS n_hits"),
        )
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_trials"))
    )


def _aggregate_fold_baskets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Prune items that cannot be frequent in any training set, and deduplicate baskets per fold.

    ``weight`` counts the baskets merged into a row, ``n_tested`` those that originally had two or
    more items, and ``n_dropped`` the items pruned from those tested baskets.
    """
    with census_of(baskets, min_support, by=["fold"]) as stats:
        dictionary = ItemDictionary.of_unions(stats)
        return repartition_and_checkpoint(
            dictionary.restrict(stats.baskets.withColumn("n_items", F.size("items")))
            .groupBy("fold", "items")
            .agg(
                F.count("*").alias("weight"),
                F.expr("count_if(n_items > 1) AS n_tested"),
                F.expr("sum(if(n_items > 1, n_items - size(items), 0)) AS n_dropped"),
            )
        )
