"""Recommendation strategies beyond the single best item: fallbacks, bundles and rule closures."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import collect_item_set
from cartlore.functions.thresholds import validate_positive
from cartlore.operators.balancing import rebalance
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.recommend import Recommender
from cartlore.operators.rules import generate_serving_rules
from cartlore.plans.limits import get_partition_count
from cartlore.plans.materialize import checkpoint, union_all
from cartlore.plans.ordering import top_k_per_group, with_position
from cartlore.plans.sizing import prepare_lookup_table, measured

# Maximum number of a user's popularity ranks collected into one array.
RANKS_PER_BLOCK = 1 << 20


def recommend_popular_items(
    user_items: DataFrame, item_counts: DataFrame, k: int = 1
) -> DataFrame:
    """Return ``[user_id, place, item]``: the ``k`` most popular items each user does not have.

    ``user_items`` has distinct ``[user_id, item]`` rows, with a null item for users with no items.
    ``item_counts`` has ``[item, freq]``; ties are broken by ascending item.
    """
    ranks = prepare_lookup_table(
        with_position(item_counts, [F.desc("freq"), "item"], "rank").drop("freq")
    )
    block_size = max(k, RANKS_PER_BLOCK)
    # A user's first k missing ranks are in the top k, or at most k after a rank they already have.
    block_expr = f"explode(array_distinct(array(0, rank div {block_size}, (rank + {k}) div {block_size}))) AS block"
    blocks = (
        user_items.join(ranks, "item", "left")
        .selectExpr("user_id", "rank", block_expr)
        .filter("block IS NOT NULL")
        .groupBy("user_id", (F.col("block") * block_size).alias("start"))
        .agg(
            F.expr(
                f"collect_list(if(rank div {block_size} = block, rank, NULL)) AS held"
            )
        )
    )
    # If a user has n ranks in a block, at least k of its first n + k ranks are missing.
    candidate_ranks = (
        f"sequence(start, start + least(size(held) + {k}, {block_size}) - 1)"
    )
    missing_ranks = F.expr(
        f"explode(slice(array_except({candidate_ranks}, held), 1, {k})) AS rank"
    )
    top_missing = top_k_per_group(
        blocks.select("user_id", missing_ranks), ["user_id"], ["rank"], k
    )
    return top_missing.join(ranks, "rank").select("user_id", "place", "item")


def recommend_for_large_sets(
    checkpointed_sets: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Recommend the best item for each of many large sets, such as the mined baskets themselves.

    Items that cannot appear in a rule are dropped before the rebalancing shuffle and scoring.
    """
    profiles = ItemDictionary.of_itemsets(itemsets).restrict(checkpointed_sets)
    with Recommender(generate_serving_rules(itemsets)) as recommender:
        return checkpoint(
            recommender.best(
                rebalance(profiles, max(1, get_partition_count(checkpointed_sets)))
            )
        )


def recommend_available(
    profiles: DataFrame, rules: DataFrame, available_items: DataFrame
) -> DataFrame:
    """Return ``[user_id, rec, origin]``, recommending only ``available_items`` (``[item, freq]``).

    ``origin`` is "rule" if a rule matches, "popular" for the popularity fallback, or "none" if the
    profile already contains every available item.
    """
    eligible_rules = rules.join(
        available_items.select(F.col("item").alias("consequent")), "consequent", "semi"
    )
    with Recommender(eligible_rules) as recommender:
        scored = checkpoint(
            recommender.best(profiles.withColumn("held", F.col("items")))
        )
    user_items = scored.select("user_id", "rec", F.explode_outer("held").alias("item"))
    unmatched = user_items.filter(F.col("rec").isNull()).drop("rec")
    origin = (
        F.when(F.col("rec").isNotNull(), "rule")
        .when(F.col("item").isNotNull(), "popular")
        .otherwise("none")
    )
    return scored.join(
        recommend_popular_items(unmatched, available_items), "user_id", "left"
    ).select("user_id", F.coalesce("rec", "item").alias("rec"), origin.alias("origin"))


def recommend_in_sequence(
    profiles: DataFrame, rules: DataFrame, n_steps: int
) -> DataFrame:
    """Return ``[user_id, step, rec, confidence]``, adding each step's item to the profile."""
    validate_positive("n_steps", n_steps)
    steps = []
    with Recommender(rules) as recommender:
        for step in range(1, n_steps + 1):
            step_input = profiles.select(
                "user_id", "items", F.col("items").alias("held")
            )
            recs = checkpoint(recommender.top(step_input, 1))
            steps.append(
                recs.select("user_id", F.lit(step).alias("step"), "rec", "confidence")
            )
            profiles = recs.selectExpr("user_id", "array_append(held, rec) AS items")
    return union_all(steps)


def infer_implied_items(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``[user_id, item, depth]`` for items the rules imply directly or transitively.

    Each iteration adds the consequents of all matching rules, and only profiles that gained items
    continue to the next. ``depth`` is the 1-based iteration that added the item.
    """
    active_profiles = profiles.select("user_id", "items")
    results = []
    new_items_agg = collect_item_set("rec").alias("new")
    with Recommender(rules) as recommender:
        for depth in count(1):
            new_items = (
                recommender.top(active_profiles).groupBy("user_id").agg(new_items_agg)
            )
            updated = measured(
                active_profiles.join(new_items, "user_id").withColumn(
                    "depth", F.lit(depth)
                )
            )
            results.append(
                updated.rows.selectExpr("user_id", "explode(new) AS item", "depth")
            )
            if not updated.n_rows:
                return union_all(results)
            active_profiles = updated.rows.select(
                "user_id", F.concat("items", "new").alias("items")
            )
