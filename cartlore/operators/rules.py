"""Generation, ranking, scoring and pruning of association rules with a single-item consequent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.thresholds import DEFAULT_MIN_CONFIDENCE, validate_fraction
from cartlore.kernels.rules import make_rule_generator
from cartlore.operators.lattice import leave_one_out, singleton_itemsets
from cartlore.operators.recommend import Recommender
from cartlore.plans.materialize import checkpoint, repartition_and_checkpoint
from cartlore.plans.ordering import with_rank
from cartlore.plans.sizing import prepare_lookup_table, measured
from cartlore.plans.tasks import broadcast_table, releasing, build_task_schema


def generate_rule_candidates(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``[*by, antecedent, consequent, freq]``, using each item in turn as the consequent."""
    rule_cols = F.col("rest").alias("antecedent"), F.col("member").alias("consequent")
    return leave_one_out(itemsets).select(*by, *rule_cols, "freq")


def generate_rules(
    itemsets: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Generate association rules from mined itemsets.

    Returns ``[*by, antecedent, consequent, freq, antecedent_freq, confidence]``. Confidence is the
    fraction of baskets containing the antecedent that also contain the consequent.
    """
    validate_fraction("min_confidence", min_confidence)
    antecedents = itemsets.select(
        *by, F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq")
    )
    return (
        generate_rule_candidates(itemsets, by)
        .join(antecedents, [*by, "antecedent"])
        .withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
        .filter(F.col("confidence") >= min_confidence)
    )


def generate_serving_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Generate a pruned rule set that gives the same recommendations as the full set.

    Returns ``[antecedent, consequent, confidence]``. A rule is kept only if every antecedent item
    increases its confidence. If the itemsets are small enough to broadcast, subsets are looked up
    map-side and redundant rules are never generated.
    """
    validate_fraction("min_confidence", min_confidence)
    counts = measured(itemsets.select("items", "freq"))
    rules = generate_rules(counts.rows, min_confidence).drop("freq", "antecedent_freq")
    if not counts.fits_broadcast:
        return _drop_dominated_by_parent(checkpoint(rules))
    broadcast_counts = broadcast_table(counts.rows)
    with releasing(broadcast_counts):
        rule_generator = make_rule_generator(broadcast_counts, min_confidence)
        return checkpoint(
            counts.rows.mapInArrow(rule_generator, build_task_schema(rules))
        )


def rank_rules(rules: DataFrame) -> DataFrame:
    """Add a 1-based ``rule_rank`` by descending confidence, then consequent; ties share a rank."""
    order = [F.desc("confidence"), "consequent"]
    return with_rank(rules, ["confidence", "consequent"], order, "rule_rank")


def with_interest_measures(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add ``lift``, ``leverage`` and ``conviction``; conviction is null when confidence is 1."""
    consequents = singleton_itemsets(itemsets).select(
        F.col("item").alias("consequent"),
        F.col("freq").alias("consequent_freq"),
        "n_baskets",
    )
    # Use decimals: products of two counts can overflow 64 bits, and their difference must be exact.
    n, joint_freq, antecedent_freq, consequent_freq = (
        F.col(name).cast("decimal(18,0)")
        for name in ("n_baskets", "freq", "antecedent_freq", "consequent_freq")
    )
    ratios = {
        "lift": (n * joint_freq, antecedent_freq * consequent_freq),
        "leverage": (n * joint_freq - antecedent_freq * consequent_freq, n * n),
        "conviction": (
            antecedent_freq * (n - consequent_freq),
            n * (antecedent_freq - joint_freq),
        ),
    }
    return rules.join(prepare_lookup_table(consequents), "consequent").withColumns(
        {
            name: F.try_divide(numerator.cast("double"), denominator.cast("double"))
            for name, (numerator, denominator) in ratios.items()
        }
    )


def drop_dominated(rules: DataFrame) -> DataFrame:
    """Drop rules whose confidence is no higher than that of a more general rule.

    A more general rule has the same consequent and a proper subset of the antecedent. It applies
    wherever the longer rule does, so recommendations are unchanged. A rule is kept if it ranks
    first for its consequent when its own antecedent is scored as a profile. Most rules are
    dominated by a rule with just one item fewer, so an equi-join removes those first.
    """
    rules = repartition_and_checkpoint(_drop_dominated_by_parent(checkpoint(rules)))
    antecedent_size = F.size("antecedent")
    candidates = rules.withColumns(
        {"_target": F.col("consequent"), "_winner_size": antecedent_size}
    )
    profiles = rules.select(
        F.struct(*rules.columns).alias("_entrant"),
        F.col("consequent").alias("_target"),
        F.col("antecedent").alias("items"),
    )
    is_non_dominated = F.col("_winner_size") == F.size("_entrant.antecedent")
    with Recommender(
        candidates, by=["_target"], tie_break=["_winner_size"]
    ) as recommender:
        return checkpoint(
            recommender.best(profiles).filter(is_non_dominated).select("_entrant.*")
        )


def _drop_dominated_by_parent(rules: DataFrame) -> DataFrame:
    """Drop rules with no higher confidence than a parent rule (one antecedent item removed)."""
    parent_rules = rules.selectExpr(
        "sort_array(antecedent) AS rest", "consequent", "confidence AS rival"
    )
    dominated = (
        leave_one_out(rules.withColumn("items", F.sort_array("antecedent")))
        .join(parent_rules, ["rest", "consequent"])
        .filter("rival >= confidence")
    )
    non_dominated = rules.join(
        dominated, ["antecedent", "consequent", "confidence"], "left_anti"
    )
    return non_dominated.select(*rules.columns)


def compare_rules(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every rule in either set with ``old_confidence``, ``new_confidence`` and ``status``."""
    join_keys = ["antecedent", "consequent"]
    before = old.select(*join_keys, F.col("confidence").alias("old_confidence"))
    after = new.select(*join_keys, F.col("confidence").alias("new_confidence"))
    status = (
        F.when(F.col("old_confidence").isNull(), "appeared")
        .when(F.col("new_confidence").isNull(), "vanished")
        .otherwise("kept")
    )
    return before.join(after, join_keys, "full").withColumn("status", status)
