"""Operators for user-supplied rules with schema ``[rule_id, antecedent, consequent, confidence]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import distinct_items, item_set
from cartlore.operators.containment import containment_join, join_rare_patterns
from cartlore.operators.recommend import Recommender
from cartlore.operators.support import count_support
from cartlore.plans.limits import WORKER_VALUES
from cartlore.plans.materialize import checkpoint, with_row_id
from cartlore.plans.ordering import top_k_per_group, with_position
from cartlore.plans.sizing import measured


def rule_validation_error() -> Column:
    """Return a column with the rule's validation error code, or null if the rule is valid."""
    has_null = F.get(F.sort_array("antecedent"), 0).isNull()
    is_circular = F.array_contains("antecedent", F.col("consequent"))
    return (
        F.when(has_null, "bad_antecedent")
        .when(F.col("consequent").isNull() | is_circular, "bad_consequent")
        .when(
            F.col("confidence").isNull() | ~F.col("confidence").between(0, 1),
            "bad_confidence",
        )
    )


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, including duplicates, with their antecedents normalized to sets."""
    # abs() normalizes -0.0 to 0.0 so that the two rank equally.
    normalized_cols = {
        "antecedent": item_set("antecedent"),
        "confidence": F.abs("confidence"),
    }
    return rules.filter(rule_validation_error().isNull()).withColumns(normalized_cols)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add a ``status`` to each row and a 1-based rank, ``rule_no``, to the "ok" rows.

    Among rules with the same antecedent and consequent, the one with the highest confidence is "ok"
    and the rest are marked "duplicate". Remaining ties are broken by the smaller ``rule_id``.
    """
    unique_rules = (
        filter_valid_rules(rules)
        .groupBy("antecedent", "consequent")
        .agg(
            F.min(F.struct((-F.col("confidence")).alias("doubt"), "rule_id")).alias(
                "best"
            )
        )
        .select("best.doubt", "consequent", "best.rule_id")
    )
    rule_numbers = with_position(
        unique_rules, unique_rules.columns, "rule_no", start=1
    ).select("rule_id", "rule_no")
    dedup_status = F.when(F.col("rule_no").isNull(), "duplicate").otherwise("ok")
    numbered = rules.join(rule_numbers, "rule_id", "left")
    return numbered.withColumn(
        "status", F.coalesce(rule_validation_error(), dedup_status)
    )


def count_rule_support(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the sets that contain each rule's antecedent, and those that also contain its consequent.

    Returns ``[rule_id, confidence, antecedent_freq, freq]``.
    """
    rule_itemsets = F.array(
        "antecedent", F.sort_array(F.array_append("antecedent", F.col("consequent")))
    )
    candidates = rules.select(
        "rule_id", "confidence", F.posexplode(rule_itemsets).alias("side", "items")
    )
    return (
        count_support(sets, checkpoint(candidates))
        .groupBy("rule_id", "confidence")
        .agg(
            F.expr("min_by(freq, side) AS antecedent_freq"),
            F.expr("max_by(freq, side) AS freq"),
        )
    )


def count_rule_support_by_group(
    baskets: DataFrame, rules: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Return ``[rule_id, *per, antecedent_freq, freq]`` for groups where the antecedent occurs.

    A rule that is duplicated under several IDs is matched against the baskets only once.
    """
    rule_keys = ["antecedent", "consequent"]
    unique_rules = with_row_id(rules.select(*rule_keys).distinct(), "rule_no")
    matches = containment_join(
        baskets.select(*per, "items"), unique_rules, "antecedent", probe="consequent"
    )
    counts = matches.groupBy("rule_no", *per).agg(
        F.count("*").alias("antecedent_freq"), F.expr("count_if(probe_at > 0) AS freq")
    )
    id_mapping = rules.join(unique_rules, rule_keys).select("rule_id", "rule_no")
    return id_mapping.join(counts, "rule_no").drop("rule_no")


def compute_rule_usage(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the profiles each rule applies to, and those for which it ranks first.

    Returns ``[rule_id, n_applies, n_wins]``. Small rule sets are matched map-side. For larger ones,
    rules that require a rare item are joined to the profiles once, and both counts reuse that join.
    """
    sets = profiles.select("items")
    sized_rules = measured(rules)
    # Python workers count a rule as two itemsets: its antecedent without and with the consequent.
    if 2 * sized_rules.n_values + sized_rules.n_rows <= WORKER_VALUES.of(rules):
        match_counts = _count_applicable_profiles(sets, sized_rules.rows)
        with Recommender(sized_rules.rows, tie_break=["rule_id"]) as recommender:
            win_counts = checkpoint(recommender.top(sets, 1).groupBy("rule_id").count())
    else:
        match_counts, win_counts = _compute_usage_by_rarity(sets, sized_rules.rows)
    n_wins = F.zeroifnull("count").alias("n_wins")
    return match_counts.join(win_counts, "rule_id", "left").select(
        "rule_id", "n_applies", n_wins
    )


def build_item_audiences(profiles: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` users by confidence for each ``rec``, with its total ``audience_size``."""
    with Recommender(rules) as recommender:
        members = checkpoint(
            recommender.top(profiles.select("user_id", "items")).drop("place")
        )
    sizes = members.groupBy("rec").agg(F.count("*").alias("audience_size"))
    return top_k_per_group(members, ["rec"], [F.desc("confidence"), "user_id"], k).join(
        sizes, "rec"
    )


def _count_applicable_profiles(sets: DataFrame, rules: DataFrame) -> DataFrame:
    counts = count_rule_support(sets, rules)
    return counts.selectExpr("rule_id", "antecedent_freq - freq AS n_applies")


def _compute_usage_by_rarity(
    sets: DataFrame, rules: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_applies`` for every ``rule_id``, and a win ``count`` for rules that ever rank first."""
    sets = with_row_id(sets.withColumn("items", distinct_items("items")), "set_no")
    unique_rules = with_row_id(_deduplicate_rules(rules), "rule_no")
    rare_matches, common_rules = join_rare_patterns(
        sets, unique_rules, "antecedent", probe="consequent"
    )
    candidate_cols = ["set_no", "confidence", "rec", "rule_id"]
    applicable = rare_matches.filter("probe_at = 0").withColumnRenamed(
        "consequent", "rec"
    )
    matches = checkpoint(applicable.select("rule_no", *candidate_cols))

    with Recommender(common_rules.rows, tie_break=["rule_id"]) as recommender:
        candidates = matches.select(*candidate_cols).union(
            recommender.top(sets, 1).select(*candidate_cols)
        )
        best_matches = top_k_per_group(
            candidates, ["set_no"], [F.desc("confidence"), "rec", "rule_id"], 1
        )
        win_counts = checkpoint(best_matches.groupBy("rule_id").count())

    remaining_rules = common_rules.rows.unionByName(
        unique_rules.filter("size(antecedent) = 0")
    )
    remaining_counts = _count_applicable_profiles(
        sets, remaining_rules.withColumn("rule_id", F.col("rule_no"))
    )
    counts = (
        matches.groupBy("rule_no")
        .agg(F.count("*").alias("n_applies"))
        .union(remaining_counts)
    )
    match_counts = (
        _map_rule_numbers(rules, unique_rules)
        .join(counts, "rule_no", "left")
        .groupBy("rule_id", "confidence")
        .agg(F.zeroifnull(F.max("n_applies")).alias("n_applies"))
    )
    return match_counts, win_counts


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the top-ranked rule per antecedent and consequent, with the group size as ``n_copies``."""
    best_rule = F.expr("min(struct(-confidence AS doubt, rule_id)) AS best")
    unique_rules = rules.groupBy("antecedent", "consequent").agg(
        best_rule, F.count("*").alias("n_copies")
    )
    return unique_rules.selectExpr(
        "* EXCEPT (best)", "best.rule_id", "-best.doubt AS confidence"
    )


def _map_rule_numbers(rules: DataFrame, unique_rules: DataFrame) -> DataFrame:
    """Map each rule to its deduplicated rule's number, as ``[rule_id, confidence, rule_no]``."""
    join_condition = F.expr(
        "own.antecedent <=> best.antecedent AND own.consequent <=> best.consequent"
    )
    duplicates = rules.alias("own").join(
        unique_rules.filter("n_copies > 1").alias("best"), join_condition
    )
    non_duplicates = unique_rules.filter("n_copies = 1").select(
        "rule_id", "confidence", "rule_no"
    )
    return non_duplicates.union(
        duplicates.select("own.rule_id", "own.confidence", "rule_no")
    )
