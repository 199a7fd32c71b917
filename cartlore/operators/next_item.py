"""Next-item recommendations for each step of an ordered basket, without materializing prefixes.

A rule applies to a contiguous range of steps: from the step that completes its antecedent to the
step before its consequent is scanned. Each basket is therefore matched only once, and each step
uses the best rule whose range includes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.containment import containment_join, containment_join_exploded
from cartlore.plans.limits import MAX_SEARCH_SET_ITEMS
from cartlore.plans.materialize import checkpoint
from cartlore.plans.ordering import with_position
from cartlore.plans.sizing import prepare_lookup_table, split_oversized_groups

SCAN_COLUMNS = ("basket_id", "item_id", "scanned_at", "scan_id")


class StepRecommender:
    """Per-step recommender that deduplicates and ranks rules once for reuse across scan tables."""

    def __init__(self, rules: DataFrame):
        grouped_rules = rules.groupBy("antecedent", "consequent")
        unique_rules = grouped_rules.agg(F.max("confidence").alias("confidence"))
        order = [F.desc("confidence"), "consequent", "antecedent"]
        self._rules = with_position(unique_rules, order, "preference").drop(
            "confidence"
        )

    def score(self, scans: DataFrame) -> DataFrame:
        """Return the first scan per basket and item, with its 1-based ``step`` and a ``rec``.

        ``scans`` must have non-null ``SCAN_COLUMNS`` and is read more than once. ``rec`` is the
        best recommendation given the items scanned up to and including that step, or null.
        """
        limit = MAX_SEARCH_SET_ITEMS.of(scans)
        regular, oversized = split_oversized_groups(
            scans, "basket_id", F.count("*"), limit
        )
        scored = self._score_as_arrays(regular)
        return (
            scored
            if oversized is None
            else scored.unionByName(self._score_as_rows(oversized))
        )

    def _score_as_arrays(self, scans: DataFrame) -> DataFrame:
        """Score baskets by collecting each into an array and exploding the rules' step ranges."""
        sorted_scans = F.expr(
            "sort_array(collect_list(struct(scanned_at, scan_id, item_id))) AS scans"
        )
        first_scans_expr = "filter(scans, (scan, n) -> array_position(items, scan.item_id) = n + 1) AS scans"
        basket_scans = scans.groupBy("basket_id").agg(sorted_scans)
        baskets = checkpoint(
            basket_scans.withColumn("items", F.col("scans.item_id")).selectExpr(
                "basket_id", first_scans_expr
            )
        )
        sets = baskets.selectExpr(
            "basket_id", "size(scans) AS n_steps", "scans.item_id AS items"
        )
        step_recs = (
            _with_step_ranges(
                containment_join(sets, self._rules, "antecedent", probe="consequent")
            )
            .withColumn("step", F.expr("explode(sequence(first_step, last_step))"))
            .groupBy("basket_id", "step")
            .agg(F.min_by("consequent", "preference").alias("rec"))
        )
        return (
            baskets.select("basket_id", F.posexplode("scans").alias("index", "scan"))
            .selectExpr("basket_id", "index + 1 AS step", "scan.*")
            .join(step_recs.hint("merge"), ["basket_id", "step"], "left")
        )

    def _score_as_rows(self, scans: DataFrame) -> DataFrame:
        """Score baskets as rows distributed across tasks, splitting step ranges into blocks.

        A range is covered by its first and last aligned block of each size 1, 2, 4, ..., and a step
        belongs to one block of each size. Each rule therefore needs about log n rows instead of n.
        """
        steps = _number_scan_steps(scans)
        entries = steps.withColumnsRenamed({"item_id": "item", "step": "position"})
        matches = containment_join_exploded(
            entries, "basket_id", self._rules, "antecedent", probe="consequent"
        ).join(steps.filter("step = 1").select("basket_id", "n_steps"), "basket_id")
        level = F.expr("explode(sequence(0, int(log2(n_steps + 0.5D))))")
        blocks = (
            _with_step_ranges(matches)
            .withColumn("level", level)
            .withColumn("first_block", F.expr("((first_step - 1) >> level) + 1"))
            .withColumn("last_block", F.expr("((last_step + 1) >> level) - 1"))
            .filter("first_block <= last_block")
            .withColumn("block", F.explode(F.array("first_block", "last_block")))
            .groupBy("basket_id", "level", "block")
            .agg(
                F.min_by("consequent", "preference").alias("consequent"),
                F.min("preference").alias("preference"),
            )
        )
        return (
            steps.withColumn("level", level)
            .withColumn("block", F.expr("step >> level"))
            .join(
                checkpoint(blocks).hint("merge"),
                ["basket_id", "level", "block"],
                "left",
            )
            .groupBy(*SCAN_COLUMNS, "step")
            .agg(F.min_by("consequent", "preference").alias("rec"))
        )


def _with_step_ranges(matches: DataFrame) -> DataFrame:
    """Add each match's inclusive ``first_step`` to ``last_step`` range, dropping empty ranges."""
    return (
        matches.withColumnRenamed("completed_at", "first_step")
        .withColumn("last_step", F.expr("if(probe_at > 0, probe_at - 1, n_steps)"))
        .filter("first_step <= last_step")
    )


def _number_scan_steps(scans: DataFrame) -> DataFrame:
    """Keep each item's first scan and add ``step`` and ``n_steps``, without a window function."""
    keys = ["basket_id", "item_id"]
    earliest_scan = F.min(F.struct("scanned_at", "scan_id")).alias("first")
    first_scans = scans.groupBy(*keys).agg(earliest_scan).select(*keys, "first.*")
    numbered = with_position(
        first_scans, ["basket_id", "scanned_at", "scan_id"], "position"
    )
    basket_offsets = numbered.groupBy("basket_id").agg(
        F.min("position").alias("start"), F.count("*").cast("int").alias("n_steps")
    )
    step = F.expr("int(position - start + 1) AS step")
    with_offsets = numbered.join(prepare_lookup_table(basket_offsets), "basket_id")
    return checkpoint(with_offsets.select(*SCAN_COLUMNS, step, "n_steps"))
