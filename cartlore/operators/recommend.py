"""Item recommendations for profiles, based on association rules.

A rule applies to a profile that contains its entire antecedent but not its consequent. Rules are
ranked by confidence descending, then consequent ascending.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import distinct_items
from cartlore.functions.thresholds import validate_positive
from cartlore.kernels.matching import make_rule_matcher
from cartlore.operators.containment import (
    containment_join,
    containment_join_exploded,
    join_rare_patterns,
)
from cartlore.plans.limits import MAX_SEARCH_SET_ITEMS
from cartlore.plans.materialize import checkpoint, union_all, with_row_id
from cartlore.plans.ordering import top_k_per_group
from cartlore.plans.sizing import measured, split_oversized_groups
from cartlore.plans.tasks import releasing, build_task_schema

# Text output placeholder for a missing recommendation. Tables use null, as 0 is a valid item.
NO_RECOMMENDATION = 0


def match_rules(
    profiles: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return a row per profile and applicable rule, with the columns of both except ``items``."""
    matches = containment_join(profiles, rules, "antecedent", probe="consequent", by=by)
    return matches.filter("probe_at = 0").drop("probe_at", "completed_at")


def recommend(
    profiles: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each profile with ``items`` replaced by the best ``rec`` and its ``confidence``.

    The result is lazy, so the rules stay broadcast for as long as it is referenced. In jobs and
    loops, use a ``Recommender`` and close it instead.
    """
    return Recommender(rules, by).best(profiles)


class Recommender:
    """Recommender that prepares rules once for reuse across profile tables.

    The strategy depends on the measured size of the rules. If they fit in a Python worker, they are
    matched map-side in rank order, without a shuffle. For larger rule sets, only rules on common
    items are matched map-side, block by block. Rules that require a rare item go through a
    containment join with the few profiles that have it; an aggregation then picks the best matches.
    Duplicates and nulls in a profile's ``items`` are ignored.

    Calling ``close`` or exiting a ``with`` block frees the broadcasts. Materialize results first.

    Args:
        by: join keys; a profile only matches rules with the same values in these columns.
        tie_break: non-null rule columns used to break ties, in ascending order. They are
            returned with each recommendation.
    """

    def __init__(
        self, rules: DataFrame, by: Sequence[str] = (), tie_break: Sequence[str] = ()
    ):
        self._by = list(by)
        self._shown = ["consequent", "confidence", *tie_break]
        self._rules = measured(rules.select(*by, "antecedent", *self._shown))
        ascending_keys = [(name, "ascending") for name in ("consequent", *tie_break)]
        self._order = [("confidence", "descending"), *ascending_keys]
        self._blocks = (
            self._rules.broadcast_blocks(self._order)
            if self._rules.fits_workers
            else []
        )

    def __enter__(self) -> Recommender:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Destroy the broadcast rules on all executors."""
        while self._blocks:
            self._blocks.pop().destroy()

    def best(self, profiles: DataFrame) -> DataFrame:
        """Replace ``items`` with ``rec`` and ``confidence``, both null if no rule applies."""
        return self._score(profiles, 1, keep_unserved=True).drop("place")

    def top(self, profiles: DataFrame, k: int | None = None) -> DataFrame:
        """Return a row for each of a profile's top ``k`` distinct recommendations (default: all).

        Replaces ``items`` with ``place`` (1-based), ``rec`` and its highest ``confidence``.
        """
        validate_positive("k", k)
        return self._score(
            profiles, k or max(self._rules.n_rows, 1), keep_unserved=False
        )

    def best_for_holdings(self, user_items: DataFrame) -> DataFrame:
        """Return ``[user_id, n_items, rec]`` for profiles given as distinct ``[user_id, item]`` rows.

        Null items are ignored, but their users still get a row. Oversized profiles are joined to
        the rules without being collected into arrays. ``user_items`` is read more than once.
        """
        n_items = F.expr("int(count(item)) AS n_items")
        limit = MAX_SEARCH_SET_ITEMS.of(user_items)
        regular, oversized = split_oversized_groups(
            user_items, "user_id", F.count("item"), limit
        )
        profiles = regular.groupBy("user_id").agg(
            n_items, F.collect_list("item").alias("items")
        )
        scored = self.best(profiles).select("user_id", "n_items", "rec")
        if oversized is None:
            return scored
        entries = oversized.dropna().withColumn("position", F.lit(1))
        matches = containment_join_exploded(
            entries, "user_id", self._rules.rows, "antecedent", probe="consequent"
        )
        best_matches = (
            matches.filter("probe_at = 0").groupBy("user_id").agg(self._preferred())
        )
        scored_oversized = (
            oversized.groupBy("user_id")
            .agg(n_items)
            .join(best_matches, "user_id", "left")
        )
        return scored.union(
            scored_oversized.select("user_id", "n_items", "_rule.consequent")
        )

    def _score(self, profiles: DataFrame, k: int, keep_unserved: bool) -> DataFrame:
        if len(self._blocks) == 1:
            scored = self._try_block(profiles, self._blocks[0], k, keep_unserved)
        else:
            numbered = with_row_id(profiles, "_profile")
            top_matches = self._winners(
                numbered.select("_profile", *self._by, "items"), k
            )
            joined = numbered.join(
                top_matches, "_profile", "left" if keep_unserved else "inner"
            )
            scored = joined.drop("_profile", "items")
        return scored.withColumnRenamed("consequent", "rec")

    def _try_block(
        self, profiles: DataFrame, block: Broadcast, k: int, keep_unserved: bool = False
    ) -> DataFrame:
        schema_template = profiles.drop("items").withColumn("place", F.lit(1))
        schema = build_task_schema(
            schema_template, self._rules.rows.select(*self._shown)
        )
        matcher = make_rule_matcher(block, self._by, self._shown, k, keep_unserved)
        return profiles.mapInArrow(matcher, schema)

    def _winners(self, profiles: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches per profile as ``[_profile, place, *self._shown]``.

        Matches come from multiple broadcast blocks or from the containment join.
        """
        if self._blocks:
            matches = union_all(
                self._try_block(profiles, block, k) for block in self._blocks
            )
        else:
            matches = self._match_by_rarity(profiles, k)
        if k == 1:
            ranked = matches.groupBy("_profile").agg(
                self._preferred(), F.lit(1).alias("place")
            )
        else:
            candidates = matches.groupBy("_profile", "consequent").agg(
                self._preferred()
            )
            ranked = top_k_per_group(candidates, ["_profile"], ["_rule"], k)
        return ranked.select("_profile", "place", "_rule.*").drop("_doubt")

    def _match_by_rarity(self, profiles: DataFrame, k: int) -> DataFrame:
        """Return applicable rules as ``[_profile, *self._shown]``, for at least the top ``k`` items."""
        sets = profiles.withColumn("items", distinct_items("items"))
        rare_matches, common_rules = join_rare_patterns(
            sets, self._different_rules, "antecedent", probe="consequent", by=self._by
        )
        matches = [rare_matches.filter("probe_at = 0")]
        if blocks := common_rules.broadcast_blocks(self._order):
            with releasing(*blocks):
                matches += [
                    checkpoint(self._try_block(profiles, block, k)) for block in blocks
                ]
        else:
            matches.append(match_rules(sets, common_rules.rows, self._by))
        return union_all(df.select("_profile", *self._shown) for df in matches)

    @cached_property
    def _different_rules(self) -> DataFrame:
        """Deduplicated rules, so that only the top-ranked copy of each is matched to profiles."""
        grouped_rules = self._rules.rows.groupBy(*self._by, "antecedent", "consequent")
        unique_rules = grouped_rules.agg(self._preferred()).select(
            *self._by, "antecedent", "_rule.*"
        )
        return checkpoint(unique_rules.drop("_doubt"))

    def _preferred(self) -> Column:
        """Return an aggregate expression that selects the top-ranked rule as the struct ``_rule``."""
        negated_confidence = (-F.col("confidence")).alias("_doubt")
        return F.min(F.struct(negated_confidence, *self._shown)).alias("_rule")
