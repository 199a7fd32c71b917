"""Streaming jobs that score profiles and in-progress baskets against a fixed rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.changes import (
    DECISION_KEY,
    DECISION_SCHEMA,
    changes_to_decisions,
    explode_profiles,
    get_latest_decisions,
)
from cartlore.operators.next_item import SCAN_COLUMNS, StepRecommender
from cartlore.operators.recommend import Recommender
from cartlore.plans.materialize import checkpoint
from cartlore.streaming.job import StreamJob


class FixedRulesJob(StreamJob):
    """A job that broadcasts its rules once per stream run and releases them afterwards."""

    stores_batches = False

    def __init__(self, rules: DataFrame, folder: str):
        super().__init__(rules.sparkSession, folder)
        self._rules, self._recommender = rules, None

    def recommender(self) -> Recommender:
        """Return the recommender, creating it on first use."""
        self._recommender = self._recommender or Recommender(self._rules)
        return self._recommender

    def release(self) -> None:
        if self._recommender:
            self._recommender.close()
        self._recommender = None


class ProfileScoring(FixedRulesJob):
    """Appends the top recommendation for each ``[user_id, items]`` row of a stream."""

    def __init__(self, profiles: DataFrame, rules: DataFrame, folder: str):
        super().__init__(rules, folder)
        self._profiles = profiles
        self._scored = self.append_table(
            "recommendations", "user_id long, rec long, confidence double"
        )

    def source(self) -> DataFrame:
        return self._profiles.select("user_id", "items")

    def apply(self, batch: DataFrame, version: int) -> None:
        self._scored.append(self.recommender().best(batch), version)

    def result(self) -> DataFrame:
        """Return ``[user_id, rec, confidence]``."""
        return self._scored.read()


class RecommendationRefresh(FixedRulesJob):
    """Applies a change stream to the initial ``profiles`` and rescores the affected users.

    The ``decisions`` table stores the latest change per user and item, so stale changes that
    arrive out of order are ignored. Each micro-batch writes only the changed rows, and the
    executors keep no state.
    """

    def __init__(
        self, changes: DataFrame, profiles: DataFrame, rules: DataFrame, folder: str
    ):
        super().__init__(rules, folder)
        self._changes, self._starting = changes, profiles
        self._decisions = self.keyed_table("decisions", DECISION_SCHEMA, DECISION_KEY)
        self._current = self.keyed_table(
            "recommendations", "user_id long, n_items int, rec long", ["user_id"]
        )

    def source(self) -> DataFrame:
        return changes_to_decisions(self._changes)

    def apply(self, batch: DataFrame, version: int) -> None:
        affected_users = checkpoint(batch.select("user_id").distinct())
        stored_decisions = self._decisions.read(version, affected_users)
        latest_decisions = checkpoint(
            get_latest_decisions(batch.unionByName(stored_decisions))
        )
        updates = latest_decisions.join(
            stored_decisions, [*DECISION_KEY, "change_id"], "left_anti"
        )
        self._decisions.upsert(updates, version)
        initial_items = explode_profiles(
            self._starting.join(affected_users, "user_id", "left_semi")
        )
        item = F.when(F.coalesce("held", F.lit(True)), F.col("item_id")).alias("item")
        user_items = checkpoint(
            latest_decisions.join(initial_items, DECISION_KEY, "full").select(
                "user_id", item
            )
        )
        self._current.upsert(self.recommender().best_for_holdings(user_items), version)

    def result(self) -> DataFrame:
        """Return ``[user_id, n_items, rec]`` for users with at least one change."""
        return self._current.read()


class NextItemSuggestions(StreamJob):
    """Recommends an item each time a new item is scanned into a basket.

    The ``steps`` table stores the first scan of each item, so no other state is needed. A late
    scan can reorder the steps, so all steps are recomputed for any basket with new scans.
    """

    stores_batches = False

    def __init__(self, scans: DataFrame, rules: DataFrame, folder: str):
        super().__init__(scans.sparkSession, folder)
        self._scans = scans
        self._recommender = StepRecommender(rules)
        self._steps = self.keyed_table(
            "steps",
            "basket_id long, item_id long, scanned_at timestamp, scan_id long, step int, rec long",
            ["basket_id", "item_id"],
        )

    def source(self) -> DataFrame:
        return self._scans.select(*SCAN_COLUMNS).dropna()

    def apply(self, batch: DataFrame, version: int) -> None:
        stored_scans = self._steps.read(version, batch.select("basket_id")).select(
            *SCAN_COLUMNS
        )
        self._steps.upsert(
            self._recommender.score(stored_scans.unionByName(batch)), version
        )

    def result(self) -> DataFrame:
        """Return ``[basket_id, step, item_id, rec]``."""
        return self._steps.read().select("basket_id", "step", "item_id", "rec")
