"""A persistent table of profiles, updated by merging change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.operators.changes import (
    DECISION_KEY,
    DECISION_SCHEMA,
    apply_decisions,
    changes_to_decisions,
    get_latest_decisions,
)
from cartlore.plans.materialize import checkpoint
from cartlore.sources.versioned import KeyedTable


class ProfileStore:
    """Stores profiles keyed by ``user_id`` under ``folder``.

    The latest add or remove decision for each item is also stored, so a late or replayed feed
    cannot overwrite a newer change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._profiles = KeyedTable(
            spark, f"{folder}/profiles", "user_id long, items array<long>", ["user_id"]
        )
        self._decisions = KeyedTable(
            spark, f"{folder}/decisions", DECISION_SCHEMA, DECISION_KEY
        )

    def read(self) -> DataFrame:
        """Return the current profiles as ``[user_id, items]``."""
        return self._profiles.read()

    def start_from(self, profiles: DataFrame) -> None:
        """Initialize the store from ``profiles``. Does nothing if it is already initialized."""
        self._profiles.publish(profiles.withColumn("items", F.sort_array("items")), 0)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge a change feed; return all profiles with the feed's ``n_added`` and ``n_removed``."""
        incoming = changes_to_decisions(changes)
        stored = self._decisions.read(touching=incoming.select(*DECISION_KEY))
        latest = checkpoint(get_latest_decisions(incoming.unionByName(stored)))
        new_decisions = latest.join(stored, [*DECISION_KEY, "change_id"], "left_anti")
        _upsert_if_not_empty(self._decisions, new_decisions)

        previous = self.read()
        updated = checkpoint(apply_decisions(previous, latest))
        existing = previous.select("user_id", F.lit(True).alias("known"))
        is_changed = F.col("known").isNull() | (
            F.col("n_added") + F.col("n_removed") > 0
        )
        _upsert_if_not_empty(
            self._profiles, updated.join(existing, "user_id", "left").filter(is_changed)
        )
        change_counts = updated.drop("items")
        return (
            self.read()
            .join(change_counts, "user_id", "left")
            .fillna(0, ["n_added", "n_removed"])
        )


def _upsert_if_not_empty(table: KeyedTable, df: DataFrame) -> None:
    if not df.isEmpty():
        table.upsert(df, table.next_version())
