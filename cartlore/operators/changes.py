"""Apply a change feed of item additions and removals to profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import collect_item_set, members

DECISION_SCHEMA = (
    "user_id long, item_id long, changed_at timestamp, change_id long, held boolean"
)
DECISION_KEY = ["user_id", "item_id"]


def changes_to_decisions(changes: DataFrame) -> DataFrame:
    """Convert add and remove events to ``[user_id, item_id, changed_at, change_id, held]``.

    Events with a null user, item or timestamp are dropped.
    """
    return (
        changes.filter(F.col("change_type").isin("add", "remove"))
        .dropna(subset=["user_id", "item_id", "changed_at"])
        .withColumn("held", F.col("change_type") == "add")
        .select("user_id", "item_id", "changed_at", "change_id", "held")
    )


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision per user and item, breaking ties by the largest ``change_id``."""
    latest = F.max(F.struct("changed_at", "change_id", "held")).alias("latest")
    return (
        decisions.groupBy(*DECISION_KEY).agg(latest).select(*DECISION_KEY, "latest.*")
    )


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles into one ``[user_id, item_id]`` row per item."""
    # Force a sort-merge join: Spark estimates exploded size from the input and might broadcast it.
    return profiles.select("user_id", members("items").alias("item_id")).hint("merge")


def apply_decisions(profiles: DataFrame, latest_decisions: DataFrame) -> DataFrame:
    """Return the updated ``[user_id, items, n_added, n_removed]`` for users with a decision.

    New users start with an empty profile. Decisions are joined to the exploded profiles, so only
    each user's final item set is collected into an array.
    """
    affected_profiles = profiles.join(
        latest_decisions.select("user_id").distinct(), "user_id", "left_semi"
    )
    previous_items = explode_profiles(affected_profiles).withColumn(
        "was_held", F.lit(True)
    )
    was_held = F.col("was_held").isNotNull()
    is_held = F.coalesce("held", "was_held")
    return (
        previous_items.join(latest_decisions, DECISION_KEY, "full")
        .groupBy("user_id")
        .agg(
            collect_item_set(F.when(is_held, F.col("item_id"))).alias("items"),
            F.count_if(is_held & ~was_held).cast("int").alias("n_added"),
            F.count_if(was_held & ~is_held).cast("int").alias("n_removed"),
        )
    )
