"""Sequential pattern mining over users' purchase histories."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.thresholds import validate_fraction
from cartlore.kernels.sequences import follower_counter
from cartlore.operators.timeline import with_next_event
from cartlore.plans.limits import HISTORY_ITEMS
from cartlore.plans.materialize import (
    checkpoint,
    repartition_and_checkpoint,
    summarized,
    union_all,
)
from cartlore.plans.sizing import prepare_lookup_table, measured, split_oversized_groups
from cartlore.plans.tasks import broadcast_table, releasing, build_task_schema


def mine_sequences(
    visits: DataFrame, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return ``[sequence, n_users]`` for all frequent sequences of length 1 or more.

    ``visits`` has ``user_id``, ``at`` and ``items``. A user supports a sequence by buying its items
    in order at strictly increasing times. Support is a fraction of all users with a visit.

    Each pass extends the frequent sequences by one item (Srikant and Agrawal, "Mining sequential
    patterns", 1996). Regular histories are matched map-side against the broadcast sequences. Joins
    are used for oversized histories, or for all of them if the sequences are too large to broadcast.
    """
    validate_fraction("min_support", min_support)
    visits = visits.selectExpr(
        "user_id", "at", "coalesce(items, array()) AS items"
    ).dropna()
    history_size = F.expr("sum(size(items) + 1)")
    regular, oversized = split_oversized_groups(
        visits, "user_id", history_size, HISTORY_ITEMS.of(visits)
    )
    histories = _build_user_histories(regular)
    if oversized is not None:
        oversized = checkpoint(oversized.repartition(*visits.columns))
    item_counts, n_users = _count_users_per_item(histories, oversized)
    is_frequent = F.col("n_users") >= max(
        math.ceil(min_support * n_users), min_count, 1
    )
    frequent_items = item_counts.filter(is_frequent)

    level = measured(
        frequent_items.select(F.array("item").alias("sequence"), "n_users")
    )
    levels = [level.rows]
    tracker = (
        None if oversized is None else _SequenceEndTracker(oversized, frequent_items)
    )
    while level.n_rows:
        if histories is not None and not level.fits_broadcast:
            histories = None
            tracker = _SequenceEndTracker(visits, frequent_items)
        partial_counts = [] if tracker is None else [tracker.extend(levels)]
        broadcasts = [] if histories is None else [broadcast_table(level.rows)]
        for counter in map(follower_counter, broadcasts):
            partial_counts.append(
                histories.mapInArrow(counter, build_task_schema(level.rows))
            )
        totals = (
            union_all(partial_counts)
            .groupBy("sequence")
            .agg(F.sum("n_users").alias("n_users"))
        )
        with releasing(*broadcasts):
            level = measured(totals.filter(is_frequent))
        levels.append(level.rows)
    return union_all(levels)


def _build_user_histories(visits: DataFrame) -> DataFrame:
    """Return one row per user with chronological arrays of ``times`` and ``visits`` (item lists)."""
    sorted_history = F.expr(
        "sort_array(collect_list(struct(unix_micros(at) AS time, items))) AS history"
    )
    histories = visits.repartition("user_id").groupBy("user_id").agg(sorted_history)
    return repartition_and_checkpoint(
        histories.selectExpr("history.time AS times", "history.items AS visits")
    )


def _count_users_per_item(
    histories: DataFrame, oversized: DataFrame | None
) -> tuple[DataFrame, int]:
    """Return ``[item, n_users]`` and the user total, counted via a null sentinel item per user."""
    user_items = histories.selectExpr(
        "explode(array_union(flatten(visits), array(NULL))) AS item"
    )
    if oversized is not None:
        purchases = oversized.selectExpr(
            "user_id", "explode(array_union(items, array(NULL))) AS item"
        )
        user_items = user_items.unionByName(purchases.distinct().select("item"))
    counts = user_items.groupBy("item").agg(F.count("*").alias("n_users"))
    counts, metrics = summarized(counts, n_users=F.max("n_users"))
    return counts.filter("item IS NOT NULL"), metrics.n_users or 0


class _SequenceEndTracker:
    """Tracks the earliest end time (``at``) of each sequence that a user supports."""

    def __init__(self, visits: DataFrame, frequent_items: DataFrame):
        purchases = visits.select("user_id", "at", F.explode("items").alias("item"))
        purchases = purchases.join(
            prepare_lookup_table(frequent_items), "item", "left_semi"
        )
        self._purchases = checkpoint(purchases.distinct())
        by_user_item = self._purchases.groupBy(
            "user_id", F.array("item").alias("sequence")
        )
        self._ends = by_user_item.agg(F.min("at").alias("at"))
        self._length = 1

    def extend(self, levels: list[DataFrame]) -> DataFrame:
        """Extend the last level by one item and return ``[sequence, 1]`` per supporting user."""
        for frequent_sequences in levels[self._length - 1 :]:
            self._step(frequent_sequences)
        return self._ends.selectExpr("sequence", "1L AS n_users")

    def _step(self, frequent_sequences: DataFrame) -> None:
        prefix = F.slice("sequence", 1, self._length - 1).alias("overlap")
        suffix = F.slice("sequence", 2, self._length - 1).alias("overlap")
        last_items = frequent_sequences.select(
            prefix, F.element_at("sequence", -1).alias("item")
        )
        # Each collected list is bounded by the number of frequent items.
        next_items = last_items.groupBy("overlap").agg(
            F.collect_list("item").alias("next_items")
        )
        extensions = frequent_sequences.select("sequence", suffix).join(
            next_items, "overlap"
        )
        earliest_next_at = (F.col("at") + timedelta(microseconds=1)).alias("at")
        requests = self._ends.join(extensions, "sequence").select(
            "user_id",
            "sequence",
            earliest_next_at,
            F.explode("next_items").alias("item"),
        )
        next_purchases = with_next_event(
            checkpoint(requests), self._purchases, ["user_id", "item"]
        )
        extended_sequence = F.array_append("sequence", F.col("item")).alias("sequence")
        end_times = next_purchases.select(
            "user_id", extended_sequence, F.col("next_at").alias("at")
        )
        self._ends = checkpoint(end_times.filter("at IS NOT NULL"))
        self._length += 1
