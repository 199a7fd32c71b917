"""As-of join and sessionization operators that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlore.functions.calendar import to_micros, time_slot
from cartlore.functions.sets import collect_item_set

# Time bucket width. A key's events within one bucket are sorted in a single task.
TIME_BUCKET_DURATION = timedelta(minutes=10)


def with_next_event(
    requests: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``next_at``: the time of the first event with the same keys at or after the request's
    ``at``, or null if there is none. Keys and timestamps must not be null.

    This is a forward as-of join that never builds request-event pairs. It searches the request's
    own time bucket, then falls back to the first events of the key's later buckets.
    """
    timeline = (
        requests.select(*keys, "at")
        .unionByName(events.select(*keys, "at", F.col("at").alias("_event")), True)
        .groupBy(*keys, "at")
        .agg(F.min("_event").alias("_event"))
        .withColumn("_slot", time_slot("at", TIME_BUCKET_DURATION))
    )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(F.desc("at"))
    key_window = Window.partitionBy(*keys).orderBy(F.desc("_slot"))
    later_buckets_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    next_bucket_events = (
        timeline.groupBy(*keys, "_slot")
        .agg(F.min("_event").alias("_first"))
        .select(
            *keys, "_slot", F.min("_first").over(later_buckets_window).alias("_beyond")
        )
    )
    next_events = (
        timeline.withColumn("_within", F.min("_event").over(bucket_window))
        .join(next_bucket_events, [*keys, "_slot"])
        .select(*keys, "at", F.coalesce("_within", "_beyond").alias("next_at"))
    )
    return requests.join(next_events, [*keys, "at"])


def build_visit_fragments(scans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return ``[user_id, started_at, ended_at, n_scans, items]`` per user and time bucket.

    Buckets are ``max_gap`` wide, so no gap within one can end a visit and its scans can be
    pre-aggregated before the shuffle.
    """
    return (
        scans.groupBy("user_id", time_slot("scanned_at", max_gap).alias("_slot"))
        .agg(
            F.min("scanned_at").alias("started_at"),
            F.max("scanned_at").alias("ended_at"),
            F.count("*").alias("n_scans"),
            collect_item_set("item_id").alias("items"),
        )
        .drop("_slot")
    )


def merge_visits(fragments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each user's fragments or complete visits that are at most ``max_gap`` apart.

    Items are deduplicated before the shuffle, so even an arbitrarily long visit collects only its
    distinct items.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(max_previous_end)
    visit_start = F.when(
        F.coalesce(gap_micros > to_micros(max_gap), F.lit(True)), F.col("started_at")
    )
    interval_keys = ["user_id", "started_at", "ended_at"]
    visits = (
        fragments.select(*interval_keys)
        .distinct()
        .withColumn("_opening", visit_start)
        .select(*interval_keys, F.max("_opening").over(user_window).alias("_visit"))
    )
    return (
        fragments.join(visits, interval_keys)
        .select(
            *interval_keys,
            "_visit",
            "n_scans",
            F.posexplode("items").alias("_place", "_item"),
        )
        .groupBy("user_id", F.col("_visit").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum(F.when(F.col("_place") == 0, F.col("n_scans"))).alias("n_scans"),
            collect_item_set("_item").alias("items"),
        )
    )
