"""Streaming jobs for user activity: sessionization of scans and offer conversion tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.calendar import to_micros
from cartlore.operators.timeline import (
    merge_visits,
    build_visit_fragments,
    with_next_event,
)
from cartlore.plans.materialize import checkpoint
from cartlore.streaming.feed import DeduplicatingFeedJob
from cartlore.streaming.job import StreamJob


class VisitSessionizer(DeduplicatingFeedJob):
    """Sessionizes each user's scans into visits, splitting on gaps longer than ``max_pause``.

    A late scan can extend an existing visit or merge two; the superseded rows are deleted.
    """

    def __init__(
        self,
        scans: DataFrame,
        folder: str,
        max_pause: timedelta = timedelta(minutes=30),
    ):
        events = scans.select(
            "scan_id", "received_at", "user_id", "item_id", "scanned_at"
        )
        super().__init__(events.dropna(), "scan_id", folder)
        self._max_pause = max_pause
        self._visits = self.keyed_table(
            "visits",
            "user_id long, started_at timestamp, ended_at timestamp, n_scans long, "
            "items array<long>",
            ["user_id", "started_at"],
            sort_by="ended_at",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        in_lookback = F.col("ended_at") >= _lookback_start(
            batch, "scanned_at", self._max_pause
        )
        existing = self._visits.read(
            version, batch.select("user_id"), where=in_lookback
        )
        fragments = checkpoint(
            build_visit_fragments(batch, self._max_pause).unionByName(existing)
        )
        self._visits.upsert(
            merge_visits(fragments, self._max_pause), version, replacing=existing
        )

    def result(self) -> DataFrame:
        """Return ``[user_id, started_at, ended_at, n_scans, items]``."""
        return self._visits.read()


class OfferConversions(StreamJob):
    """Matches each offer to the user's next scan of the item within ``conversion_window``.

    Either stream may run ahead of the other: new offers are matched against stored scans, and
    new scans against stored offers.
    """

    _MATCH = ("user_id", "item_id")
    stores_batches = False

    def __init__(
        self,
        offers: DataFrame,
        scans: DataFrame,
        folder: str,
        conversion_window: timedelta = timedelta(weeks=1),
    ):
        super().__init__(offers.sparkSession, folder)
        self._offers = offers
        self._scans = scans
        self._within = conversion_window
        event_ddl = "user_id long, item_id long, at timestamp"
        self._purchases = self.append_table("purchases", event_ddl)
        self._outcomes = self.keyed_table(
            "outcomes",
            f"offer_id long, {event_ddl}, converted_at timestamp",
            ["offer_id"],
            "at",
        )

    def source(self) -> DataFrame:
        offers = self._offers.select(
            "offer_id", *self._MATCH, F.col("offered_at").alias("at")
        )
        scans = self._scans.select(
            *self._MATCH, F.col("scanned_at").alias("at")
        ).dropna()
        return offers.unionByName(scans, allowMissingColumns=True)

    def apply(self, batch: DataFrame, version: int) -> None:
        join_keys = list(self._MATCH)
        is_scan = F.col("offer_id").isNull()
        scans = batch.filter(is_scan).drop("offer_id")
        offers = batch.filter(~is_scan)
        self._purchases.append(scans, version)
        in_lookback = F.col("at") >= _lookback_start(batch, "at", self._within)

        existing = self._outcomes.read(version, where=in_lookback).drop("converted_at")
        affected = existing.join(
            scans.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        is_anonymous = F.col("user_id").isNull()
        pending = checkpoint(offers.filter(~is_anonymous).unionByName(affected))
        keys_df = pending.select(*join_keys).distinct()
        purchases = (
            self._purchases.read()
            .filter(in_lookback)
            .join(keys_df, join_keys, "left_semi")
        )

        in_window = F.unix_micros("next_at") - F.unix_micros("at") < to_micros(
            self._within
        )
        joined = with_next_event(pending, checkpoint(purchases), join_keys)
        outcomes = joined.withColumn(
            "converted_at", F.when(in_window, F.col("next_at"))
        )
        self._outcomes.upsert(
            outcomes.unionByName(offers.filter(is_anonymous), True), version
        )

    def result(self) -> DataFrame:
        """Return ``[offer_id, converted, converted_at]``."""
        converted = F.col("converted_at").isNotNull().alias("converted")
        return self._outcomes.read().select("offer_id", converted, "converted_at")


def _lookback_start(
    batch: DataFrame, timestamp_col: str, lookback: timedelta
) -> Column:
    """Return the batch's earliest timestamp minus ``lookback``, as a literal for data skipping."""
    min_micros = batch.agg(F.unix_micros(F.min(timestamp_col))).first()[0]
    return F.timestamp_micros(F.lit(min_micros - to_micros(lookback)))
