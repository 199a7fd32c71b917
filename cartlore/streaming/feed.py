"""Streaming jobs that deduplicate feeds with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.calendar import utc_midnight, utc_week_start
from cartlore.functions.sets import distinct_items
from cartlore.sources.versioned import filter_by_min_max
from cartlore.streaming.job import StreamJob


class DeduplicatingFeedJob(StreamJob):
    """Deduplicates a feed by ``key`` and appends the new rows to the ``received`` table.

    Each micro-batch is anti-joined against that table. This handles arbitrarily late data, keeps
    no state in executors, and collapses bursts of duplicates before the shuffle.
    """

    stores_batches = False

    def __init__(self, feed: DataFrame, key: str, folder: str):
        super().__init__(feed.sparkSession, folder)
        self._feed, self._key = feed, key
        self.received = self.append_table("received", feed.schema.toDDL())

    def source(self) -> DataFrame:
        return self._feed

    def admit(self, batch: DataFrame, version: int) -> DataFrame:
        new_rows = batch.distinct()
        if version > 0:
            existing = filter_by_min_max(
                self.received.read(before=version), batch, self._key
            )
            new_rows = new_rows.join(existing, self._key, "left_anti")
        self.received.append(new_rows, version)
        return self.received.read(version, version + 1)

    def received_in(self, weeks: DataFrame, timestamp_col: str) -> DataFrame:
        """Return received rows whose timestamp falls in one of ``weeks``, adding ``week_start``."""
        epoch_day = F.unix_date("week_start")
        first, last = weeks.agg(F.min(epoch_day), F.max(epoch_day)).first()
        # Literal bounds let the scan skip files outside the range of requested weeks.
        bounds = (
            (None, None)
            if first is None
            else (utc_midnight(first), utc_midnight(last + 7))
        )
        pruned = self.received.read().filter(F.col(timestamp_col).between(*bounds))
        weekly = pruned.withColumn("week_start", utc_week_start(timestamp_col))
        return weekly.join(weeks, "week_start", "left_semi")


class ReceiptJob(DeduplicatingFeedJob):
    """Base job for point-of-sale receipt feeds. Receipts with a null timestamp are dropped."""

    def __init__(self, receipts: DataFrame, folder: str):
        valid_df = receipts.filter("bought_at IS NOT NULL")
        super().__init__(
            valid_df.select("basket_id", "bought_at", "item_ids"), "basket_id", folder
        )

    def admit(self, batch: DataFrame, version: int) -> DataFrame:
        return as_dated_baskets(super().admit(batch, version))


def as_dated_baskets(receipts: DataFrame) -> DataFrame:
    """Convert receipts to ``[bought_at, items]``."""
    return receipts.select("bought_at", distinct_items("item_ids").alias("items"))


def as_weekly_baskets(baskets: DataFrame) -> DataFrame:
    """Convert dated baskets to ``[week_start, items]``."""
    return baskets.select(utc_week_start("bought_at").alias("week_start"), "items")
