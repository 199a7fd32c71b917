"""Streaming jobs that track heavy-hitter item pairs and rule support counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.operators.counting import merge_duplicate_baskets, with_weights
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.rule_book import count_rule_support_by_group
from cartlore.operators.support import count_support
from cartlore.streaming.feed import ReceiptJob, as_weekly_baskets
from cartlore.streaming.job import StreamJob


class HeavyHitterPairs(StreamJob):
    """Tracks item pairs that reach ``min_support`` in a stream of ``[items]`` in a compact summary.

    Uses lossy counting (Manku and Motwani, "Approximate frequency counts over data streams",
    2002). An untracked pair occurs in at most a fraction ``error`` of the baskets so far. A tracked
    pair is counted exactly from its insertion, and ``missed`` bounds its earlier occurrences.

    Counts can be pruned only once per ``1 / error`` baskets. Until then, baskets are buffered in
    ``open_bucket``, which needs space linear in the basket size; their pairs would be quadratic.
    """

    def __init__(
        self, baskets: DataFrame, folder: str, min_support: float, error: float
    ):
        super().__init__(baskets.sparkSession, folder)
        if not 0 < error < min_support <= 1:
            raise ValueError(
                f"need 0 < error < min_support <= 1, not {error} and {min_support}"
            )
        self._baskets = baskets
        self._min_support = min_support
        self._error = error
        self.summary = self.keyed_table(
            "summary", "items array<long>, freq long, missed long", ["items"]
        )
        self.open_bucket = self.keyed_table(
            "open_bucket", "items array<long>, weight long", ["items"]
        )

    def source(self) -> DataFrame:
        return self._baskets.select("items")

    def apply(self, batch: DataFrame, version: int) -> None:
        n_new = batch.count()
        n_previous = self.total_before("n_baskets", version)
        old_max_error = self._slack(n_previous)
        new_max_error = self._slack(n_previous + n_new)
        bucket = self.open_bucket.read(version).unionByName(with_weights(batch))
        if new_max_error > old_max_error:
            self.summary.publish(
                self._counted(bucket, version, old_max_error, new_max_error + 1),
                version,
            )
            bucket = bucket.limit(0)
        self.open_bucket.publish(merge_duplicate_baskets(bucket), version)
        self.running_total("n_baskets", n_new, version)

    def result(self) -> DataFrame:
        """Return ``[item_a, item_b, est_freq, n_baskets]``; ``est_freq`` is a lower bound."""
        version = self.counter("n_baskets").next_version()
        n_baskets = self.total_before("n_baskets", version)
        max_error = self._slack(n_baskets)
        min_count = max(1, math.ceil(self._min_support * n_baskets))
        heavy_hitters = self._counted(
            self.open_bucket.read(version), version, max_error, min_count
        )
        return heavy_hitters.selectExpr(
            "items[0] AS item_a", "items[1] AS item_b", "freq AS est_freq"
        ).withColumn("n_baskets", F.lit(n_baskets).cast("long"))

    def _slack(self, n_baskets: int) -> int:
        return math.floor(self._error * n_baskets)

    def _counted(
        self, bucket: DataFrame, version: int, max_error: int, min_count: int
    ) -> DataFrame:
        """Merge a bucket into the prior summary and return pairs that may reach ``min_count``."""
        tracked_pairs = pairs = self.summary.read(version)
        if not bucket.isEmpty():
            min_bucket_count = min_count - max_error
            frequent_itemsets = mine_itemsets(
                bucket, 0, min_count=min_bucket_count, max_size=2, cache_input=False
            )
            pairs = frequent_itemsets.filter("size(items) = 2").select("items", "freq")
            pairs = pairs.withColumn("missed", F.lit(max_error).cast("long"))
            if max_error:
                bucket_counts = count_support(
                    bucket, tracked_pairs.withColumnRenamed("freq", "earlier")
                )
                updated_pairs = bucket_counts.selectExpr(
                    "items", "earlier + freq AS freq", "missed"
                )
                pairs = pairs.join(tracked_pairs, "items", "left_anti").unionByName(
                    updated_pairs
                )
        return pairs.filter(F.col("freq") + F.col("missed") >= min_count)


class RuleMonitor(ReceiptJob):
    """Tracks weekly support for the given rules and alerts on drops in confidence.

    A rule is flagged for a week if at least ``min_baskets`` baskets contain its antecedent and the
    observed confidence is below ``tolerance`` times the rule's expected confidence.
    """

    def __init__(
        self,
        receipts: DataFrame,
        rules: DataFrame,
        folder: str,
        min_baskets: int = 20,
        tolerance: float = 0.5,
    ):
        super().__init__(receipts, folder)
        self._rules = rules
        self._min_baskets = min_baskets
        self._tolerance = tolerance
        self._counts = self.keyed_table(
            "rule_counts",
            "rule_id long, week_start date, antecedent_freq long, freq long",
            ["rule_id", "week_start"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._counts.add(
            count_rule_support_by_group(
                as_weekly_baskets(batch), self._rules, per=["week_start"]
            ),
            version,
        )

    def result(self) -> DataFrame:
        """Return ``[rule_id, week_start, antecedent_freq, freq, alert]``."""
        observed_confidence = F.col("freq") / F.col("antecedent_freq")
        alert = (F.col("antecedent_freq") >= self._min_baskets) & (
            observed_confidence < self._tolerance * F.col("confidence")
        )
        rule_stats = self._counts.read().join(
            self._rules.select("rule_id", "confidence"), "rule_id"
        )
        return rule_stats.withColumn("alert", alert).drop("confidence")
