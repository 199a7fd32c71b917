"""Sliding-window itemset mining and weekly rule retraining on a stream of receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.functions.calendar import utc_week_start
from cartlore.functions.sets import distinct_items
from cartlore.functions.thresholds import (
    DEFAULT_MIN_SUPPORT,
    validate_positive,
    validate_fraction,
)
from cartlore.operators.counting import (
    merge_duplicate_baskets,
    item_counts,
    with_weights,
)
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.recommend import Recommender
from cartlore.operators.rules import generate_rules
from cartlore.plans.materialize import checkpoint, repartition_and_checkpoint, union_all
from cartlore.plans.sizing import prepare_lookup_table
from cartlore.streaming.feed import DeduplicatingFeedJob, ReceiptJob, as_weekly_baskets

WEEK_KEYS = ["week_start"]
# Tallies retain items that reach this fraction of the support threshold, so rebuilds are rare.
SUPPORT_HEADROOM_RATIO = 0.7


class WindowItemsets(ReceiptJob):
    """Mines frequent itemsets over sliding windows of ``n_weeks`` that start every Monday (UTC).

    Each week is stored as item counts and tallies: distinct weighted baskets, pruned to frequent
    and near-frequent items. Each micro-batch is merged into this state, from which the affected
    windows are mined. A week's receipts are reread only when an item missing from its tallies
    becomes frequent.
    """

    def __init__(
        self,
        receipts: DataFrame,
        folder: str,
        min_support: float = DEFAULT_MIN_SUPPORT,
        min_count: int = 10,
        n_weeks: int = 4,
    ):
        super().__init__(receipts, folder)
        validate_fraction("min_support", min_support)
        validate_positive("n_weeks", n_weeks)
        self._min_support = min_support
        self._min_count = min_count
        self._n_weeks = n_weeks
        self._sizes = self.keyed_table(
            "weeks", "week_start date, n_baskets long", WEEK_KEYS
        )
        self._counts = self.keyed_table(
            "item_counts", "week_start date, item long, freq long", [*WEEK_KEYS, "item"]
        )
        self._tallied = self.keyed_table(
            "tallied", "week_start date, items array<long>", WEEK_KEYS
        )
        self._tallies = self.keyed_table(
            "tallies",
            "week_start date, items array<long>, weight long",
            [*WEEK_KEYS, "items"],
        )
        self._itemsets = self.keyed_table(
            "itemsets",
            "window_start date, items array<long>, freq long, n_baskets long",
            ["window_start", "items"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_baskets = as_weekly_baskets(batch)
        basket_counts = checkpoint(
            new_baskets.groupBy(*WEEK_KEYS).agg(F.count("*").alias("n_baskets"))
        )
        self._sizes.add(basket_counts, version)
        self._counts.add(item_counts(new_baskets, WEEK_KEYS), version)
        windows = prepare_lookup_table(
            self._in_windows(basket_counts.select(*WEEK_KEYS))
            .select("window_start")
            .distinct()
        )
        window_weeks = prepare_lookup_table(
            self._in_windows(self._sizes.read()).join(windows, "window_start")
        )
        tallies = self._updated_tallies(new_baskets, window_weeks, version)
        itemsets = mine_itemsets(
            tallies.join(window_weeks, WEEK_KEYS),
            self._min_support,
            min_count=self._min_count,
            by=["window_start"],
            cache_input=False,
        )
        self._itemsets.upsert(
            itemsets, version, replacing=self._itemsets.read(version, windows)
        )

    def result(self) -> DataFrame:
        """Return ``[window_start, items, freq, n_baskets]``."""
        return self._itemsets.read()

    def _updated_tallies(
        self, new_baskets: DataFrame, window_weeks: DataFrame, version: int
    ) -> DataFrame:
        """Update the tallies for ``window_weeks`` and return them pruned to frequent items."""
        weeks = window_weeks.select(*WEEK_KEYS).distinct()
        candidate_items = self._common_items(window_weeks)
        frequent_items = candidate_items.filter("is_frequent")
        tracked_by_week = self._tallied.read(version, weeks)
        tracked_items = tracked_by_week.select(
            *WEEK_KEYS, F.explode("items").alias("item")
        )
        missing_items = frequent_items.join(window_weeks, "window_start").join(
            tracked_items, [*WEEK_KEYS, "item"], "left_anti"
        )
        stale_weeks = prepare_lookup_table(
            tracked_by_week.select(*WEEK_KEYS).join(
                missing_items, WEEK_KEYS, "left_semi"
            )
        )

        stored_tallies = self._tallies.read(version, weeks)
        reloaded_baskets = self.received_in(stale_weeks, "bought_at").withColumnRenamed(
            "item_ids", "items"
        )
        reusable_tallies = stored_tallies.unionByName(
            with_weights(new_baskets, WEEK_KEYS)
        ).join(stale_weeks, WEEK_KEYS, "left_anti")
        dictionary = _build_order_preserving_dictionary(candidate_items)
        tallies = checkpoint(
            merge_duplicate_baskets(
                dictionary.restrict(
                    reusable_tallies.union(with_weights(reloaded_baskets, WEEK_KEYS))
                )
            )
        )
        self._tallies.upsert(
            tallies.subtract(stored_tallies),
            version,
            replacing=stored_tallies.subtract(tallies),
        )
        candidate_ids = dictionary.table.agg(F.collect_list("item")).scalar()
        week_coverage = weeks.join(
            tracked_by_week.join(stale_weeks, WEEK_KEYS, "left_anti"), WEEK_KEYS, "left"
        )
        retained_ids = F.array_intersect(
            F.coalesce("items", candidate_ids), candidate_ids
        )
        self._tallied.upsert(week_coverage.withColumn("items", retained_ids), version)
        return repartition_and_checkpoint(
            merge_duplicate_baskets(
                _build_order_preserving_dictionary(frequent_items).restrict(tallies)
            )
        )

    def _common_items(self, window_weeks: DataFrame) -> DataFrame:
        """Return ``[window_start, item, is_frequent]`` for frequent and near-frequent items.

        An item is included if it reaches ``SUPPORT_HEADROOM_RATIO`` times the window's threshold.
        """
        threshold = F.greatest(
            self._min_support * F.sum("n_baskets"), F.lit(self._min_count)
        )
        thresholds = window_weeks.groupBy("window_start").agg(
            threshold.alias("threshold")
        )
        return checkpoint(
            self._counts.read(touching=window_weeks.select(*WEEK_KEYS))
            .join(window_weeks, WEEK_KEYS)
            .groupBy("window_start", "item")
            .agg(F.sum("freq").alias("freq"))
            .join(thresholds, "window_start")
            .filter(F.col("freq") >= SUPPORT_HEADROOM_RATIO * F.col("threshold"))
            .selectExpr("window_start", "item", "freq >= threshold AS is_frequent")
        )

    def _in_windows(self, weekly_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.date_sub("week_start", 7 * offset) for offset in range(self._n_weeks))
        )
        return weekly_df.withColumn("window_start", F.explode(window_starts))


class WeeklyRetraining(DeduplicatingFeedJob):
    """Recommends an item per basket using rules mined from baskets received the previous week.

    A week's rules are mined when its first basket arrives. The rules are retrained, and the week's
    baskets rescored, only if late data arrives for the previous week.
    """

    def __init__(
        self,
        receipts: DataFrame,
        folder: str,
        min_support: float = DEFAULT_MIN_SUPPORT,
        min_count: int = 10,
    ):
        items = distinct_items("item_ids").alias("items")
        super().__init__(
            receipts.select("basket_id", "received_at", items), "basket_id", folder
        )
        validate_fraction("min_support", min_support)
        self._min_support = min_support
        self._min_count = min_count
        self._weeks = self.append_table("weeks", "week_start date")
        self.rules = self.keyed_table(
            "rules",
            "week_start date, antecedent array<long>, consequent long, confidence double",
            [*WEEK_KEYS, "antecedent", "consequent"],
        )
        self._scored = self.keyed_table(
            "recommendations",
            "basket_id long, week_start date, rec long, confidence double",
            ["basket_id"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_baskets = batch.withColumn("week_start", utc_week_start("received_at"))
        batch_weeks = checkpoint(new_baskets.select(*WEEK_KEYS).distinct())
        known_weeks = self._weeks.read(before=version)
        new_weeks = batch_weeks.subtract(known_weeks)
        self._weeks.append(new_weeks, version)
        weeks_to_train = prepare_lookup_table(
            new_weeks.union(_shift_week_start(batch_weeks, 7).intersect(known_weeks))
        )
        scoring_inputs = [new_baskets.join(weeks_to_train, WEEK_KEYS, "left_anti")]
        if not weeks_to_train.isEmpty():
            self.rules.upsert(
                self._mined(weeks_to_train),
                version,
                replacing=self.rules.read(version, weeks_to_train),
            )
            scoring_inputs.append(self.received_in(weeks_to_train, "received_at"))
        # Use epoch days so that dates outside Python's supported range can still be scored.
        week = F.unix_date("week_start")
        rules = self.rules.read(touching=batch_weeks.union(weeks_to_train)).withColumn(
            "week", week
        )
        baskets = union_all(scoring_inputs).select(
            "basket_id", *WEEK_KEYS, week.alias("week"), "items"
        )
        with Recommender(rules, by=["week"]) as recommender:
            self._scored.upsert(recommender.best(baskets), version)

    def result(self) -> DataFrame:
        """Return ``[basket_id, week_start, rec, confidence]``."""
        return self._scored.read()

    def _mined(self, weeks: DataFrame) -> DataFrame:
        baskets = _shift_week_start(
            self.received_in(_shift_week_start(weeks, -7), "received_at"), 7
        )
        itemsets = mine_itemsets(
            baskets, self._min_support, min_count=self._min_count, by=WEEK_KEYS
        )
        return generate_rules(itemsets, by=WEEK_KEYS)


def _shift_week_start(weekly_df: DataFrame, n_days: int) -> DataFrame:
    return weekly_df.withColumn("week_start", F.date_add("week_start", n_days))


def _build_order_preserving_dictionary(items: DataFrame) -> ItemDictionary:
    """Build a dictionary that keeps items ascending, so equal sets match across batches."""
    return ItemDictionary(items.select("item").distinct().withColumn("freq", F.lit(0)))
