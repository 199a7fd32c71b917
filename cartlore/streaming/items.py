"""Streaming jobs that incrementally update frequent item rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.functions.calendar import utc_date
from cartlore.functions.thresholds import (
    DEFAULT_MIN_SUPPORT,
    validate_fraction,
    min_support_count,
)
from cartlore.operators.counting import item_counts
from cartlore.operators.dictionary import ItemDictionary
from cartlore.plans.sizing import prepare_lookup_table
from cartlore.sources.filesystem import resolve_base_dir
from cartlore.sources.tables import file_stream_reader
from cartlore.sources.text import as_lines, parsed_lines, with_seq
from cartlore.streaming.feed import ReceiptJob
from cartlore.streaming.job import StreamJob


class BasketFileIngest(StreamJob):
    """Ingests basket text files from ``inbox`` and ranks the frequent items across all files.

    Valid lines are appended to the ``baskets`` table and invalid lines to ``quarantine``.
    """

    stores_batches = False

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        min_support: float = DEFAULT_MIN_SUPPORT,
    ):
        super().__init__(spark, folder)
        validate_fraction("min_support", min_support)
        self._inbox = inbox
        self._min_support = min_support
        self.baskets = self.append_table(
            "baskets", "file_name string, items array<long>"
        )
        self.quarantine = self.append_table(
            "quarantine",
            "file_name string, line_no long, reason string, token_no int, line string",
        )
        self._counts = self.keyed_table("item_counts", "item long, freq long", ["item"])
        self._frequent = self.keyed_table(
            "frequent_items",
            "item_id long, freq long, item_rank int, n_baskets long",
            ["item_id"],
        )

    def source(self) -> DataFrame:
        text_df = file_stream_reader(self.spark).text(
            self._inbox, lineSep="\n", recursiveFileLookup=True
        )
        return as_lines(text_df, resolve_base_dir(self.spark, self._inbox))

    def apply(self, batch: DataFrame, version: int) -> None:
        with parsed_lines(with_seq(batch)) as parsed:
            if parsed.n_invalid:
                self.quarantine.append(parsed.invalid(), version)
            self.baskets.append(parsed.rows.filter("items IS NOT NULL"), version)
            self._counts.add(item_counts(parsed.sets), version)
        n_baskets = F.lit(self.running_total("n_baskets", parsed.n_valid, version))
        is_frequent = F.col("freq") >= min_support_count(self._min_support, n_baskets)
        ranked = ItemDictionary(self._counts.read().filter(is_frequent)).table
        frequent_items = ranked.withColumnsRenamed(
            {"item": "item_id", "rank": "item_rank"}
        )
        self._frequent.publish(
            frequent_items.withColumn("n_baskets", n_baskets), version
        )

    def result(self) -> DataFrame:
        """Return ``[item_id, freq, item_rank, n_baskets]``."""
        return self._frequent.read()


class DailyFrequentItems(ReceiptJob):
    """Ranks frequent items per UTC day, recomputing a day's ranking when late baskets arrive."""

    def __init__(
        self,
        receipts: DataFrame,
        folder: str,
        min_support: float = DEFAULT_MIN_SUPPORT,
    ):
        super().__init__(receipts, folder)
        validate_fraction("min_support", min_support)
        self._min_support = min_support
        counts_ddl = "basket_date date, item_id long, freq long"
        key = ["basket_date", "item_id"]
        self._days = self.keyed_table(
            "days", "basket_date date, n_baskets long", ["basket_date"]
        )
        self._counts = self.keyed_table("item_counts", counts_ddl, key)
        self._frequent = self.keyed_table(
            "frequent_items", f"{counts_ddl}, n_baskets long, item_rank int", key
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        dated = batch.withColumn("basket_date", utc_date("bought_at"))
        daily_totals = prepare_lookup_table(
            dated.groupBy("basket_date").agg(F.count("*").alias("n_baskets"))
        )
        counts = item_counts(dated, ["basket_date"]).withColumnRenamed(
            "item", "item_id"
        )
        self._days.add(daily_totals, version)
        self._counts.add(counts, version)
        dates = daily_totals.select("basket_date")
        # Window partitions are bounded: at most mean basket size / min_support items per day.
        rank_window = Window.partitionBy("basket_date").orderBy(
            F.desc("freq"), "item_id"
        )
        ranked = (
            self._counts.read(touching=dates)
            .join(self._days.read(), "basket_date")
            .filter(
                F.col("freq")
                >= min_support_count(self._min_support, F.col("n_baskets"))
            )
            .withColumn("item_rank", F.row_number().over(rank_window) - 1)
        )
        self._frequent.upsert(
            ranked, version, replacing=self._frequent.read(version, dates)
        )

    def result(self) -> DataFrame:
        """Return ``[basket_date, item_id, freq, n_baskets, item_rank]``."""
        return self._frequent.read()
