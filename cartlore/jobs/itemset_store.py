"""A persistent table of frequent itemsets, updated incrementally from batches of baskets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.thresholds import DEFAULT_MIN_SUPPORT, validate_fraction
from cartlore.operators.lattice import next_candidates
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.summaries import compare_itemsets
from cartlore.operators.support import count_occurring, count_support
from cartlore.plans.limits import MIN_SLICE_COUNT
from cartlore.plans.materialize import checkpoint
from cartlore.plans.sizing import measured
from cartlore.sources.versioned import AppendTable, KeyedTable, filter_by_min_max


class ItemsetStore:
    """Stores ingested baskets, their count and their frequent itemsets under ``folder``.

    Stored itemsets are counted only in the new batch. Any other itemset can become frequent only
    if it is frequent in that batch, so only those candidates are counted in the historical baskets
    (Cheung et al., "Maintenance of discovered association rules in large databases", 1996).
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT
    ):
        validate_fraction("min_support", min_support)
        self._min_support = float(min_support)
        self._baskets = AppendTable(
            spark, f"{folder}/baskets", "basket_id long, items array<long>"
        )
        self._sizes = AppendTable(
            spark, f"{folder}/sizes", "n_baskets long, min_support double"
        )
        self._itemsets = KeyedTable(
            spark, f"{folder}/itemsets", "items array<long>, freq long", ["items"]
        )

    def read(self) -> DataFrame:
        """Return the frequent itemsets of all ingested baskets as ``[items, freq]``."""
        return self._itemsets.read()

    def deliver(self, baskets: DataFrame) -> DataFrame:
        """Ingest a batch of ``[basket_id, items]``, skipping baskets that are already stored.

        Returns ``[items, old_freq, new_freq, status]``, where status is "added", "dropped" or
        "kept". Also completes any merge that an earlier run left unfinished.
        """
        if (
            not self._sizes.read()
            .filter(F.col("min_support") != self._min_support)
            .isEmpty()
        ):
            raise ValueError("the stored itemsets were mined at another support")
        previous = self.read()
        existing = self._baskets.read()
        if self._baskets.next_version() > 0:
            existing = filter_by_min_max(existing, baskets, "basket_id")
        new_baskets = checkpoint(
            baskets.select("basket_id", "items").join(existing, "basket_id", "anti")
        )
        if not new_baskets.isEmpty():
            self._baskets.append(new_baskets, self._baskets.next_version())
        for version in range(
            self._itemsets.next_version(), self._baskets.next_version()
        ):
            self._merge(version)
        status = (
            F.when(F.col("old_freq").isNull(), "added")
            .when(F.col("new_freq").isNull(), "dropped")
            .otherwise("kept")
        )
        compared = compare_itemsets(previous, self.read()).toDF(
            "items", "old_freq", "new_freq"
        )
        return compared.withColumn("status", status)

    def _merge(self, version: int) -> None:
        history = self._baskets.read(before=version)
        batch = self._baskets.read(version, version + 1)
        batch_size = batch.agg(F.count("*").alias("n_baskets"))
        self._sizes.append(
            batch_size.withColumn("min_support", F.lit(self._min_support)), version
        )
        old_min_count = self._threshold(version)
        new_min_count = self._threshold(version + 1)
        min_batch_count = new_min_count - old_min_count + 1
        stored = self._itemsets.read(before=version)
        if version == 0:
            current = mine_itemsets(batch, self._min_support, cache_input=False)
        elif min_batch_count < MIN_SLICE_COUNT.of(batch):
            current = _merge_levelwise(
                stored, batch, history, min_batch_count, new_min_count
            )
        else:
            batch_itemsets = mine_itemsets(
                batch, 0, min_count=min_batch_count, cache_input=False
            )
            candidates = batch_itemsets.join(stored, "items", "left_anti")
            totals = _add_counts(stored, batch).unionByName(
                _add_counts(candidates, history)
            )
            current = totals.filter(F.col("freq") >= new_min_count)
        self._itemsets.upsert(current, version, replacing=stored)

    def _threshold(self, n_versions: int) -> int:
        n_baskets = (
            self._sizes.read(before=n_versions).agg(F.sum("n_baskets")).first()[0]
        )
        return max(1, math.ceil(self._min_support * (n_baskets or 0)))


def _merge_levelwise(
    stored: DataFrame,
    batch: DataFrame,
    history: DataFrame,
    min_batch_count: int,
    min_count: int,
) -> DataFrame:
    """Merge a batch so small that every subset of a long basket would be frequent in it.

    Evaluates only candidates whose subsets are all frequent, and stops when no new one qualifies.
    """
    counted = checkpoint(_add_counts(stored, batch))
    singletons = (
        batch.select(F.explode("items").alias("item")).dropna().select(F.array("item"))
    )
    while True:
        frequent = counted.filter(F.col("freq") >= min_count)
        candidates = (
            next_candidates(frequent)
            .union(singletons)
            .subtract(counted.select("items"))
        )
        batch_counts = count_occurring(batch, measured(candidates))
        new_itemsets = measured(batch_counts.filter(F.col("freq") >= min_batch_count))
        if not new_itemsets.n_rows:
            return frequent
        counted = checkpoint(
            counted.unionByName(_add_counts(new_itemsets.rows, history))
        )


def _add_counts(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    counted = count_support(
        baskets, itemsets.select("items", F.col("freq").alias("known"))
    )
    return counted.select("items", (F.col("known") + F.col("freq")).alias("freq"))
