"""Dictionary encoding of items by frequency rank."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from cartlore.functions.sets import array_literal, collect_item_set, item_set
from cartlore.operators.counting import BasketStats
from cartlore.operators.lattice import singleton_itemsets
from cartlore.plans.limits import INLINE_ITEMS
from cartlore.plans.materialize import with_row_id
from cartlore.plans.ordering import with_position
from cartlore.plans.sizing import measured

# Exceeds the relative rounding error of a threshold computed in double precision.
ROUNDING_TOLERANCE = 1e-12


class ItemDictionary:
    """Maps the items of ``[item, freq]`` to 0-based ranks, by ``freq`` descending, then item.

    A small dictionary is inlined in the plan as a literal hash table, so lookups need no shuffle.
    A large one remains a DataFrame and is joined.
    """

    def __init__(self, counts: DataFrame):
        counts, limit = counts.select("item", "freq"), INLINE_ITEMS.of(counts)
        self._spark = counts.sparkSession
        self._item_type = counts.schema["item"].dataType
        head = counts.withColumn("hash", F.hash("item")).take(limit + 1)
        self._is_inline = len(head) <= limit
        if self._is_inline:
            self._entries = sorted(head, key=lambda row: (-row.freq, row.item))
            self._items = array_literal(
                [row.item for row in self._entries], self._item_type
            )
            self.size = len(head)
            self.total_freq = sum(row.freq for row in head)
        else:
            ranked = with_position(counts, [F.desc("freq"), "item"], "rank")
            self._stored = measured(
                ranked.withColumn("rank", F.col("rank").cast("int"))
            )
            self.size, self.total_freq = self.table.agg(
                F.count("*"), F.sum("freq")
            ).first()

    @classmethod
    def of_frequent(cls, stats: BasketStats) -> ItemDictionary:
        """Build a dictionary of the items that are frequent in at least one scope."""
        counts = stats.frequent_items
        return cls(
            counts.groupBy("item").agg(F.sum("freq").alias("freq"))
            if stats.by
            else counts
        )

    @classmethod
    def of_unions(cls, stats: BasketStats) -> ItemDictionary:
        """Build a dictionary of the items that could be frequent in a union of scopes.

        Any such item must be frequent in at least one individual scope.
        """
        return cls.of_frequent(stats.at(stats.min_support * (1 - ROUNDING_TOLERANCE)))

    @classmethod
    def of_itemsets(cls, itemsets: DataFrame) -> ItemDictionary:
        """Build a dictionary of the items in the mined itemsets of a single scope."""
        return cls(singleton_itemsets(itemsets))

    @cached_property
    def table(self) -> DataFrame:
        """The dictionary as an ``[item, freq, rank]`` DataFrame."""
        if not self._is_inline:
            return self._stored.rows
        freqs = array_literal([row.freq for row in self._entries], LongType())
        entries = F.posexplode(self._items).alias("rank", "item")
        ranked = self._spark.range(1, numPartitions=1).select(entries)
        return ranked.select("item", freqs[F.col("rank")].alias("freq"), "rank")

    def encode(self, sets: DataFrame) -> DataFrame:
        """Replace ``items`` with their sorted ``ranks``, dropping items not in the dictionary."""
        if not self._is_inline:
            return self._join(sets, "items", "item", "ranks", "rank")
        return sets.withColumn("ranks", self._ranks).drop("items")

    def restrict(self, sets: DataFrame) -> DataFrame:
        """Filter ``items`` to those in the dictionary, sorted by rank."""
        if not self._is_inline:
            ranked = self._join(sets, "items", "item", "items", "struct(rank, item)")
            return ranked.withColumn("items", F.col("items.item"))
        return sets.withColumn(
            "items", F.transform(self._ranks, lambda rank: self._items[rank])
        )

    def decode(self, sets: DataFrame) -> DataFrame:
        """Replace ``ranks`` with their ``items``, sorted ascending."""
        if not self._is_inline:
            return self._join(sets, "ranks", "rank", "items", "item")
        items = F.sort_array(F.transform("ranks", lambda rank: self._items[rank]))
        return sets.withColumn("items", items).drop("ranks")

    def decode_single(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the scalar rank in ``column`` with its item."""
        if not self._is_inline:
            items = self._stored.for_join().select("rank", "item").toDF("_rank", column)
            return (
                df.withColumnRenamed(column, "_rank").join(items, "_rank").drop("_rank")
            )
        return df.withColumn(column, self._items[F.col(column)])

    @cached_property
    def _ranks(self) -> Column:
        """An expression for the sorted ranks of ``items``, looked up in the inlined hash table."""
        buckets = [{} for _ in range(self.size + 1)]
        for rank, row in enumerate(self._entries):
            buckets[row.hash % len(buckets)][row.item] = rank
        keys = array_literal(
            [[*bucket] for bucket in buckets], ArrayType(self._item_type)
        )
        ranks = array_literal(
            [[*bucket.values()] for bucket in buckets], ArrayType(IntegerType())
        )

        def lookup_rank(item: Column) -> Column:
            bucket = F.pmod(F.hash(item.try_cast(self._item_type)), len(buckets))
            return F.get(
                ranks[bucket], F.array_position(keys[bucket], item).cast("int") - 1
            )

        return item_set(F.transform("items", lookup_rank))

    def _join(
        self, sets: DataFrame, source: str, key: str, target: str, value: str
    ) -> DataFrame:
        """Look up each element of ``source`` by ``key`` and collect ``value`` into ``target``."""
        lookup = self._stored.for_join().selectExpr(
            f"{key} AS _key", f"{value} AS _value"
        )
        other_cols = [name for name in sets.columns if name != source]
        return (
            with_row_id(sets, "_set")
            .select("_set", *other_cols, F.explode_outer(source).alias("_key"))
            .join(lookup, "_key", "left")
            .groupBy("_set", *other_cols)
            .agg(collect_item_set("_value").alias(target))
            .drop("_set")
        )
