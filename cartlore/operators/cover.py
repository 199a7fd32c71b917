"""Greedy selection of items and itemsets to maximize basket coverage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cartlore.functions.sets import array_literal
from cartlore.operators.counting import (
    census_of,
    merge_duplicate_baskets,
    item_counts,
    with_weights,
)
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.mining import mine_from_stats
from cartlore.operators.support import count_support
from cartlore.plans.materialize import checkpoint, summarized


def greedy_cover(baskets: DataFrame, n_steps: int) -> DataFrame:
    """Select, at each step, the item that occurs in the most uncovered baskets.

    Returns ``[step, item, n_new, n_covered]``.
    """
    item_type = baskets.schema["items"].dataType.elementType
    materialized, totals = summarized(with_weights(baskets), weight=F.sum("weight"))
    n_materialized = n_uncovered = n_baskets = totals.weight or 0
    uncovered, steps = materialized, []
    for step in range(1, n_steps + 1):
        best = item_counts(uncovered).orderBy(F.desc("freq"), "item").first()
        if best is None:
            break
        n_uncovered -= best.freq
        steps.append((step, best.item, best.freq, n_baskets - n_uncovered))
        selected = array_literal([item for _, item, _, _ in steps], item_type)
        uncovered = materialized.filter(~F.arrays_overlap("items", selected))
        # Checkpoint each time the uncovered baskets shrink to a quarter, so later passes scan less.
        if 4 * n_uncovered <= n_materialized:
            materialized = uncovered = checkpoint(uncovered)
            n_materialized = n_uncovered
    schema = f"step int, item {item_type.simpleString()}, n_new long, n_covered long"
    return _rows_to_dataframe(baskets.sparkSession, steps, schema)


def select_compressing_patterns(
    baskets: DataFrame, min_support: float, n_patterns: int
) -> DataFrame:
    """Greedily select up to ``n_patterns`` frequent itemsets that best compress the baskets.

    Encoding a pattern of k items as one symbol saves k - 1 symbols in each basket that uses it and
    costs k symbols once. No two patterns cover the same item of a basket. Each pass counts the
    candidates over the uncovered items and selects the best, plus any that are disjoint from the
    pass's selections and save at least half as much. Returns ``[step, items, freq, n_uses,
    n_saved]``, where ``freq`` counts all baskets with the pattern and ``n_uses`` those using it.
    """
    with census_of(baskets, min_support) as stats:
        itemsets = mine_from_stats(stats)
        pruned = ItemDictionary.of_frequent(stats).restrict(stats.baskets)
        uncovered = checkpoint(merge_duplicate_baskets(pruned))
    set_type = itemsets.schema["items"].dataType
    n_saved = F.col("freq") * (F.size("items") - 1) - F.size("items")
    counts, selected = (
        itemsets.select("items", "freq", F.col("freq").alias("overall")),
        [],
    )
    while True:
        candidates = checkpoint(
            counts.withColumn("n_saved", n_saved).filter(F.col("n_saved") > 0)
        )
        batch = list(
            islice(_select_disjoint_candidates(candidates), n_patterns - len(selected))
        )
        selected += batch
        if not batch or len(selected) == n_patterns:
            break
        covered = [
            _pattern_if_contained(row["items"], set_type.elementType) for row in batch
        ]
        remaining = uncovered.withColumn(
            "items", F.array_except("items", F.concat(*covered))
        )
        uncovered = checkpoint(
            merge_duplicate_baskets(remaining.filter(F.size("items") > 1))
        )
        counts = count_support(uncovered, candidates.select("items", "overall"))
    rows = [
        (step, r["items"], r.overall, r.freq, r.n_saved)
        for step, r in enumerate(selected, 1)
    ]
    schema = f"step int, items {set_type.simpleString()}, freq long, n_uses long, n_saved long"
    return _rows_to_dataframe(baskets.sparkSession, rows, schema)


def _select_disjoint_candidates(candidates: DataFrame) -> Iterator[Row]:
    """Yield the best pairwise disjoint candidates, whose counts cannot affect each other."""
    item_type = candidates.schema["items"].dataType.elementType
    while best := candidates.orderBy(F.desc("n_saved"), "items").first():
        yield best
        is_disjoint = ~F.arrays_overlap(
            "items", array_literal(best["items"], item_type)
        )
        candidates = candidates.filter(
            is_disjoint & (2 * F.col("n_saved") >= best.n_saved)
        )


def _pattern_if_contained(pattern: list, item_type: DataType) -> Column:
    contains_all = F.least(*(F.array_contains("items", item) for item in pattern))
    return F.when(contains_all, array_literal(pattern, item_type)).otherwise(F.array())


def _rows_to_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, struct))
    )
