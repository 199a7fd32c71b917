"""High-utility itemset mining: itemsets with a large share of revenue, regardless of frequency.

Revenue is not anti-monotone, so it cannot prune the search. Pruning instead uses an upper bound on
any extension of a prefix: the revenue of the prefix plus all later items in its baskets (Liu and
Qu, "Mining high utility itemsets without candidate generation", 2012).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.plans.materialize import checkpoint, summarized, union_all
from cartlore.plans.sizing import measured


def mine_by_revenue(line_items: DataFrame, min_share: Fraction) -> DataFrame:
    """Mine ``[items, freq, revenue]`` from ``[basket_id, item, amount]`` line items.

    Amounts must be non-negative integers. An itemset's revenue is the sum of its items' amounts
    over the baskets containing all of them. It must be positive and at least ``min_share`` of
    total revenue.
    """
    baskets, totals = summarized(
        _build_priced_baskets(line_items), amount=F.sum(F.col("onward")[0])
    )
    min_revenue = max(1, math.ceil(min_share * (totals.amount or 0)))
    prefixes = baskets.selectExpr(
        "*", "slice(names, 1, 0) AS items", "0L AS revenue", "-1 AS last"
    )
    remaining_positions = F.expr("explode(sequence(last + 1, size(names) - 1))")
    results = []
    while True:
        extended = prefixes.withColumn("last", remaining_positions).withColumns(
            {
                "items": F.expr("array_append(items, names[last])"),
                "revenue": F.expr("revenue + amounts[last]"),
                "bound": F.expr(
                    "if(last + 1 < size(names), revenue + onward[last], 0)"
                ),
            }
        )
        counts = extended.groupBy("items").agg(
            F.count("*").alias("freq"),
            *(F.sum(name).alias(name) for name in ("revenue", "bound")),
        )
        counts = checkpoint(
            counts.filter(F.greatest("revenue", "bound") >= min_revenue)
        )
        results.append(counts.filter(F.col("revenue") >= min_revenue).drop("bound"))
        candidates = measured(
            counts.filter(F.col("bound") >= min_revenue).select("items")
        )
        if not candidates.n_rows:
            return union_all(results)
        extendable = extended.filter("last + 1 < size(names)").drop("bound")
        prefixes = checkpoint(
            extendable.join(candidates.for_join(), "items", "left_semi")
        )


def _build_priced_baskets(line_items: DataFrame) -> DataFrame:
    """Return each basket's sorted item ``names``, their ``amounts`` and suffix sums (``onward``)."""
    item_amounts = line_items.groupBy("basket_id", "item").agg(
        F.sum("amount").alias("amount")
    )
    sorted_entries = F.expr("sort_array(collect_list(struct(item, amount))) AS entries")
    suffix_sum = "aggregate(slice(amounts, n + 1, size(amounts)), 0L, (total, amount) -> total + amount)"
    return (
        item_amounts.groupBy("basket_id")
        .agg(sorted_entries)
        .selectExpr("entries.item AS names", "entries.amount AS amounts")
        .selectExpr("*", f"transform(amounts, (_, n) -> {suffix_sum}) AS onward")
    )
