"""Basket and item counts, overall or per scope."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartlore.functions.sets import members
from cartlore.functions.thresholds import validate_fraction
from cartlore.plans.materialize import cached, summarized
from cartlore.plans.sizing import broadcast_if_small


def with_weights(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``[*by, items, weight]``, defaulting ``weight`` to 1 if the column is missing.

    A weight is a basket count, so the job fails on one that is not a whole number.
    """
    if "weight" not in baskets.columns:
        return baskets.select(*by, "items", F.expr("1L AS weight"))
    weight_expr = "bigint(weight)"
    if not isinstance(baskets.schema["weight"].dataType, IntegralType):
        error_expr = "raise_error('a weight must be a whole number, not ' || weight)"
        weight_expr = f"if(weight % 1 = 0, {weight_expr}, {error_expr})"
    return baskets.filter("weight > 0").select(
        *by, "items", F.expr(weight_expr).alias("weight")
    )


def merge_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Merge rows that differ only in ``weight`` into one row with their total weight."""
    group_cols = [name for name in baskets.columns if name != "weight"]
    return baskets.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``[*by, item, freq]`` with the total weight of the baskets containing each item."""
    exploded = with_weights(baskets, by).select(
        *by, members("items").alias("item"), "weight"
    )
    return exploded.groupBy(*by, "item").agg(F.sum("weight").alias("freq"))


@dataclass(frozen=True)
class ScopeStats:
    """Per-scope statistics. ``table`` has one row per scope, or a single row if ``by`` is empty."""

    table: DataFrame
    by: list[str]
    n_scopes: int

    def extended(self, *expressions: str) -> ScopeStats:
        """Return a copy with additional columns, each of which may refer to earlier ones."""
        return replace(self, table=self.table.selectExpr("*", *expressions))

    @cached_property
    def only_row(self) -> Row:
        """The single row of statistics when ``by`` is empty."""
        return self.table.first()

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add per-scope ``columns`` to ``df`` with a join, or as literals if ``by`` is empty."""
        if not self.by:
            types = dict(self.table.dtypes)
            literals = (
                f"cast({self.only_row[c]} AS {types[c]}) AS {c}" for c in columns
            )
            return df.selectExpr("*", *literals)
        stats = self.table.select(*self.by, *columns)
        return df.join(
            broadcast_if_small(stats, self.n_scopes * len(stats.columns)), self.by
        )


@dataclass(frozen=True)
class BasketStats:
    """Weighted ``baskets`` with their item counts and frequency thresholds.

    If ``by`` is empty, the whole table is one scope. In ``counts``, the row with a null item holds
    the basket totals for its scope; ``totals`` sums those rows. ``has_weights`` indicates whether
    the input had a ``weight`` column.
    """

    baskets: DataFrame
    by: list[str]
    counts: DataFrame
    totals: Row
    has_weights: bool
    min_support: float = 0.0
    floor: int = 1

    def at(self, min_support: float, min_count: int = 1) -> BasketStats:
        """Return a copy in which frequent items must meet ``min_support`` and ``min_count``."""
        validate_fraction("min_support", min_support)
        return replace(self, min_support=float(min_support), floor=max(min_count, 1))

    @property
    def n_baskets(self) -> int:
        """The total weight of all baskets, including empty ones."""
        return self.totals.n_baskets

    @property
    def min_count(self) -> int:
        """The minimum support count for the whole table."""
        return max(math.ceil(self.min_support * self.n_baskets), self.floor)

    @property
    def items(self) -> DataFrame:
        """``[*by, item, freq]`` for all items."""
        return self.counts.filter("item IS NOT NULL").select(*self.by, "item", "freq")

    @property
    def frequent_items(self) -> DataFrame:
        """``[*by, item, freq]`` for the items that are frequent in their scope."""
        return self.keep_frequent(self.items)

    @cached_property
    def scopes(self) -> ScopeStats:
        """Per-scope ``n_baskets``, ``n_rows``, ``n_values`` (total items) and ``min_count``."""
        if self.by:
            sizes = self.counts.filter("item IS NULL").withColumnRenamed(
                "freq", "n_baskets"
            )
        else:
            names = ("n_baskets", "n_rows", "n_values")
            values = ", ".join(f"{self.totals[name]}L" for name in names)
            sizes = self.counts.sparkSession.sql(
                f"VALUES ({values}) AS sizes({', '.join(names)})"
            )
        threshold = f"greatest(ceil({self.min_support}D * n_baskets), {self.floor}) AS min_count"
        return ScopeStats(sizes, self.by, self.totals.n_scopes).extended(threshold)

    def keep_frequent(self, counts: DataFrame) -> DataFrame:
        """Keep the rows whose ``freq`` meets the threshold for their scope."""
        if not self.by:
            return counts.filter(F.col("freq") >= self.min_count)
        return (
            self.scopes.attach(counts, "min_count")
            .filter("freq >= min_count")
            .drop("min_count")
        )


@contextmanager
def census_of(
    baskets: DataFrame,
    min_support: float = 0.0,
    min_count: int = 1,
    by: Sequence[str] = (),
    cache_input: bool = True,
) -> Iterator[BasketStats]:
    """Count baskets and items in one pass, keeping the baskets cached until the context exits.

    Disable ``cache_input`` when the baskets are read only once or are cheap to recompute.
    """
    validate_fraction("min_support", min_support)
    weighted = (
        with_weights(baskets, by).dropna(subset=list(by))
        if by
        else with_weights(baskets)
    )
    with cached(weighted, cache_input) as weighted:
        # Add a null sentinel to each basket so the same aggregation also counts the baskets.
        entries = F.expr("explode_outer(array_union(items, array(NULL))) AS item")
        with_widths = weighted.withColumn(
            "_width", F.expr("coalesce(array_size(items), 0)")
        )
        counts, totals = summarized(
            with_widths.select(*by, entries, "weight", "_width")
            .groupBy(*by, "item")
            .agg(
                F.sum("weight").alias("freq"),
                F.count("*").alias("n_rows"),
                F.sum("_width").alias("n_values"),
            ),
            n_scopes=F.expr("count_if(item IS NULL)"),
            n_baskets=F.expr("coalesce(sum(if(item IS NULL, freq, 0)), 0)"),
            n_rows=F.expr("coalesce(sum(if(item IS NULL, n_rows, 0)), 0)"),
            n_values=F.expr("coalesce(sum(if(item IS NULL, n_values, 0)), 0)"),
        )
        stats = BasketStats(
            weighted, list(by), counts, totals, "weight" in baskets.columns
        )
        yield stats.at(min_support, min_count)
