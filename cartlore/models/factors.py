"""Matrix factorization recommendations, which also cover items too rare to appear in rules."""

from __future__ import annotations

from functools import cached_property
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.vectors import make_factor_solver
from cartlore.models.neighbours import find_top_k_items
from cartlore.operators.serving import recommend_popular_items
from cartlore.plans.limits import BROADCAST_VALUES, get_shuffle_partitions
from cartlore.plans.materialize import checkpoint, summarized, union_all
from cartlore.plans.sizing import split_oversized_groups

# Extra weight of a purchase over a non-purchase, and the L2 regularization strength per purchase.
BOOST, RIDGE = 2.0, 0.1


def purchase_histories(baskets: DataFrame) -> DataFrame:
    """Return the distinct ``[user_id, item]`` pairs in the baskets of known users."""
    return (
        baskets.select("user_id", F.explode("items").alias("item")).dropna().distinct()
    )


def recommend_by_factors(
    histories: DataFrame, k: int, rank: int = 8, n_iterations: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``[user_id, place, item, score]`` for the top ``k`` items not in each user's history.

    The factors come from alternating least squares on implicit feedback (Hu et al., ICDM 2008).
    ``histories`` is read several times.
    """
    if histories.isEmpty():
        return histories.selectExpr("user_id", "1 AS place", "item", "0D AS score")
    # Avoid a lambda over the join key: Spark would infer a filter that it cannot evaluate.
    init_exprs = [
        f"xxhash64(user_id, {axis}, {seed}) / pow(2, 64)" for axis in range(1, rank + 1)
    ]
    initial_vectors = (
        histories.select("user_id")
        .distinct()
        .withColumn("vector", _array_of(init_exprs))
    )
    user_factors = _Factors(initial_vectors, rank)
    item_purchases, user_purchases = (
        _Purchases(histories, side, rank) for side in ("item", "user_id")
    )
    for _ in range(n_iterations):
        item_factors = user_factors.best_partners(item_purchases)
        user_factors = item_factors.best_partners(user_purchases)
    queries, excluded = (
        df.withColumnRenamed("user_id", "key") for df in (user_factors.rows, histories)
    )
    return find_top_k_items(
        queries, item_factors.rows, excluded, k, rank
    ).withColumnRenamed("key", "user_id")


def count_held_out_hits(
    recommendations: DataFrame, histories: DataFrame, held_out: DataFrame, k: int
) -> dict[str, int]:
    """Count recommendations found in ``held_out`` purchases, for the model and a baseline.

    The baseline recommends the ``k`` most popular items not in each user's history.
    """
    counts = histories.groupBy("item").agg(F.count("*").alias("freq"))
    recs_by_source = {
        "model": recommendations,
        "baseline": recommend_popular_items(histories, counts, k),
    }
    join_keys = ["user_id", "item"]
    all_recs = union_all(
        df.select(*join_keys, F.lit(name).alias("list"))
        for name, df in recs_by_source.items()
    )
    hits = all_recs.join(held_out, join_keys, "left_semi").groupBy("list").count()
    return dict.fromkeys(recs_by_source, 0) | dict(hits.collect())


class _Purchases:
    """``[user_id, item]`` rows to be aggregated by the column named in ``side``."""

    def __init__(self, rows: DataFrame, side: str, rank: int):
        self.rows = rows
        self.side = side
        self._rank = rank

    @cached_property
    def ordinary_and_hot(self) -> tuple[DataFrame, DataFrame | None]:
        """The rows split into regular keys and hot keys (None if there are no hot keys).

        A key is hot if its vectors are larger in total than its partial sums from all tasks.
        """
        threshold = self._rank * get_shuffle_partitions(self.rows)
        regular, hot = split_oversized_groups(
            self.rows, self.side, F.count("*"), threshold
        )
        return (
            (regular, None) if hot is None else (checkpoint(regular), checkpoint(hot))
        )


class _Factors:
    """Materialized ``rows`` with one ``vector`` per user or item, plus their Gram matrix."""

    def __init__(self, rows: DataFrame, rank: int):
        self._key, self._rank = rows.columns[0], rank
        pairs = combinations_with_replacement(range(rank), 2)
        self._products = [f"sum(double(vector[{i}]) * vector[{j}])" for i, j in pairs]
        self.rows, self._all = summarized(
            rows, n=F.count("*"), gram=_array_of(self._products)
        )

    def best_partners(self, purchases: _Purchases) -> _Factors:
        """Solve for the other side's least-squares factors, holding these fixed.

        The normal equations are plain sums, which Spark partially aggregates before the shuffle.
        No task holds all users of a popular item, or all items of a shared account.
        """
        rank, side = self._rank, purchases.side
        sums = [
            *self._products,
            *(f"sum(vector[{axis}])" for axis in range(rank)),
            "count(*)",
        ]
        solve = F.arrow_udf(
            make_factor_solver(self._all.gram, rank, BOOST, RIDGE), "array<float>"
        )
        equations = union_all(
            df.groupBy(side).agg(_array_of(sums).alias("sums"))
            for df in self._met(purchases)
        )
        return _Factors(equations.select(side, solve("sums").alias("vector")), rank)

    def _met(self, purchases: _Purchases) -> list[DataFrame]:
        """Join purchases to their ``vector``, returning DataFrames with disjoint ``side`` keys.

        A shuffle join spreads a regular key's few purchases over as many tasks, whose partial sums
        would each be several times the size of a vector. Those rows are repartitioned by key first.
        """
        if self._all.n * (self._rank + 1) <= BROADCAST_VALUES.of(self.rows):
            return [purchases.rows.join(F.broadcast(self.rows), self._key)]
        vectors, (regular, hot) = self.rows.hint("merge"), purchases.ordinary_and_hot
        repartitioned = regular.join(vectors, self._key).repartition(purchases.side)
        return (
            [repartitioned]
            if hot is None
            else [repartitioned, hot.join(vectors, self._key)]
        )


def _array_of(expressions: list[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")
