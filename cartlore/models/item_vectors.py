"""Learn item vectors from basket co-occurrence and find each item's nearest neighbours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cartlore.functions.sets import array_literal
from cartlore.models.neighbours import find_top_k_items, norm
from cartlore.operators.counting import census_of
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.pairs import co_occurrences
from cartlore.plans.materialize import checkpoint


def learn_item_vectors(
    baskets: DataFrame,
    min_support: float,
    min_count: int,
    dimensions: int,
    n_iterations: int = 2,
) -> DataFrame:
    """Learn unit-length ``[item, vector]`` embeddings for the frequent items of unweighted baskets.

    Each item is a row of the positive pointwise mutual information matrix (log lift, where lift
    exceeds 1). Subspace iteration projects these rows onto the leading eigenvectors: each step is a
    join and a sum, and only a ``dimensions`` x ``dimensions`` matrix is collected to the driver.
    """
    with census_of(baskets.select("items"), min_support, min_count) as stats:
        frequent_items = ItemDictionary.of_frequent(stats)
        pairs = co_occurrences(frequent_items.restrict(stats.baskets))
    n_baskets = float(stats.n_baskets)
    lift = n_baskets * F.col("freq") / F.col("item_freq") / F.col("other_freq")
    positive_pmi = pairs.filter(lift > 1).select(
        "item", "other", F.log(lift).alias("weight")
    )
    diagonal = frequent_items.table.select(
        "item", "item", F.log1p(n_baskets / F.col("freq"))
    )
    matrix = checkpoint(positive_pmi.union(diagonal))

    def project(basis: DataFrame) -> DataFrame:
        terms = matrix.join(basis.withColumnRenamed("item", "other"), "other")
        return checkpoint(terms.groupBy("item").agg(_weighted_sum(dimensions)))

    init_expr = f"transform(sequence(1, {dimensions}), axis -> xxhash64(item, axis) / pow(2, 63))"
    vectors = project(
        frequent_items.table.select("item", F.expr(init_expr).alias("vector"))
    )
    for _ in range(n_iterations):
        vectors = project(_orthonormalize(vectors, dimensions))
    normalized = F.transform(
        "vector", lambda x: F.zeroifnull(F.try_divide(x, F.col("norm")))
    )
    return vectors.withColumn("norm", norm("vector")).select(
        "item", normalized.alias("vector")
    )


def nearest_items(vectors: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Find each unit vector's ``k`` nearest neighbours by cosine similarity, excluding itself.

    Returns ``[item, place, other, similarity]``.
    """
    self_pairs = vectors.select(F.col("item").alias("key"), "item")
    nearest = find_top_k_items(
        vectors.withColumnRenamed("item", "key"), vectors, self_pairs, k, dimensions
    )
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score"))
    return nearest.withColumn("score", cosine).toDF(
        "item", "place", "other", "similarity"
    )


def _weighted_sum(dimensions: int) -> Column:
    sums = ", ".join(f"sum(weight * vector[{axis}])" for axis in range(dimensions))
    return F.expr(f"array({sums})").alias("vector")


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return an orthonormal basis of the same subspace; dimensions beyond its rank become zero."""
    entries = vectors.select("vector", F.posexplode("vector").alias("axis", "weight"))
    gram = np.zeros((dimensions, dimensions))
    for row in entries.groupBy("axis").agg(_weighted_sum(dimensions)).collect():
        gram[row.axis] = row.vector
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues[eigenvalues <= 1e-12 * eigenvalues.max()] = np.inf
    rotation = array_literal(
        (eigenvectors / np.sqrt(eigenvalues)).T.tolist(), ArrayType(DoubleType())
    )
    dot_expr = "aggregate(zip_with(axis, vector, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    rotated = F.expr(f"transform(rotation, axis -> {dot_expr})").alias("vector")
    return vectors.withColumn("rotation", rotation).select("item", rotated)
