"""Cluster users by the frequent items in their profiles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cartlore.functions.sets import array_literal
from cartlore.operators.counting import census_of, merge_duplicate_baskets
from cartlore.operators.dictionary import ItemDictionary
from cartlore.plans.materialize import checkpoint


def segment_profiles(
    profiles: DataFrame, n_segments: int, min_support: float, seed: int = 0
) -> DataFrame:
    """Cluster profiles with k-means and return ``[user_id, n_features, segment, distance]``.

    Each profile is encoded as a binary vector over the frequent items. ``distance`` is its squared
    distance from the centroid of its segment.
    """
    with census_of(profiles, min_support, cache_input=False) as stats:
        features = ItemDictionary.of_frequent(stats)
    encoded = checkpoint(features.encode(profiles.select("user_id", "items")))
    if not features.size:
        constants = {
            "n_features": F.lit(0),
            "segment": F.lit(0),
            "distance": F.lit(0.0),
        }
        return encoded.select("user_id").withColumns(constants)

    multi_hot = f"transform(sequence(0, {features.size - 1}), n -> double(array_contains(ranks, n)))"
    vector = array_to_vector(F.expr(multi_hot))
    distinct_profiles = merge_duplicate_baskets(
        encoded.select("ranks", F.lit(1.0).alias("weight"))
    )
    kmeans = KMeans(
        k=n_segments, weightCol="weight", predictionCol="segment", maxIter=10, seed=seed
    )
    model = kmeans.fit(
        checkpoint(distinct_profiles.select(vector.alias("features"), "weight"))
    )
    assignments = checkpoint(
        model.transform(encoded.withColumn("features", vector)).drop("features")
    )
    centroids = _segment_means(assignments, n_segments, features.size)
    # Squared distance: the centroid's squared norm, plus 1 - 2 * mean for each feature present.
    distance = "aggregate(ranks, lengths[segment], (sum, n) -> sum + 1 - 2 * means[segment][n])"
    constants = {
        "means": array_literal(centroids.tolist(), ArrayType(DoubleType())),
        "lengths": array_literal((centroids**2).sum(axis=1).tolist(), DoubleType()),
    }
    return assignments.withColumns(constants).selectExpr(
        "user_id",
        "size(ranks) AS n_features",
        "segment",
        f"greatest({distance}, 0D) AS distance",
    )


def _segment_means(
    assignments: DataFrame, n_segments: int, n_features: int
) -> np.ndarray:
    """Compute the fraction of each segment's profiles that contain each feature."""
    # Append a sentinel feature to every profile to count segment sizes in the same pass.
    exploded = assignments.select(
        "segment", F.explode(F.array_append("ranks", n_features)).alias("rank")
    )
    counts = np.zeros((n_segments, n_features + 1))
    for segment, rank, count in exploded.groupBy("segment", "rank").count().collect():
        counts[segment, rank] = count
    return counts[:, :-1] / np.maximum(counts[:, -1:], 1)
