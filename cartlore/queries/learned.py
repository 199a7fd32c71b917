"""Queries that fit a model. Tests check result quality instead of comparing to reference SQL."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.thresholds import DEFAULT_MIN_SUPPORT
from cartlore.models.acceptance import evaluate_predictions, predict_acceptance
from cartlore.models.factors import (
    count_held_out_hits,
    purchase_histories,
    recommend_by_factors,
)
from cartlore.models.item_vectors import learn_item_vectors, nearest_items
from cartlore.models.segments import segment_profiles
from cartlore.plans.materialize import checkpoint
from cartlore.queries.common import CUTOFF, MIN_SCOPE_COUNT
from cartlore.sources.tables import (
    read_baskets,
    read_profiles,
    read_repartitioned,
    read_table,
)

log = logging.getLogger(__name__)


def offer_acceptance_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the acceptance probability of each offer made at or after the cutoff."""
    offers = read_table(spark, data_dir, "offer_log")
    profiles = read_profiles(spark, data_dir)
    baskets = read_baskets(spark, data_dir, "user_id", "bought_at")
    predictions = checkpoint(predict_acceptance(offers, profiles, baskets, cutoff))
    log.info("on the held-out offers: %s", evaluate_predictions(predictions))
    return predictions.select("offer_id", "p_accept")


def latent_factor_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend new items to each user from latent factors fit on receipts before the cutoff."""
    receipts = read_repartitioned(spark, data_dir, "baskets").withColumnRenamed(
        "item_ids", "items"
    )
    train_histories = checkpoint(
        purchase_histories(receipts.filter(F.col("bought_at") < cutoff))
    )
    test_histories = purchase_histories(receipts.filter(F.col("bought_at") >= cutoff))
    recommendations = recommend_by_factors(train_histories, k)
    log.info(
        "held-out hits: %s",
        count_held_out_hits(recommendations, train_histories, test_histories, k),
    )
    return recommendations.withColumnRenamed("item", "item_id")


def learned_similar_items(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.002,
    dimensions: int = 32,
    k: int = 5,
) -> DataFrame:
    """Find each item's nearest neighbours by embedding, including items too rare to have rules."""
    baskets = read_baskets(spark, data_dir)
    vectors = learn_item_vectors(baskets, min_support, MIN_SCOPE_COUNT, dimensions)
    neighbours = nearest_items(vectors, k, dimensions)
    return neighbours.withColumnsRenamed({"item": "item_id", "other": "other_id"})


def profile_segments(
    spark: SparkSession,
    data_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    n_segments: int = 8,
) -> DataFrame:
    """Assign each user to a segment based on the frequent items in their profile."""
    return segment_profiles(read_profiles(spark, data_dir), n_segments, min_support)
