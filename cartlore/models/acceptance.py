"""Predict the probability that a user accepts a recommended item, based on past offers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlore.functions.sets import members
from cartlore.models.item_vectors import learn_item_vectors
from cartlore.models.neighbours import norm
from cartlore.operators.counting import item_counts
from cartlore.plans.materialize import cached, checkpoint
from cartlore.plans.sizing import prepare_lookup_table

# Item vector dimensionality, and the minimum number of baskets needed to learn an item's vector.
DIMENSIONS, MIN_VECTOR_BASKETS = 32, 5
# Pseudo-count for smoothing an item's acceptance rate towards the overall rate.
PRIOR_OFFERS = 10
# Item rates for training offers are computed out of fold to avoid target leakage.
N_FOLDS = 5


@dataclass(frozen=True)
class PredictionMetrics:
    """Evaluation metrics over offers with known outcomes; None when there are no such offers."""

    n_offers: int
    area_under_roc: float | None
    mean_prediction: float | None
    acceptance_rate: float | None


def predict_acceptance(
    offers: DataFrame, profiles: DataFrame, baskets: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``[offer_id, accepted, p_accept]`` for offers made at or after ``cutoff``.

    The logistic regression is trained only on outcomes and baskets from before the cutoff.
    """
    is_past = F.col("offered_at") < cutoff
    offers = offers.withColumnRenamed("item_id", "item").withColumn(
        "label", F.when(is_past, F.col("accepted").cast("double"))
    )
    n_labelled, n_accepted = offers.agg(
        F.count("label"), F.zeroifnull(F.sum("label"))
    ).first()
    overall_rate = (n_accepted + 1) / (n_labelled + 2)
    if n_accepted in (0, n_labelled):
        constant_prediction = F.lit(overall_rate).alias("p_accept")
        return offers.filter(~is_past).select(
            "offer_id", "accepted", constant_prediction
        )
    with cached(
        baskets.filter(F.col("bought_at") < cutoff).select("user_id", "items")
    ) as past_baskets:
        features = checkpoint(
            _with_features(offers, profiles, past_baskets, overall_rate)
        )
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    model = estimator.fit(features.dropna(subset=["label"]))
    p_accept = vector_to_array("probability")[1].alias("p_accept")
    return model.transform(features.filter(~is_past)).select(
        "offer_id", "accepted", p_accept
    )


def evaluate_predictions(predictions: DataFrame) -> PredictionMetrics:
    """Evaluate the ranking quality and calibration of ``p_accept`` against known outcomes."""
    labelled = predictions.select(
        F.col("accepted").cast("double").alias("label"), "p_accept"
    ).dropna()
    n_offers, mean, rate = labelled.agg(
        F.count("*"), F.avg("p_accept"), F.avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_accept")
    return PredictionMetrics(
        n_offers, evaluator.evaluate(labelled) if n_offers else None, mean, rate
    )


def _with_features(
    offers: DataFrame, profiles: DataFrame, baskets: DataFrame, overall_rate: float
) -> DataFrame:
    join_keys = ["user_id", "item"]
    # Force a sort-merge join: Spark estimates exploded size from the input and might broadcast it.
    profile_items = profiles.select("user_id", members("items").alias("item")).hint(
        "merge"
    )
    visit_counts = baskets.groupBy("user_id").agg(F.count("*").alias("n_visits"))
    purchase_counts = item_counts(baskets, ["user_id"]).withColumnRenamed(
        "freq", "n_bought"
    )
    offered_pairs = offers.select(*join_keys).dropna().distinct()
    user_item_features = (
        offered_pairs.join(
            profile_items.withColumn("held", F.lit(1)), join_keys, "left"
        )
        .join(purchase_counts, join_keys, "left")
        .join(
            _compute_affinity(offered_pairs, profile_items, baskets), join_keys, "left"
        )
        .join(prepare_lookup_table(visit_counts), "user_id", "left")
    )
    features = [
        F.log1p("freq"),
        F.col("item_rate"),
        F.col("held"),
        F.signum("n_bought"),
        F.col("n_bought") / (F.col("n_visits") + 1),
        F.asinh("affinity"),
        F.col("cosine"),
    ]
    vector = array_to_vector(
        F.array(*(F.zeroifnull(value).cast("double") for value in features))
    )
    return (
        _with_item_rate(offers, overall_rate)
        .join(prepare_lookup_table(item_counts(baskets)), "item", "left")
        .join(user_item_features, join_keys, "left")
        .select("offer_id", "offered_at", "accepted", "label", vector.alias("features"))
    )


def _compute_affinity(
    offered_pairs: DataFrame, profile_items: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Compute the dot product and cosine similarity of the offered item's and the user's vectors.

    A user's vector is the sum of the item vectors in their whole profile.
    """
    vectors = prepare_lookup_table(
        learn_item_vectors(baskets, 0, MIN_VECTOR_BASKETS, DIMENSIONS)
    )
    sums = ", ".join(f"sum(vector[{axis}])" for axis in range(DIMENSIONS))
    vector_sum = F.expr(f"array({sums}) AS taste")
    user_vectors = (
        profile_items.join(vectors, "item").groupBy("user_id").agg(vector_sum)
    )
    dot_product = F.expr(
        " + ".join(f"vector[{axis}] * taste[{axis}]" for axis in range(DIMENSIONS))
    )
    similarities = {
        "affinity": dot_product,
        "cosine": F.try_divide(dot_product, norm("taste")),
    }
    joined = offered_pairs.join(vectors, "item").join(
        prepare_lookup_table(user_vectors), "user_id"
    )
    return joined.withColumns(similarities).drop("vector", "taste")


def _with_item_rate(offers: DataFrame, overall_rate: float) -> DataFrame:
    fold = F.when(
        F.col("label").isNotNull(), F.pmod(F.hash("offer_id"), F.lit(N_FOLDS))
    )
    with_fold = offers.withColumn("fold", fold.otherwise(N_FOLDS))
    fold_counts = with_fold.groupBy("item", "fold").agg(
        F.count("label").alias("n"), F.zeroifnull(F.sum("label")).alias("taken")
    )
    n_accepted, n_labelled = (
        F.sum(c).over(Window.partitionBy("item")) - F.col(c) for c in ("taken", "n")
    )
    rate = (n_accepted + PRIOR_OFFERS * overall_rate) / (n_labelled + PRIOR_OFFERS)
    return with_fold.join(
        fold_counts.select("item", "fold", rate.alias("item_rate")), ["item", "fold"]
    )
