"""Evaluate the trained models on held-out data or against exact counts."""

import logging
import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlore.models import factors, neighbours
from cartlore.models.acceptance import predict_acceptance
from cartlore.models.segments import segment_profiles
from cartlore.plans.limits import BROADCAST_VALUES
from cartlore.plans.materialize import checkpoint
from cartlore.queries import learned
from cartlore.queries.common import CUTOFF
from cartlore.sources.tables import read_baskets, read_profiles, read_table
from tests.support.frames import make_frame, explain_plan, profile_frame, collect_rows


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def test_acceptance_model_predicts_without_data_leakage(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "cartlore")
    offers_df = read_table(spark, data_dir, "offer_log")
    profiles_df = read_profiles(spark, data_dir)
    predictions = dict(
        collect_rows(learned.offer_acceptance_model(spark, data_dir)).keys()
    )
    before_cutoff = F.col("offered_at") < CUTOFF
    labels = dict(
        collect_rows(offers_df.where(~before_cutoff), "offer_id", "accepted").keys()
    )
    assert predictions.keys() == labels.keys()

    eval_pdf = (
        pd.DataFrame({"p": predictions, "accepted": labels})
        .dropna()
        .astype({"accepted": bool})
    )
    n_positive = eval_pdf.accepted.sum()
    n_negative = (~eval_pdf.accepted).sum()
    area_under_roc = (
        eval_pdf.p.rank()[eval_pdf.accepted].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert area_under_roc >= 0.58
    assert eval_pdf.p.mean() == pytest.approx(eval_pdf.accepted.mean(), abs=0.05)
    (report,) = caplog.records[-1].args
    assert report.n_offers == len(eval_pdf)
    assert report.area_under_roc == pytest.approx(area_under_roc, abs=0.001)

    masked_df = offers_df.withColumn(
        "accepted", F.when(before_cutoff, F.col("accepted"))
    )
    history_df = read_baskets(spark, data_dir, "user_id", "bought_at").where(
        F.col("bought_at") < CUTOFF
    )
    masked_predictions = collect_rows(
        predict_acceptance(masked_df, profiles_df, history_df, CUTOFF),
        "offer_id",
        "p_accept",
    )
    assert dict(masked_predictions.keys()) == pytest.approx(predictions)


def test_factor_recommendations_are_personalized_and_comparable_to_popularity_baseline(
    spark, data_dir, caplog
):
    caplog.set_level(logging.INFO, "cartlore")
    train = defaultdict(set)
    holdout = defaultdict(set)
    baskets_df = read_baskets(spark, data_dir, "user_id", "bought_at").dropna()
    for _, user, bought_at, items in collect_rows(baskets_df.where("size(items) > 0")):
        (train if bought_at < CUTOFF else holdout)[user].update(items)
    counts = Counter(item for items in train.values() for item in items)
    popular_items = sorted(counts, key=lambda item: (-counts[item], item))
    baseline = {
        user: [i for i in popular_items if i not in purchased][:10]
        for user, purchased in train.items()
    }

    recommendations = defaultdict(list)
    for user, _, item, _ in sorted(
        collect_rows(learned.latent_factor_recommendations(spark, data_dir))
    ):
        recommendations[user].append(item)

    def count_hits(recommended):
        return sum(
            len(holdout[user].intersection(items))
            for user, items in recommended.items()
        )

    assert recommendations.keys() == train.keys()
    assert all(
        len(set(items) - train[user]) == 10 for user, items in recommendations.items()
    )
    assert count_hits(recommendations) >= 0.8 * count_hits(baseline)
    assert (
        sum(recommendations[user] != baseline[user] for user in train) > len(train) / 2
    )
    assert (
        str({"model": count_hits(recommendations), "baseline": count_hits(baseline)})
        in caplog.text
    )


def test_factor_model_trains_only_on_baskets_before_cutoff(spark, tmp_path):
    just_before_cutoff = CUTOFF - timedelta(microseconds=1)
    rows = [
        (1, just_before_cutoff, [5]),
        (1, CUTOFF, [6]),
        (2, CUTOFF, [5]),
        (3, None, [7]),
    ]
    baskets_df = make_frame(
        spark, "user_id long, bought_at timestamp, item_ids array<long>", rows
    )
    baskets_df.write.parquet(str(tmp_path / "baskets.parquet"))
    with patch.object(
        learned, "recommend_by_factors", side_effect=lambda train_df, _: train_df
    ):
        assert collect_rows(
            learned.latent_factor_recommendations(spark, str(tmp_path))
        ) == {(1, 5): 1}


def test_normal_equations_for_hot_keys_are_partially_aggregated_before_shuffle(spark):
    pairs = [pair for n in range(1, 100) for pair in ((0, n), (n, 0), (n, n))]
    with patch.object(
        factors, "summarized", wraps=factors.summarized
    ) as summarized_spy:
        factors.recommend_by_factors(
            make_frame(spark, "user_id long, item long", pairs), 1, 2, 1
        )
    plans = [explain_plan(call.args[0]) for call in summarized_spy.call_args_list[1:]]
    assert len(plans) == 2
    assert all("partial_sum" in plan and "collect_" not in plan for plan in plans)


def test_recommendations_are_unchanged_when_factors_exceed_broadcast_limit(
    spark, limits
):
    rng = random.Random(2)
    pairs = {(user, rng.randrange(40)) for user in range(60) for _ in range(5)}
    pairs |= {pair for n in range(35) for pair in ((0, n), (n, 0))}
    histories_df = checkpoint(
        make_frame(spark, "user_id long, item long", sorted(pairs))
    )

    def compute_scores():
        recommendations_df = factors.recommend_by_factors(
            histories_df, 3, rank=2, n_iterations=2
        )
        return {row[:3]: row[3] for row in collect_rows(recommendations_df)}

    expected = compute_scores()
    limits({BROADCAST_VALUES: 100})
    assert compute_scores() == pytest.approx(expected, rel=1e-4)


FIRST_QUERY = """
import sys
from cartlore.models.factors import purchase_histories, recommend_by_factors
from cartlore.plans.limits import BROADCAST_VALUES
from cartlore.plans.materialize import checkpoint
from tests.support.frames import start_session

spark = start_session(f"{sys.argv[1]}/shared")
spark.conf.set(BROADCAST_VALUES.setting, 20)
spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
histories = checkpoint(purchase_histories(spark.read.parquet(f"{sys.argv[1]}/baskets")))
recommend_by_factors(histories, 1, rank=2, n_iterations=1).write.parquet(f"{sys.argv[1]}/best")
"""


def test_factor_model_trains_with_shuffle_join_as_first_query_in_process(
    spark, tmp_path
):
    # Only the first column names generated in a process can collide with a lambda variable.
    rows = [(user, user, [user % 2]) for user in range(20)]
    baskets_df = make_frame(
        spark, "basket_id long, user_id long, items array<long>", rows
    )
    baskets_df.write.parquet(str(tmp_path / "baskets"))
    command = [sys.executable, "-c", FIRST_QUERY, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    actual = collect_rows(spark.read.parquet(str(tmp_path / "best")), "user_id", "item")
    assert actual == Counter((user, 1 - user % 2) for user in range(20))


def test_similar_items_are_bought_together(spark, data_dir):
    baskets = collect_rows(read_baskets(spark, data_dir))
    baskets_by_item = defaultdict(set)
    for basket_id, items in baskets:
        for item in items:
            baskets_by_item[item].add(basket_id)
    eligible = [
        item
        for item in baskets_by_item
        if len(baskets_by_item[item]) >= max(10, 0.002 * len(baskets))
    ]
    similar_pairs = collect_rows(
        learned.learned_similar_items(spark, data_dir), "item_id", "other_id"
    )
    assert Counter(
        item for item, other in similar_pairs if item != other
    ) == dict.fromkeys(eligible, 5)
    lifts = [
        len(baskets)
        * len(baskets_by_item[a] & baskets_by_item[b])
        / len(baskets_by_item[a])
        / len(baskets_by_item[b])
        for a, b in similar_pairs
    ]
    assert np.median(lifts) >= 2


def test_within_segment_variance_is_below_total_variance(spark, data_dir):
    profiles = dict(collect_rows(read_profiles(spark, data_dir)).keys())
    counts = Counter(item for items in profiles.values() for item in items)
    features = [item for item, n in counts.items() if n >= 0.092 * len(profiles)]
    segments_pdf = learned.profile_segments(spark, data_dir).toPandas()
    users = list(segments_pdf.user_id)
    vectors = pd.DataFrame(
        [[float(f in profiles[user]) for f in features] for user in users]
    )
    distances = (
        (vectors - vectors.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert sorted(users) == sorted(profiles)
    assert list(segments_pdf.n_features) == list(vectors.sum(axis=1))
    assert list(segments_pdf.distance) == pytest.approx(list(distances))
    assert distances.sum() <= 0.75 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize(
    "profiles", [[[], []], [[1], [1], [2], []]], ids=["no features", "few"]
)
def test_distance_is_zero_with_fewer_distinct_profiles_than_segments(spark, profiles):
    segments_df = segment_profiles(profile_frame(spark, profiles), 8, 0.1)
    assert collect_rows(segments_df, "distance") == {(0.0,): len(profiles)}


def test_blockwise_search_finds_exact_top_k_inner_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FIRST_BLOCK_ITEMS", 2)
    rng = random.Random(1)
    query_vectors, item_vectors = (
        [[rng.gauss(0, 1) for _ in range(3)] for _ in range(n)] for n in (12, 40)
    )
    excluded = [(0, item) for item in range(38)] + [
        (key, 3 * key) for key in range(1, 12)
    ]
    top_k_df = neighbours.find_top_k_items(
        make_frame(spark, "key long, vector array<double>", enumerate(query_vectors)),
        make_frame(spark, "item long, vector array<double>", enumerate(item_vectors)),
        make_frame(spark, "key long, item long", excluded),
        k=3,
        dimensions=3,
    )
    assert sorted(collect_rows(top_k_df, "key", "place", "item")) == [
        (key, rank, item)
        for key, ranking in enumerate(
            np.argsort(-np.inner(query_vectors, item_vectors))
        )
        for rank, item in enumerate(
            [i for i in ranking if (key, i) not in excluded][:3], 1
        )
    ]
