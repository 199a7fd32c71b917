"""Test evaluation and policy operators on cases small enough to verify by hand."""

import logging
from collections import Counter
from fractions import Fraction

import pytest

from cartlore import mine_itemsets
from cartlore.operators import evaluation, serving
from cartlore.operators.allocation import allocate_offers
from cartlore.operators.baskets import roll_up
from cartlore.operators.cover import select_compressing_patterns
from cartlore.operators.utility import mine_by_revenue
from cartlore.queries.recommendations import backtest_recommendations
from tests.support import plain
from tests.support.frames import (
    at,
    basket_frame,
    make_frame,
    profile_frame,
    random_rules,
    random_sets,
    collect_rows,
    rule_frame,
)


def test_threshold_sweep_counts_itemsets_rules_and_served_profiles(spark):
    # Rule confidences: 1 for 2 => 1 and 3 => 1, 2/3 for 1 => 2, and 1/3 for 1 => 3.
    baskets_df = basket_frame(spark, [[1, 2], [1, 2], [1, 3], []])
    profiles_df = profile_frame(spark, [[1], [3], [1, 2]])
    result_df = evaluation.sweep_thresholds(
        baskets_df, profiles_df, (0.25, 0.5, 1.0), (0.0, 0.8)
    )
    assert sorted(collect_rows(result_df)) == [
        (0.25, 0.0, 1, 5, 4, 3),
        (0.25, 0.8, 1, 5, 2, 1),
        (0.5, 0.0, 2, 3, 2, 1),
        (0.5, 0.8, 2, 3, 1, 0),
        (1.0, 0.0, 4, 0, 0, 0),
        (1.0, 0.8, 4, 0, 0, 0),
    ]


def test_cross_validation_predicts_held_out_items_from_other_fold(spark):
    # Fold 1 yields 1 <=> 2. Fold 0 yields that too, plus 1 <=> 3, but item 2 wins the tie-break.
    result_df = evaluation.cross_validate(
        basket_frame(spark, [[1, 2], [1, 2], [1, 3], [4]]), 0.5, 2
    )
    assert sorted(collect_rows(result_df)) == [(0, 4, 3, 2, 0.5), (1, 2, 2, 2, 1.0)]


def test_backtest_reports_hit_rate(spark, tmp_path, caplog):
    train = {1: [1, 2], 2: [1], 3: [2], 4: [1]}
    holdout = {1: [9], 2: [2], 3: [2], 5: [1]}
    visits = [(user, at(-1), items) for user, items in train.items()]
    visits += [(user, at(0), items) for user, items in holdout.items()]
    schema = "basket_id long, user_id long, bought_at timestamp, item_ids array<long>"
    receipts_df = make_frame(
        spark, schema, [(basket_id, *visit) for basket_id, visit in enumerate(visits)]
    )
    receipts_df.write.parquet(str(tmp_path / "baskets.parquet"))
    with caplog.at_level(logging.INFO, "cartlore"):
        result_df = backtest_recommendations(spark, str(tmp_path), 0.25, at(0))
    assert sorted(collect_rows(result_df)) == [
        (1, None, False),
        (2, 2, True),
        (3, 1, False),
    ]
    assert "hit rate 0.3333: 1 of 3 users" in caplog.text


def test_sequential_recommendations_build_on_previous_steps(spark):
    rules_df = rule_frame(
        spark, [([1], 2, 0.6), ([1], 3, 0.5), ([1, 2], 4, 0.9), ([4], 1, 1.0)]
    )
    result_df = serving.recommend_in_sequence(
        profile_frame(spark, [[1], [3]]), rules_df, 4
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 2, 0.6),
        (0, 2, 4, 0.9),
        (0, 3, 3, 0.5),
    ]


def test_roll_up_finds_frequent_categories_of_infrequent_items(spark):
    catalog = [(1, 10, 7), (2, 10, 7), (3, 20, 7), (4, 20, None)]
    hierarchy_df = make_frame(spark, "item long, category long, aisle long", catalog)
    baskets_df = roll_up(basket_frame(spark, [[1, 3], [2, 4], [99], []]), hierarchy_df)
    result_df = mine_itemsets(baskets_df, 0.5, by=["level_name"])
    assert sorted(collect_rows(result_df, "level_name", "items", "freq")) == [
        ("aisle", (7,), 2),
        ("category", (10,), 2),
        ("category", (10, 20), 2),
        ("category", (20,), 2),
    ]


def test_selects_pattern_initially_ranked_below_thousands_of_candidates(spark):
    # Over 2,000 subsets of the bundle, and the overlapping pattern, compress better than the pair.
    bundle = tuple(range(13))
    overlapping = (0, 30, 31)
    pair = (20, 21)
    rows = [(bundle, 100), (overlapping, 325), (pair, 620)]
    result_df = select_compressing_patterns(
        make_frame(spark, "items array<long>, weight long", rows), 0.05, 3
    )
    assert sorted(collect_rows(result_df, "step", "items")) == [
        (1, bundle),
        (2, pair),
        (3, overlapping),
    ]


def test_offer_allocation_matches_single_pass_greedy_assignment(spark):
    profiles = random_sets(1, 61)
    rules = random_rules(2, 25, n_items=5)
    quota = 7
    matches = [
        (-confidence, item, user)
        for user, profile in enumerate(profiles)
        for item, confidence in plain.ranked_items(profile, rules)
    ]
    allocations, offer_counts = {}, Counter()
    for neg_confidence, item, user in sorted(matches):
        if user not in allocations and offer_counts[item] < quota:
            allocations[user] = item, -neg_confidence
            offer_counts[item] += 1
    assert list(offer_counts.values()).count(quota) > 1
    result_df = allocate_offers(
        profile_frame(spark, profiles), rule_frame(spark, rules), 10
    )
    assert collect_rows(result_df) == Counter(
        (n, *allocations.get(n, (None, None))) for n in range(61)
    )


@pytest.mark.parametrize("n_lines", [6, 0])
def test_itemset_can_meet_revenue_threshold_when_its_subsets_do_not(spark, n_lines):
    lines = [
        (1, "a", 10),
        (1, "b", 10),
        (1, "c", 5),
        (1, "c", 5),
        (2, "d", 60),
        (3, "a", 0),
    ]
    lines_df = make_frame(
        spark, "basket_id long, item string, amount long", lines[:n_lines]
    )
    expected = [(("a", "b", "c"), 1, 30), (("d",), 1, 60)]
    assert (
        sorted(collect_rows(mine_by_revenue(lines_df, Fraction(1, 3))))
        == expected[:n_lines]
    )
