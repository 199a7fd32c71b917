import random
from collections import Counter

import pytest

from cartlore.operators.cover import select_compressing_patterns, greedy_cover
from cartlore.operators.searches import (
    mine_conditional_itemsets,
    mine_sample,
    mine_top_k,
    required_sample_size,
)
from cartlore.operators.sequences import mine_sequences
from cartlore.plans.limits import BROADCAST_VALUES, HISTORY_ITEMS, SLICE_VALUES
from tests.support import plain
from tests.support.frames import at, basket_frame, make_frame, random_sets, collect_rows


@pytest.mark.parametrize(
    ("baskets", "k"),
    [
        pytest.param(random_sets(1, 200, n_items=30), 25, id="ties at the cut"),
        pytest.param(
            [[n] for n in range(20)] * 9 + [[50, 51, 52]] * 3, 2, id="popular loners"
        ),
        pytest.param([[1, 2, 3], [1, 2, 3], [4, 5], []], 100, id="fewer than k"),
    ],
)
def test_top_k_itemsets_include_ties(spark, baskets, k):
    counts = {
        s: n for s, n in plain.itemsets(baskets, min_count=2).items() if len(s) > 1
    }
    ranked = [
        (s, n, 1 + sum(other > n for other in counts.values()))
        for s, n in counts.items()
    ]
    actual = collect_rows(
        mine_top_k(basket_frame(spark, baskets), k), "items", "freq", "place"
    )
    assert actual == Counter(row for row in ranked if row[2] <= k)


def test_top_k_itemsets_across_multiple_slices(spark, limits):
    limits({SLICE_VALUES: 200})
    baskets, k = random_sets(1, 200, n_items=30), 25
    counts = {
        s: n for s, n in plain.itemsets(baskets, min_count=2).items() if len(s) > 1
    }
    kth_count = sorted(counts.values())[-k]
    actual = collect_rows(mine_top_k(basket_frame(spark, baskets), k), "items", "freq")
    assert actual == Counter(row for row in counts.items() if row[1] >= kth_count)


def test_conditional_itemsets_use_only_baskets_containing_anchor(spark):
    baskets, expected = random_sets(2, 200), []
    for (anchor,) in plain.itemsets(baskets, 0.25, max_size=1):
        projected = [
            plain.without_item(items, anchor) for items in baskets if anchor in items
        ]
        expected += [
            (anchor, s, n, len(projected))
            for s, n in plain.itemsets(projected, 0.1, 8).items()
        ]
    result_df = mine_conditional_itemsets(
        basket_frame(spark, baskets), 0.25, 0.1, min_count=8
    )
    assert collect_rows(result_df) == Counter(expected)


def test_sampled_support_is_within_error_bound_when_half_the_baskets_are_null(spark):
    min_support, max_error = 0.15, 0.05
    baskets = sorted(random_sets(3, 3 * required_sample_size(max_error)))
    exact_supports = {
        items: n / len(baskets) for items, n in plain.itemsets(baskets).items()
    }
    baskets_df = basket_frame(spark, baskets + [None] * len(baskets))
    estimates = dict(
        collect_rows(
            mine_sample(baskets_df, min_support, max_error, lambda df: df.dropna())
        ).keys()
    )
    assert {
        items
        for items, support in exact_supports.items()
        if support >= min_support + max_error
    } <= set(estimates)
    assert (
        0
        < max(
            abs(support - exact_supports[items]) for items, support in estimates.items()
        )
        <= max_error
    )


def test_greedy_cover_stops_when_no_item_increases_coverage(spark):
    baskets = [[5, 1]] * 6 + [[5, 2]] * 3 + [[3, 4], [3, 4], [2], []]
    steps = collect_rows(greedy_cover(basket_frame(spark, baskets), 20))
    assert sorted(steps) == [(1, 5, 9, 9), (2, 3, 2, 11), (3, 2, 1, 12)]


def test_compressing_patterns_recover_injected_bundles_and_report_correct_savings(
    spark,
):
    bundles = [(20, 21, 22, 23, 24), (30, 31, 32)]
    rng = random.Random(4)
    baskets = [
        {*items, *rng.choice([*bundles, ()])}
        for items in random_sets(4, 300, longest=3)
    ]
    patterns_df = select_compressing_patterns(
        basket_frame(spark, map(sorted, baskets)), 0.04, 4
    )
    steps = sorted(collect_rows(patterns_df, "step", "items", "n_uses", "n_saved"))
    assert [items for _, items, _, _ in steps[:2]] == bundles
    for _, items, n_uses, n_saved in steps:
        matching_baskets = [basket for basket in baskets if basket.issuperset(items)]
        assert (n_uses, n_saved) == (
            len(matching_baskets),
            len(matching_baskets) * (len(items) - 1) - len(items),
        )
        for basket in matching_baskets:
            basket.difference_update(items)


@pytest.mark.parametrize(
    "lowered",
    [{}, {HISTORY_ITEMS: 12}, {BROADCAST_VALUES: 20}],
    ids=["gathered", "outsized users", "sequences outgrow the broadcast"],
)
def test_sequences_require_strictly_increasing_timestamps(spark, limits, lowered):
    limits(lowered)
    rng = random.Random(5)
    visits = [
        (rng.choice([0, rng.randrange(30), rng.randrange(30)]), rng.randrange(4), items)
        for items in [*random_sets(5, 120, n_items=5, longest=3), None, [None, 1, 1]]
    ]
    histories = {user: [] for user, _, _ in visits}
    for user, time, items in visits:
        histories[user] += [(time, item) for item in items or () if item is not None]
    rows = [(user, at(time), items) for user, time, items in visits]
    rows += [(None, at(1), [1]), (77, None, [1])]
    visits_df = make_frame(spark, "user_id long, at timestamp, items array<long>", rows)
    sequences_df = mine_sequences(visits_df, 0.12)
    expected = plain.frequent_sequences(histories.values(), 0.12 * len(histories))
    assert max(map(len, expected)) >= 3
    assert collect_rows(sequences_df) == Counter(expected.items())
