import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise, permutations

import pytest

from cartlore.operators.components import connected_components
from cartlore.operators.pairs import (
    find_affinity_groups,
    co_occurrences,
    find_substitutes,
)
from cartlore.plans.limits import COMMON_ITEMS, INLINE_ITEMS, SLICE_VALUES
from tests.support import plain
from tests.support.frames import (
    basket_frame,
    make_frame,
    random_sets,
    collect_rows,
    disable_partition_coalescing,
)

BASKETS = [*random_sets(1, 200, n_items=40), list(range(60))]
ITEM_COUNTS = Counter(item for basket in BASKETS for item in basket)
PAIR_COUNTS = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))
PLAN_CONFIGS = {
    "all common": {},
    "all rare": {COMMON_ITEMS: 1},
    "hot items": {COMMON_ITEMS: 2, SLICE_VALUES: 150, INLINE_ITEMS: 2},
}


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_returns_top_co_occurrences_per_item(spark, limits, plan):
    limits(PLAN_CONFIGS[plan])
    expected = []
    for item in ITEM_COUNTS:
        ranked = sorted(
            (-n, other)
            for (first, other), n in PAIR_COUNTS.items()
            if first == item and n >= 2
        )
        expected += [
            (item, rank, other, -n) for rank, (n, other) in enumerate(ranked[:3], 1)
        ]
    result_df = co_occurrences(basket_frame(spark, BASKETS), 2, top=3)
    assert collect_rows(result_df, "item", "place", "other", "freq") == Counter(
        expected
    )


def test_rare_item_in_large_baskets_retains_pairs_with_more_frequent_items(
    spark, limits
):
    limits({COMMON_ITEMS: 1, SLICE_VALUES: 150})
    baskets = [[1, 2, *range(100, 150)], [1, *range(200, 300)], *[[2]] * 9]
    result_df = co_occurrences(basket_frame(spark, baskets), min_share=0.5)
    assert list(
        collect_rows(result_df.filter("item + other = 3"), "item", "other", "freq")
    ) == [(1, 2, 1)]


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_affinity_groups_connect_pairs_meeting_jaccard_threshold(spark, limits, plan):
    limits(PLAN_CONFIGS[plan])
    edges = [
        (a, b)
        for (a, b), n in PAIR_COUNTS.items()
        if n >= 2 and 5 * n >= ITEM_COUNTS[a] + ITEM_COUNTS[b] - n
    ]
    groups = plain.components(edges)
    sizes = Counter(groups.values())
    result_df = find_affinity_groups(basket_frame(spark, BASKETS), 2, Fraction(1, 5))
    assert collect_rows(result_df) == Counter(
        (item, group, sizes[group]) for item, group in groups.items()
    )


def test_connected_components_handles_path_and_star_graphs_across_partitions(spark):
    nodes = random.Random(2).sample(range(1_000), 300)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:])]
    with disable_partition_coalescing(spark):
        actual = collect_rows(
            connected_components(make_frame(spark, "a long, b long", edges))
        )
    assert actual == Counter(plain.components(edges).items())


def test_substitutes_include_pairs_at_threshold_and_pairs_that_never_co_occur(spark):
    baskets = [[1, 2], [1], [1], [1, 3], [2], [2], [2], [3]]
    result_df = find_substitutes(basket_frame(spark, baskets), 0.25, Fraction(1, 2))
    assert sorted(collect_rows(result_df)) == [
        (1, 2, 4, 4, 1, 0.5),
        (2, 3, 4, 2, 0, 0.0),
    ]
