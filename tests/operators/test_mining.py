import random
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from cartlore import mine_itemsets
from cartlore.operators import levelwise
from cartlore.operators.baskets import build_pruned_receipt_baskets
from cartlore.operators.counting import census_of
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.lattice import next_candidates
from cartlore.operators.mining import STRATEGIES
from cartlore.operators.shards import ShardGrid, build_conditional_prefixes
from cartlore.plans.limits import (
    BROADCAST_VALUES,
    INLINE_ITEMS,
    MIN_SLICE_COUNT,
    SLICE_VALUES,
)
from tests.support import plain
from tests.support.frames import (
    basket_frame,
    collect_itemset_counts,
    make_frame,
    explain_plan,
    random_sets,
    collect_rows,
    shuffled_columns,
)

EDGE_CASE_BASKETS = [None, [], [None], [3, 3, None, 0], [2**40, 0, -1], [2**40, 0, -1]]
PLAN_CONFIGS = {
    "one slice": {},
    "slices": {SLICE_VALUES: 300, MIN_SLICE_COUNT: 1},
    "slices too thin to trust": {SLICE_VALUES: 100},
    "no broadcast": {
        SLICE_VALUES: 300,
        MIN_SLICE_COUNT: 1,
        INLINE_ITEMS: 2,
        BROADCAST_VALUES: 1,
    },
}


def test_mines_expected_itemsets_from_small_dataset(spark):
    baskets_df = basket_frame(spark, [[1, 2, 5], [1, 2], [1, 3], [2, 3], [1, 2, 3]])
    expected = {(1,): 4, (2,): 4, (3,): 3, (1, 2): 3, (1, 3): 2, (2, 3): 2}
    assert collect_itemset_counts(mine_itemsets(baskets_df, 0.4)) == expected


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_every_strategy_finds_all_itemsets(spark, strategy):
    baskets = random_sets(1, 150) + EDGE_CASE_BASKETS * 5
    result_df = mine_itemsets(basket_frame(spark, baskets), 0.05, strategy=strategy)
    assert collect_itemset_counts(result_df) == plain.itemsets(baskets, 0.05)


@pytest.mark.parametrize(
    ("strategy", "plan"),
    [*(("sharded", plan) for plan in PLAN_CONFIGS), ("join", "no broadcast")],
)
def test_every_plan_mines_weighted_baskets_per_group(spark, limits, strategy, plan):
    limits(PLAN_CONFIGS[plan])
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["large"] * 5 + ["small", None]),
            items,
            rng.choice([1, 1, 2, 30, 0, -4, None]),
        )
        for items in random_sets(2, 400) + EDGE_CASE_BASKETS
    ]
    baskets_df = make_frame(spark, "store string, items array<long>, weight long", rows)
    result_df = mine_itemsets(
        baskets_df, 0.1, min_count=40, by=["store"], strategy=strategy
    )
    expected = []
    for store in ("large", "small"):
        baskets, weights = zip(
            *(row[1:] for row in rows if row[0] == store and (row[2] or 0) > 0)
        )
        counts = plain.itemsets(baskets, 0.1, 40, weights)
        expected += [
            (store, items, freq, sum(weights)) for items, freq in counts.items()
        ]
    assert sorted(collect_rows(result_df).elements()) == sorted(expected)


@pytest.mark.parametrize(("n_groups", "max_size"), [(1, None), (3, 2), (100, 3)])
def test_sliced_mining_supports_n_groups_and_max_size(
    spark, limits, n_groups, max_size
):
    limits(PLAN_CONFIGS["slices"])
    baskets = random_sets(3, 300)
    result_df = mine_itemsets(
        basket_frame(spark, baskets), 0.03, n_groups=n_groups, max_size=max_size
    )
    assert collect_itemset_counts(result_df) == plain.itemsets(
        baskets, 0.03, max_size=max_size
    )


def test_supports_arbitrary_string_items(spark):
    names = [
        "",
        " a",
        'quote"',
        "back\\slash",
        "\N{SNOWMAN}",
        "\N{SHOPPING TROLLEY}",
        "A",
        "a",
    ]
    baskets = [
        [names[item] for item in items] for items in random_sets(4, 60, n_items=8)
    ]
    result_df = mine_itemsets(basket_frame(spark, baskets, "string"), 0.05)
    assert collect_itemset_counts(result_df) == plain.itemsets(baskets, 0.05)


def test_support_threshold_uses_double_precision_and_total_basket_count(spark):
    baskets_df = basket_frame(spark, [[1]] * 7 + [[2]] * 8 + [[]] * 85)
    assert collect_itemset_counts(mine_itemsets(baskets_df, 0.07)) == {(2,): 8}


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize(
    "baskets", [[], [[1], [2], None]], ids=["no baskets", "nothing frequent"]
)
def test_returns_empty_result_when_no_itemset_is_frequent(spark, baskets, strategy):
    assert mine_itemsets(basket_frame(spark, baskets), 0.9, strategy=strategy).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"min_support": -0.1},
        {"min_support": 1.5},
        {"min_support": float("nan")},
        {"n_groups": 0},
        {"max_size": 0},
        {"strategy": "guess"},
        {"strategy": "mllib", "by": ["basket_id"]},
    ],
    ids=str,
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        mine_itemsets(basket_frame(spark, [[1]]), **options)


def test_reused_census_honors_per_call_thresholds(spark):
    baskets = random_sets(6, 60) + EDGE_CASE_BASKETS
    with census_of(basket_frame(spark, baskets), 0.5) as census:
        assert collect_itemset_counts(mine_itemsets(census, 0.1)) == plain.itemsets(
            baskets, 0.1
        )
        assert collect_itemset_counts(
            mine_itemsets(census, 0, min_count=12)
        ) == plain.itemsets(baskets, 0, 12)


@pytest.mark.parametrize("options", [{"strategy": "mllib"}, {"by": ["store"]}], ids=str)
def test_rejects_options_incompatible_with_census(spark, options):
    weighted_df = make_frame(
        spark, "store long, items array<long>, weight long", [(1, [1], 2)]
    )
    with census_of(weighted_df) as census, pytest.raises(ValueError):
        mine_itemsets(census, **options)


def test_candidate_generation_avoids_sort_and_subset_shuffle_for_few_itemsets(spark):
    baskets = [[1, 2, 3, 4]] * 2 + EDGE_CASE_BASKETS
    with patch.object(levelwise, "measured", wraps=levelwise.measured) as measured_spy:
        result_df = mine_itemsets(basket_frame(spark, baskets), 0.25, strategy="join")
    assert collect_itemset_counts(result_df) == plain.itemsets(baskets, 0.25)
    measured_dfs = [call.args[0] for call in measured_spy.call_args_list]
    candidate_dfs = [df for df in measured_dfs if "freq" not in df.columns]
    # Candidates of size 2, 3 and 4; a single frequent 4-itemset cannot generate a 5-itemset.
    assert len(candidate_dfs) == 3
    for df in candidate_dfs:
        assert "Sort" not in explain_plan(df)
        assert "rest" not in shuffled_columns(df)


@pytest.mark.parametrize("broadcast", [False, True], ids=["numbered", "broadcast"])
def test_candidate_requires_all_subsets_in_same_group(spark, broadcast):
    pairs = [["", "A"], ["", "a"], ["A", "a"]]
    rows = [
        *((store, pair) for store in (1, None) for pair in pairs),
        (2, pairs[0]),
        (2, pairs[1]),
    ]
    itemsets_df = make_frame(spark, "store long, items array<string>", rows)
    assert collect_rows(next_candidates(itemsets_df, ["store"], broadcast)) == {
        (1, ("", "A", "a")): 1
    }


def test_unweighted_ungrouped_baskets_are_not_sorted_into_blocks(spark):
    with patch.object(
        levelwise, "with_row_id", wraps=levelwise.with_row_id
    ) as row_id_spy:
        result_df = mine_itemsets(
            basket_frame(spark, [[1], [1, None], None]), 0.5, strategy="join"
        )
    assert collect_itemset_counts(result_df) == {(1,): 2}
    assert (
        "Sort"
        not in row_id_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    )


def test_heavily_duplicated_basket_is_distributed_across_slices(spark, limits):
    limits({SLICE_VALUES: 1_000})
    baskets_df = basket_frame(spark, random_sets(5, 2_000) + [[0, 1, 2]] * 1_000)
    with census_of(baskets_df, 0.05) as census:
        shards_df = ShardGrid(
            census, ItemDictionary.of_frequent(census), n_groups=1
        ).shards()
        weights = [
            weight for _, weight in shards_df.groupBy("slice").sum("weight").collect()
        ]
    assert sum(weights) == 3_000
    assert max(weights) < 500


def test_long_itemset_near_threshold_avoids_exhaustive_search(spark):
    items_expr = (
        "if(id % 100 < 8, sequence(0L, 39L), array(pmod(xxhash64(id), 40))) AS items"
    )
    result_df = mine_itemsets(spark.range(600_000).selectExpr(items_expr), 0.092)
    assert sorted(collect_itemset_counts(result_df)) == list(zip(range(40)))


def test_long_itemset_one_basket_below_threshold_avoids_exhaustive_search(
    spark, limits
):
    limits({SLICE_VALUES: 30_000})
    noise_expr = "transform(sequence(1, 6), n -> 100 + pmod(xxhash64(id, n), 30))"
    items_expr = (
        f"if(id < 1999, sequence(0L, 39L), array(id % 40)) || {noise_expr} AS items"
    )
    result_df = mine_itemsets(spark.range(20_000).selectExpr(items_expr), 0.1)
    assert sorted(collect_itemset_counts(result_df)) == list(
        zip([*range(40), *range(100, 130)])
    )


def test_weights_must_be_whole_numbers(spark):
    baskets_df = make_frame(
        spark, "items array<long>, weight double", [([1], 2.0), ([2], 0.9)]
    )
    assert collect_itemset_counts(
        mine_itemsets(baskets_df.filter("weight > 1"), 0.5)
    ) == {(1,): 2}
    with pytest.raises(PySparkException, match="whole number, not 0.9"):
        mine_itemsets(baskets_df, 0.5)


def test_deduplicates_receipts_without_shuffling_raw_item_arrays(spark):
    rows = [(1, [7, 8, 9])] * 3 + [(2, [7, 7, None]), (3, None), (4, [5, 7])]
    baskets_df = build_pruned_receipt_baskets(
        make_frame(spark, "basket_id long, item_ids array<long>", rows), 0.5
    )
    assert shuffled_columns(baskets_df) == {"basket_id", "ranks"}
    assert list(collect_rows(mine_itemsets(baskets_df, 0.5))) == [((7,), 3, 4)]


def test_conditional_prefix_ends_at_last_rank_of_each_group(spark):
    encoded_df = make_frame(spark, "ranks array<int>", [([0, 1, 3, 4],), ([],)])
    assert sorted(collect_rows(build_conditional_prefixes(encoded_df, 3))) == [
        (0, (0, 1, 3)),
        (1, (0, 1, 3, 4)),
    ]


@pytest.mark.parametrize("inline_items", [10, 1], ids=["inline", "joined"])
def test_item_dictionary_ranks_by_frequency_then_item(spark, limits, inline_items):
    limits({INLINE_ITEMS: inline_items})
    dictionary = ItemDictionary(
        make_frame(spark, "item long, freq long", [(5, 2), (9, 7), (-3, 2)])
    )
    baskets_df = basket_frame(spark, [[5, 8, 9, -3], [8]])
    encoded_df = dictionary.encode(baskets_df)
    assert sorted(collect_rows(dictionary.table, "rank", "item")) == [
        (0, 9),
        (1, -3),
        (2, 5),
    ]
    assert sorted(collect_rows(dictionary.restrict(baskets_df))) == [
        (0, (9, -3, 5)),
        (1, ()),
    ]
    assert sorted(collect_rows(encoded_df)) == [(0, (0, 1, 2)), (1, ())]
    assert sorted(collect_rows(dictionary.decode(encoded_df))) == [
        (0, (-3, 5, 9)),
        (1, ()),
    ]
