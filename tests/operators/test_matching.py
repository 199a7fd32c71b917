import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cartlore import Recommender, count_support, match_rules, recommend
from cartlore.operators import containment
from cartlore.operators.balancing import rebalance
from cartlore.operators.containment import containment_join
from cartlore.operators.next_item import StepRecommender
from cartlore.operators.rule_book import count_rule_support_by_group, compute_rule_usage
from cartlore.plans import sizing
from cartlore.plans.limits import (
    BROADCAST_BLOCKS,
    BROADCAST_VALUES,
    MAX_SEARCH_SET_ITEMS,
    SHUFFLED_SET_ITEMS,
    WORKER_VALUES,
)
from tests.support import plain
from tests.support.failures import no_broadcast_left
from tests.support.frames import (
    at,
    make_frame,
    explain_plan,
    profile_frame,
    random_rules,
    random_sets,
    collect_rows,
    count_shuffled_rows,
    rule_frame,
)

RULES = random_rules(1, 80)
PROFILES = [*random_sets(2, 60, longest=12), [], [99], list(range(-1, 12))]
PLAN_CONFIGS = {
    "one broadcast": {},
    "several broadcasts": {BROADCAST_VALUES: 100},
    "broadcast join": {BROADCAST_BLOCKS: 0},
    "salted join with wide sets": {BROADCAST_VALUES: 1, SHUFFLED_SET_ITEMS: 5},
}
# Each set contains nine of ten common items and one rare item. Most rules require a rare item.
LONG_TAIL_SETS = [
    [*(item for item in range(10) if item != n % 10), 100 + n] for n in range(100)
]
LONG_TAIL_RULES = [
    *(([n, n + 1], n + 2, 0.5) for n in range(8)),
    *(([n % 7, 100 + n], n % 3 + 8, n % 5 / 4) for n in range(120)),
]


def test_recommends_expected_items_for_small_dataset(spark):
    rules = plain.rules({(1,): 4, (2,): 4, (3,): 3, (1, 2): 3, (1, 3): 2, (2, 3): 2})
    expected = {
        (1,): 2,
        (3,): 1,
        (1, 2): 3,
        (1, 3): 2,
        (1, 2, 3): None,
        (5,): None,
        (9, 3): 1,
    }
    result_df = recommend(profile_frame(spark, expected), rule_frame(spark, rules))
    assert collect_rows(result_df, "user_id", "rec") == Counter(
        enumerate(expected.values())
    )


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_every_plan_recommends_the_best_items(spark, limits, plan):
    limits(PLAN_CONFIGS[plan])
    recommender = Recommender(rule_frame(spark, RULES))
    profiles_df = profile_frame(
        spark, [[*profile, None, *profile] for profile in PROFILES]
    )
    expected_best = [
        (user, *plain.best_item(profile, RULES))
        for user, profile in enumerate(PROFILES)
    ]
    expected_top = [
        (user, rank, *recommendation)
        for user, profile in enumerate(PROFILES)
        for rank, recommendation in enumerate(plain.ranked_items(profile, RULES)[:3], 1)
    ]
    assert collect_rows(recommender.best(profiles_df)) == Counter(expected_best)
    assert collect_rows(recommender.top(profiles_df, 3)) == Counter(expected_top)


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_profile_matches_only_rules_in_its_group(spark, limits, plan):
    limits(PLAN_CONFIGS[plan])
    rules_df = rule_frame(spark, RULES).withColumn("store", F.expr("rule_id % 2"))
    profiles_df = profile_frame(spark, PROFILES).withColumn(
        "store", F.expr("nullif(user_id % 4, 3)")
    )
    result_df = Recommender(rules_df, by=["store"], tie_break=["rule_id"]).best(
        profiles_df
    )

    def get_best_rule_id(user):
        store_rule_ids = (n for n in range(len(RULES)) if n % 2 == user % 4)
        matching_ids = (
            n for n in store_rule_ids if plain.rule_applies(RULES[n], PROFILES[user])
        )
        return min(
            matching_ids, key=lambda n: (-RULES[n][2], RULES[n][1], n), default=None
        )

    expected = Counter((user, get_best_rule_id(user)) for user in range(len(PROFILES)))
    assert collect_rows(result_df, "user_id", "rule_id") == expected


def test_preserves_profile_row_without_rules_or_items(spark):
    for profiles, rules in (([[1]], []), ([None], RULES)):
        result_df = recommend(profile_frame(spark, profiles), rule_frame(spark, rules))
        assert list(collect_rows(result_df)) == [(0, None, None)]


@pytest.mark.parametrize(
    "lowered",
    [{}, {MAX_SEARCH_SET_ITEMS: 5}, {BROADCAST_VALUES: 1}],
    ids=["broadcast", "wide sets", "salted"],
)
def test_finds_all_matching_rules_with_equi_join(spark, limits, lowered):
    limits(lowered)
    matches_df = match_rules(profile_frame(spark, PROFILES), rule_frame(spark, RULES))
    assert "NestedLoop" not in explain_plan(matches_df)
    assert "Cartesian" not in explain_plan(matches_df)
    assert collect_rows(matches_df, "user_id", "rule_id") == Counter(
        (user, rule_id)
        for user, profile in enumerate(PROFILES)
        for rule_id, rule in enumerate(RULES)
        if plain.rule_applies(rule, profile)
    )


def test_shuffles_baskets_only_on_rare_items(spark, limits):
    limits({BROADCAST_VALUES: 100})
    baskets_df = profile_frame(spark, LONG_TAIL_SETS).withColumn(
        "week", F.expr("user_id % 2")
    )
    support_df = count_rule_support_by_group(
        baskets_df, rule_frame(spark, LONG_TAIL_RULES), ["week"]
    )
    assert 0 < count_shuffled_rows(support_df, "items") <= len(LONG_TAIL_SETS)
    assert collect_rows(
        support_df, "rule_id", "week", "antecedent_freq", "freq"
    ) == Counter(
        (rule_id, week, len(matches), sum(consequent in basket for basket in matches))
        for rule_id, (antecedent, consequent, _) in enumerate(LONG_TAIL_RULES)
        for week in range(2)
        if (
            matches := [
                basket
                for basket in LONG_TAIL_SETS[week::2]
                if {*antecedent} <= {*basket}
            ]
        )
    )


def test_wide_profile_matches_common_item_rules_map_side(spark, limits):
    limits({BROADCAST_VALUES: 100, SHUFFLED_SET_ITEMS: 5})
    matches_df = match_rules(
        profile_frame(spark, LONG_TAIL_SETS), rule_frame(spark, LONG_TAIL_RULES)
    )
    # Each profile has one candidate rule for its rare item and about seven for its common items.
    assert 0 < count_shuffled_rows(matches_df, "_size") <= 6 * len(LONG_TAIL_SETS)
    assert collect_rows(matches_df, "user_id", "rule_id") == Counter(
        (user, rule_id)
        for user, profile in enumerate(LONG_TAIL_SETS)
        for rule_id, rule in enumerate(LONG_TAIL_RULES)
        if plain.rule_applies(rule, profile)
    )


def test_wide_profile_is_shuffled_once_when_joined_to_rules(spark, limits):
    limits({BROADCAST_VALUES: 100, SHUFFLED_SET_ITEMS: 5})
    profiles = [[*range(30), *range(100 + 3 * n, 103 + 3 * n)] for n in range(100)]
    rules = [([*range(8), 100 + n], 101 + n, 0.5) for n in range(300)]
    matches_df = match_rules(profile_frame(spark, profiles), rule_frame(spark, rules))
    # Only each profile's three rare items and each rule's pivot item are shuffled individually.
    assert count_shuffled_rows(matches_df, "_item") <= 3 * len(profiles) + len(rules)
    assert count_shuffled_rows(matches_df, "items") == len(profiles)
    assert collect_rows(matches_df, "user_id", "rule_id") == Counter(
        (n, 3 * n + 2) for n in range(100)
    )


@pytest.mark.parametrize(
    "broadcast", [1, 100, 10_000], ids=["salted", "by rarity", "broadcast"]
)
def test_containment_join_returns_positions_for_narrow_wide_and_oversized_sets(
    spark, limits, broadcast
):
    limits(
        {BROADCAST_VALUES: broadcast, SHUFFLED_SET_ITEMS: 3, MAX_SEARCH_SET_ITEMS: 7}
    )
    sets = [
        (n % 2, items[::-1]) for n, items in enumerate(random_sets(5, 150, 40, 14))
    ] * 2
    rules = [(n % 2, *rule[:2]) for n, rule in enumerate(random_rules(6, 120, 50))]
    matches_df = containment_join(
        make_frame(spark, "store long, items array<long>", sets).withColumn(
            "held", F.col("items")
        ),
        make_frame(spark, "store long, needed array<long>, probed long", rules),
        "needed",
        probe="probed",
        by=["store"],
    )

    def find_position(items, item):
        return items.index(item) + 1 if item in items else 0

    assert collect_rows(
        matches_df, "store", "held", "needed", "completed_at", "probe_at"
    ) == Counter(
        (
            store,
            (*items,),
            (*antecedent,),
            max(positions),
            find_position(items, probe_item),
        )
        for store, items in sets
        for rule_store, antecedent, probe_item in rules
        if rule_store == store
        and all(positions := [find_position(items, item) for item in antecedent])
    )


def test_broadcast_rules_score_profiles_without_a_shuffle(spark):
    scored_df = recommend(profile_frame(spark, PROFILES), rule_frame(spark, RULES))
    assert "Exchange" not in explain_plan(scored_df)


@pytest.mark.parametrize(
    "columns", [["user_id", "items"], ["items"]], ids=["ids", "no ids"]
)
def test_rebalance_distributes_each_size_bucket_evenly_across_partitions(
    spark, columns
):
    counts_by_size = {1: 301, 30: 7, 60: 20, 600: 43}
    profiles = [
        list(range(size))
        for size, n_profiles in counts_by_size.items()
        for _ in range(n_profiles)
    ]
    rebalanced_df = rebalance(profile_frame(spark, profiles).select(*columns), 16)
    row_counts = collect_rows(
        rebalanced_df.select(F.size("items"), F.spark_partition_id())
    )
    for size, n_profiles in counts_by_size.items():
        partition_counts = [row_counts[size, partition] for partition in range(16)]
        assert sum(partition_counts) == n_profiles
        assert max(partition_counts) - min(partition_counts) <= 1


def test_recommender_and_count_support_release_broadcasts(spark, limits):
    limits(PLAN_CONFIGS["several broadcasts"])
    profiles_df = profile_frame(spark, PROFILES)
    with no_broadcast_left():
        with Recommender(rule_frame(spark, RULES)) as recommender:
            assert recommender.best(profiles_df).count() == len(PROFILES)
        support_df = count_support(profiles_df, profiles_df)
    assert min(collect_rows(support_df, "freq")) == (1,)


def test_large_rule_set_broadcasts_only_common_item_rules_to_python_workers(
    spark, limits
):
    limits({WORKER_VALUES: 100})
    profiles_df = profile_frame(
        spark, [[*profile, None, *profile] for profile in LONG_TAIL_SETS]
    )
    with (
        no_broadcast_left(),
        patch.object(
            sizing, "broadcast_table", wraps=sizing.broadcast_table
        ) as broadcast_spy,
        Recommender(rule_frame(spark, LONG_TAIL_RULES)) as recommender,
    ):
        actual = collect_rows(recommender.top(profiles_df, 2))
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [8]
    assert actual == Counter(
        (user, rank, *recommendation)
        for user, profile in enumerate(LONG_TAIL_SETS)
        for rank, recommendation in enumerate(
            plain.ranked_items(profile, LONG_TAIL_RULES)[:2], 1
        )
    )


def test_skewed_user_items_are_not_collected_into_an_array(spark, limits):
    limits({MAX_SEARCH_SET_ITEMS: 20})
    profiles = [*PROFILES, [0, 1, 4, *range(100, 250)]]
    rows = [
        (user, item)
        for user, profile in enumerate(profiles)
        for item in profile or [None]
    ]
    recommender = Recommender(rule_frame(spark, RULES))
    with patch.object(recommender, "best", wraps=recommender.best) as best_spy:
        result_df = recommender.best_for_holdings(
            make_frame(spark, "user_id long, item long", rows)
        )
    assert max(collect_rows(best_spy.call_args.args[0], "n_items")) <= (20,)
    assert collect_rows(result_df) == Counter(
        (user, len(profile), plain.best_item(profile, RULES)[0])
        for user, profile in enumerate(profiles)
    )


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_every_plan_counts_itemset_support(spark, limits, plan):
    limits(PLAN_CONFIGS[plan])
    itemsets = [*random_sets(3, 80), [], [77], [0, 77]]
    baskets_df = profile_frame(spark, PROFILES).withColumnRenamed("user_id", "weight")
    support_df = count_support(baskets_df, profile_frame(spark, itemsets))
    assert collect_rows(support_df, "user_id", "freq") == Counter(
        (
            i,
            sum(
                weight
                for weight, basket in enumerate(PROFILES)
                if set(items) <= set(basket)
            ),
        )
        for i, items in enumerate(itemsets)
    )


def test_large_itemset_table_broadcasts_only_common_item_itemsets_to_python_workers(
    spark, limits
):
    limits({WORKER_VALUES: 100})
    itemsets = [[], *(antecedent for antecedent, _, _ in LONG_TAIL_RULES)]
    dirty_df = profile_frame(
        spark, [[*basket, None, *basket] for basket in LONG_TAIL_SETS]
    )
    baskets_df = dirty_df.withColumnRenamed("user_id", "weight")
    with patch.object(
        sizing, "broadcast_table", wraps=sizing.broadcast_table
    ) as broadcast_spy:
        support_df = count_support(baskets_df, profile_frame(spark, itemsets))
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [9]
    assert collect_rows(support_df, "user_id", "freq") == Counter(
        (
            i,
            sum(
                weight
                for weight, basket in enumerate(LONG_TAIL_SETS)
                if {*items} <= {*basket}
            ),
        )
        for i, items in enumerate(itemsets)
    )


def expected_rule_usage(profiles, rules):
    """Return the expected ``(rule_id, n_applies, n_wins)`` rows, with rule IDs starting at 0."""
    ranked_ids = sorted(range(len(rules)), key=lambda n: (-rules[n][2], rules[n][1], n))
    matches = [
        [n for n in ranked_ids if plain.rule_applies(rules[n], profile)]
        for profile in profiles
    ]
    return Counter(
        (
            n,
            sum(n in rule_ids for rule_ids in matches),
            sum(rule_ids[:1] == [n] for rule_ids in matches),
        )
        for n in ranked_ids
    )


def test_large_rule_set_joins_profiles_once_for_both_usage_counts(spark, limits):
    limits({WORKER_VALUES: 100})
    rules = [*LONG_TAIL_RULES, *(([1, 108], 8, n % 5 / 4) for n in range(30))]
    with (
        no_broadcast_left(),
        patch.object(
            containment, "_PivotIndex", wraps=containment._PivotIndex
        ) as pivot_index_spy,
        patch.object(
            sizing, "broadcast_table", wraps=sizing.broadcast_table
        ) as broadcast_spy,
    ):
        usage_df = compute_rule_usage(
            profile_frame(spark, LONG_TAIL_SETS), rule_frame(spark, rules)
        )
    assert collect_rows(usage_df) == expected_rule_usage(LONG_TAIL_SETS, rules)
    assert [call.args[0].count() for call in pivot_index_spy.call_args_list] == [
        len(LONG_TAIL_RULES) + 1
    ]
    # The eight common-item rules are broadcast first, followed by two itemsets per rule.
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [8, 16]


def test_computes_rule_usage_without_broadcasting_rules(spark, limits):
    limits(
        {
            WORKER_VALUES: 1,
            BROADCAST_VALUES: 1,
            SHUFFLED_SET_ITEMS: 5,
            MAX_SEARCH_SET_ITEMS: 10,
        }
    )
    profiles = PROFILES + LONG_TAIL_SETS
    rules = RULES + LONG_TAIL_RULES
    usage_df = compute_rule_usage(
        profile_frame(spark, profiles), rule_frame(spark, rules)
    )
    assert collect_rows(usage_df) == expected_rule_usage(profiles, rules)


@pytest.mark.parametrize("worker_values", [1_000, 10], ids=["in place", "joined"])
def test_rule_usage_handles_dirty_profiles_and_duplicate_ids(
    spark, limits, worker_values
):
    limits({WORKER_VALUES: worker_values})
    profiles = [
        (1, [1, None, 1]),
        (1, [1, None, 1]),
        (None, [1, 2]),
        (2, [4]),
        (3, None),
        (4, []),
    ]
    rules = [
        *[(10, [1], 2, 0.5), (11, [], 2, 1.0), (12, None, 2, 1.0)] * 2,
        (13, [1], 2, 0.5),
        (14, [1], 3, 0.0),
        (14, [4], 3, 0.25),
        (15, [99], 3, 1.0),
    ]
    usage_df = compute_rule_usage(
        make_frame(spark, "user_id long, items array<long>", profiles),
        make_frame(spark, rule_frame(spark, []).schema.toDDL(), rules),
    )
    expected = [
        (10, 2, 2),
        (11, 5, 0),
        (12, 0, 0),
        (13, 2, 0),
        (14, 1, 2),
        (14, 3, 2),
        (15, 0, 0),
    ]
    assert sorted(collect_rows(usage_df).elements()) == expected


def test_large_rule_set_has_zero_usage_without_profiles(spark, limits):
    limits({WORKER_VALUES: 100})
    usage_df = compute_rule_usage(profile_frame(spark, []), rule_frame(spark, RULES))
    assert collect_rows(usage_df) == expected_rule_usage([], RULES)


@pytest.mark.parametrize(
    "longest_gathered", [1_000, 8], ids=["gathered", "some outsized"]
)
def test_step_recommender_returns_best_item_for_each_basket_prefix(
    spark, limits, longest_gathered
):
    limits({MAX_SEARCH_SET_ITEMS: longest_gathered})
    rng = random.Random(4)
    rules = random_rules(4, 200, n_items=40)
    basket_ids = [0] * 90 + [1] * 17 + [rng.randrange(2, 30) for _ in range(160)]
    scans = [
        (b, rng.randrange(-1, 39), at(rng.randrange(9)), n)
        for n, b in enumerate(basket_ids)
    ]
    prefixes = {basket_id: [] for basket_id in basket_ids}
    expected = []
    for basket_id, item, _, scan_id in sorted(scans, key=lambda scan: scan[2:]):
        if item not in prefixes[basket_id]:
            prefixes[basket_id].append(item)
            expected.append(
                (
                    scan_id,
                    len(prefixes[basket_id]),
                    plain.best_item(prefixes[basket_id], rules)[0],
                )
            )
    schema = "basket_id long, item_id long, scanned_at timestamp, scan_id long"
    scans_with_duplicates_df = make_frame(spark, schema, scans + scans[:9])
    scored_df = StepRecommender(rule_frame(spark, rules)).score(
        scans_with_duplicates_df
    )
    assert collect_rows(scored_df, "scan_id", "step", "rec") == Counter(expected)
