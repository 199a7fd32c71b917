"""Property-based tests of the NumPy kernels against the reference implementations."""

from collections import Counter
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlore.kernels import graph, growth, matching, patterns, sequences
from tests.support import plain

many_examples = settings(max_examples=100, deadline=None, database=None)
items = st.integers(0, 9)
item_sets = st.sets(items, max_size=8).map(sorted)
weighted_sets = st.lists(
    st.tuples(item_sets, st.integers(1, 2**40)), min_size=1, max_size=80
)
rule_lists = st.lists(
    st.tuples(item_sets.filter(bool), items, st.sampled_from([0.0, 0.5, 1.0]))
)


def to_list_array(values):
    return pa.array(values, pa.list_(pa.int64()))


def shared(**columns):
    """Return a stub broadcast variable that wraps an Arrow table."""
    return SimpleNamespace(value=pa.table(columns))


def run(kernel, **columns):
    batches = kernel(iter([pa.record_batch(columns)]))
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("dense_bits", [0, 10**6], ids=["projections", "bitmaps"])
@many_examples
@given(
    weighted_sets, st.floats(0, 1), st.integers(1, 3), st.sampled_from([None, 1, 2, 3])
)
def test_shard_miner_emits_each_itemset_once_across_groups(
    dense_bits, rows, min_support, n_groups, max_size
):
    baskets, weights = zip(*rows)
    min_count = max(1, int(min_support * sum(weights)))
    actual = []
    with patch.object(growth, "DENSE_BITS_PER_ITEM", dense_bits):
        for group in range(n_groups):
            constants = {"group": group, "n_groups": n_groups, "slice_count": min_count}
            columns = {name: [value] * len(rows) for name, value in constants.items()}
            miner = growth.make_shard_miner([], max_size)
            actual += run(
                miner, prefix=to_list_array(baskets), weight=weights, **columns
            )
    expected = plain.itemsets(baskets, 0, min_count, weights, max_size)
    assert sorted((tuple(sorted(ranks)), freq) for ranks, freq in actual) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(("n_bundles", "gives_up"), [(101, True), (200, False)])
def test_shard_miner_aborts_only_on_too_many_borderline_itemsets(n_bundles, gives_up):
    constants = {
        "group": 0,
        "n_groups": 1,
        "slice_count": 100,
        "share": 100.0,
        "weight": 1,
    }
    columns = {name: [value] * n_bundles for name, value in constants.items()}
    with patch.object(growth, "DOUBTS_ALLOWED", 500):
        miner = growth.make_shard_miner([], None, may_give_up=True)
        actual = run(
            miner, prefix=to_list_array([list(range(12))] * n_bundles), **columns
        )
    assert (actual[-1] == ([], growth.GAVE_UP)) == gives_up
    assert len(actual) <= 501 if gives_up else len(actual) == 2**12 - 1


@many_examples
@given(weighted_sets, st.lists(item_sets, unique_by=tuple))
def test_support_counter_counts_candidate_itemsets(rows, candidates):
    baskets, weights = zip(*rows)
    counter = patterns.make_support_counter(shared(items=to_list_array(candidates)), [])
    counts = [
        (s, sum(weight for basket, weight in rows if set(s) <= set(basket)))
        for s in candidates
    ]
    actual = run(counter, items=to_list_array(baskets), weight=weights)
    assert actual == [(itemset, freq) for itemset, freq in counts if freq]


@many_examples
@given(st.lists(item_sets, min_size=1, max_size=150), rule_lists, st.integers(1, 11))
def test_rule_matcher_returns_top_k_distinct_items_per_profile(profiles, rules, k):
    rules = sorted(rules * 3, key=lambda rule: (-rule[2], rule[1]))
    broadcast_rules = shared(
        antecedent=to_list_array([rule[0] for rule in rules]),
        consequent=pa.array([rule[1] for rule in rules], pa.int64()),
        confidence=pa.array([rule[2] for rule in rules], pa.float64()),
    )
    matcher = matching.make_rule_matcher(
        broadcast_rules, [], ["consequent", "confidence"], k, False
    )
    with patch.object(matching, "FIRST_STEP_RULES", 1), patch.object(
        patterns, "PIECE_BITS", 1
    ):
        actual = run(matcher, user=range(len(profiles)), items=to_list_array(profiles))
    assert actual == [
        (user, rank, *recommendation)
        for user, profile in enumerate(profiles)
        for rank, recommendation in enumerate(plain.ranked_items(profile, rules)[:k], 1)
    ]


@many_examples
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_connect_maps_nodes_to_smallest_node_in_component(edges):
    high, low = zip(*edges)
    expected = {
        node: root for node, root in plain.components(edges).items() if node != root
    }
    assert dict(run(graph.connect, high=high, low=low)) == expected


@many_examples
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 4), item_sets), min_size=1).map(sorted),
        min_size=1,
    ),
    st.sets(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1),
)
def test_counts_extensions_of_multi_item_sequences(histories, prefixes):
    actual = run(
        sequences.follower_counter(shared(sequence=to_list_array(list(prefixes)))),
        times=to_list_array([[time for time, _ in history] for history in histories]),
        visits=pa.array(
            [[basket for _, basket in h] for h in histories],
            pa.list_(to_list_array([]).type),
        ),
    )
    candidates = [
        (*head, tail[1]) for head in prefixes for tail in prefixes if head[1] == tail[0]
    ]
    purchases = [
        [(time, item) for time, basket in h for item in basket] for h in histories
    ]
    expected = Counter(
        s
        for s in candidates
        for history in purchases
        if plain.contains_sequence(history, s)
    )
    assert {tuple(sequence): n_users for sequence, n_users in actual} == expected
