"""Check the built-in approximate and heuristic queries against exact counts of the sample tables."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartlore.queries import inputs, itemsets, streams
from cartlore.sources.tables import read_baskets, read_profiles
from cartlore.sources.text import read_line_baskets
from tests.support.frames import collect_rows


class BasketIndex:
    """Inverted index for looking up the baskets that contain an itemset."""

    def __init__(self, baskets):
        self.n_baskets = len(baskets)
        self.of_item = defaultdict(set)
        for position, items in enumerate(baskets):
            for item in items:
                self.of_item[item].add(position)

    def of(self, items):
        return set.intersection(*(self.of_item[int(item)] for item in items))

    def support(self, items):
        return len(self.of(items)) / self.n_baskets

    def frequent_pairs(self, min_support):
        items = sorted(
            item for item in self.of_item if self.support([item]) >= min_support
        )
        return {
            pair for pair in combinations(items, 2) if self.support(pair) >= min_support
        }


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return BasketIndex(
        [
            items
            for (items,) in collect_rows(read_line_baskets(spark, data_dir)).elements()
        ]
    )


def test_sampled_itemsets_are_within_error_bound(spark, data_dir, lines):
    actual = collect_rows(itemsets.sampled_itemsets(spark, data_dir))
    assert {f"{a} {b}" for a, b in lines.frequent_pairs(0.102)} <= {
        row[0] for row in actual
    }
    for itemset, _, estimate in actual:
        assert estimate == pytest.approx(lines.support(itemset.split()), abs=0.01)


def test_streaming_frequent_pairs_are_within_error_bound(spark, data_dir, lines):
    actual = collect_rows(streams.stream_approx_frequent_pairs(spark, data_dir))
    assert (
        lines.frequent_pairs(0.02)
        <= {row[:2] for row in actual}
        <= lines.frequent_pairs(0.015)
    )
    for a, b, estimate, n_baskets in actual:
        assert estimate / n_baskets == pytest.approx(lines.support([a, b]), abs=0.005)


def test_compressing_patterns_are_frequent_and_have_positive_savings(
    spark, data_dir, lines
):
    actual = collect_rows(itemsets.compressing_pattern_set(spark, data_dir))
    assert sorted(row[0] for row in actual) == list(range(1, 21))
    for _, itemset, _, freq, n_uses, n_saved in actual:
        assert (
            freq
            == len(lines.of(itemset.split()))
            >= max(n_uses, 0.092 * lines.n_baskets)
        )
        assert n_saved > 0


def test_approx_reach_is_close_to_distinct_user_count(spark, data_dir):
    users, baskets = zip(
        *(row[1:] for row in collect_rows(read_baskets(spark, data_dir, "user_id")))
    )
    basket_index = BasketIndex(baskets)
    actual = collect_rows(itemsets.approx_itemset_reach(spark, data_dir))
    assert actual
    for itemset, freq, estimate in actual:
        positions = basket_index.of(itemset.split())
        assert freq == len(positions)
        assert estimate == pytest.approx(
            len({users[i] for i in positions} - {None}), rel=0.05, abs=2
        )


def test_size_quantiles_are_exact_for_small_inputs(spark, data_dir):
    expected = []
    for name, reader in {"baskets": read_baskets, "profiles": read_profiles}.items():
        sizes = [len(items) for _, items in collect_rows(reader(spark, data_dir))]
        for pct in (25, 50, 75, 90, 99):
            size = np.percentile(sizes, pct, method="inverted_cdf")
            expected.append((name, pct, size, len(sizes)))
    assert collect_rows(inputs.approx_set_size_quantiles(spark, data_dir)) == Counter(
        expected
    )
