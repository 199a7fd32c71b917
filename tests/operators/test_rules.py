from collections import Counter

import pytest

from cartlore import generate_rules
from cartlore.operators.rendering import render_itemsets, render_rules
from cartlore.operators.rule_book import validate_rules
from cartlore.operators.rules import (
    drop_dominated,
    rank_rules,
    generate_serving_rules,
    with_interest_measures,
)
from cartlore.operators.summaries import (
    count_negative_border,
    filter_closed_itemsets,
    filter_maximal_itemsets,
)
from cartlore.plans.limits import BROADCAST_VALUES
from tests.support import plain
from tests.support.frames import (
    basket_frame,
    collect_itemset_counts,
    itemset_frame,
    random_sets,
    collect_rows,
    rule_frame,
)

BASKETS = random_sets(1, 120)
ITEMSET_COUNTS = plain.itemsets(BASKETS, 0.02)
RULES = plain.rules(ITEMSET_COUNTS)
RULE_COLUMNS = ("antecedent", "consequent", "confidence")


@pytest.mark.parametrize("min_confidence", [0.0, 0.5, 1.0])
def test_min_confidence_is_inclusive(spark, min_confidence):
    rules_df = generate_rules(itemset_frame(spark, ITEMSET_COUNTS), min_confidence)
    assert collect_rows(rules_df, *RULE_COLUMNS) == Counter(
        rule for rule in RULES if rule[2] >= min_confidence
    )


def test_tied_rules_share_a_rank(spark):
    rules = [([1], 3, 0.5), ([2], 3, 0.5), ([1], 2, 0.5), ([3], 9, 0.9), ([3], 1, 0.1)]
    ranked = collect_rows(rank_rules(rule_frame(spark, rules)), "rule_id", "rule_rank")
    assert [rank for _, rank in sorted(ranked)] == [3, 3, 2, 1, 5]


def test_drop_dominated_preserves_recommendations(spark):
    retained_rules = list(
        collect_rows(drop_dominated(rule_frame(spark, RULES)), *RULE_COLUMNS)
    )

    def is_dominated(antecedent, consequent, confidence):
        return any(
            set(a) < set(antecedent) and c == consequent and conf >= confidence
            for a, c, conf in RULES
        )

    assert sorted(retained_rules) == sorted(
        rule for rule in RULES if not is_dominated(*rule)
    )
    assert all(
        plain.best_item(basket, retained_rules) == plain.best_item(basket, RULES)
        for basket in BASKETS
    )


@pytest.mark.parametrize(
    "lowered", [{}, {BROADCAST_VALUES: 1}], ids=["in place", "joined"]
)
def test_serving_rules_require_each_antecedent_item_to_improve_confidence(
    spark, limits, lowered
):
    limits(lowered)
    serving_rules = list(
        collect_rows(
            generate_serving_rules(itemset_frame(spark, ITEMSET_COUNTS), 0.2)
        ).elements()
    )
    confidences = {rule[:2]: rule[2] for rule in RULES}
    strong_rules = [rule for rule in RULES if rule[2] >= 0.2]
    assert sorted(serving_rules) == sorted(
        (antecedent, consequent, confidence)
        for antecedent, consequent, confidence in strong_rules
        if all(
            confidence
            > confidences.get((plain.without_item(antecedent, x), consequent), 0)
            for x in antecedent
        )
    )
    assert all(
        plain.ranked_items(b, serving_rules) == plain.ranked_items(b, strong_rules)
        for b in BASKETS
    )


def test_interest_measures_avoid_int64_overflow(spark):
    scale = 10**12
    itemsets_df = itemset_frame(
        spark, {(1,): 2 * scale, (2,): 4 * scale, (1, 2): 2 * scale}, 8 * scale
    )
    scored_df = with_interest_measures(generate_rules(itemsets_df), itemsets_df)
    measures = collect_rows(scored_df, "consequent", "lift", "leverage", "conviction")
    assert sorted(measures) == [(1, 2.0, 0.125, 1.5), (2, 2.0, 0.125, None)]


def test_closed_and_maximal_itemsets(spark):
    superset_counts = {
        s: [n for other, n in ITEMSET_COUNTS.items() if set(s) < set(other)]
        for s in ITEMSET_COUNTS
    }
    itemsets_df = itemset_frame(spark, ITEMSET_COUNTS)
    expected_closed = {
        s: n for s, n in ITEMSET_COUNTS.items() if n not in superset_counts[s]
    }
    assert (
        collect_itemset_counts(filter_closed_itemsets(itemsets_df)) == expected_closed
    )
    assert collect_itemset_counts(filter_maximal_itemsets(itemsets_df)) == {
        s: n for s, n in ITEMSET_COUNTS.items() if not superset_counts[s]
    }


def test_negative_border_includes_zero_support_itemsets(spark):
    baskets = [[1, 2]] * 2 + [[1, 3]] * 2 + [[2, 3], [1, 2, 3], [4], [4]]
    border_df = count_negative_border(basket_frame(spark, baskets), 0.25)
    assert collect_itemset_counts(border_df) == {
        (1, 2, 3): 1,
        (1, 4): 0,
        (2, 4): 0,
        (3, 4): 0,
    }


def test_renders_itemsets_rarest_first_and_antecedents_ascending(spark):
    baskets = [[2, 7, 10], [2, 7, 10], [7], [7]]
    itemsets_df = itemset_frame(spark, plain.itemsets(baskets))
    assert ("{10,2,7}: 2",) in collect_rows(render_itemsets(itemsets_df), "line")
    lines = collect_rows(render_rules(generate_rules(itemsets_df)), "line")
    assert {("{2, 7} => 10: 1.0",), ("{7} => 2: 0.5",)} <= set(lines)


def test_validate_rules_assigns_first_matching_status(spark):
    cases = [
        ((None, None, None), "bad_antecedent", None),
        (([], 1, 0.5), "bad_antecedent", None),
        (([2, None], 1, 0.5), "bad_antecedent", None),
        (([2], None, 7.0), "bad_consequent", None),
        (([2, 1], 1, 0.5), "bad_consequent", None),
        (([2], 1, None), "bad_confidence", None),
        (([2], 1, float("nan")), "bad_confidence", None),
        (([2], 1, 80.0), "bad_confidence", None),
        (([2, 3], 1, 0.4), "duplicate", None),
        (([3, 2, 2], 1, 0.6), "ok", 1),
        (([2, 3], 1, 0.6), "duplicate", None),
        (([4], 6, 0.0), "ok", 3),
        (([4], 5, -0.0), "ok", 2),
    ]
    validated_df = validate_rules(rule_frame(spark, [rule for rule, *_ in cases]))
    expected = [
        (rule_id, status, rule_no) for rule_id, (_, status, rule_no) in enumerate(cases)
    ]
    assert (
        sorted(collect_rows(validated_df, "rule_id", "status", "rule_no")) == expected
    )
