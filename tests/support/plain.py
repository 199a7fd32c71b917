"""Brute-force reference implementations in pure Python."""

from collections import Counter
from itertools import combinations


def subsets(items, max_size=None):
    distinct_items = sorted(set(items or ()) - {None})
    for size in range(1, (max_size or len(distinct_items)) + 1):
        yield from combinations(distinct_items, size)


def itemsets(baskets, min_support=0.0, min_count=1, weights=None, max_size=None):
    weights = weights or [1] * len(baskets)
    counts = Counter()
    for basket, weight in zip(baskets, weights, strict=True):
        for subset in subsets(basket, max_size):
            counts[subset] += weight
    threshold = max(min_count, min_support * sum(weights))
    return {items: freq for items, freq in counts.items() if freq >= threshold}


def without_item(items, item):
    return tuple(member for member in items if member != item)


def rules(counts):
    return [
        (without_item(items, item), item, freq / counts[without_item(items, item)])
        for items, freq in counts.items()
        for item in items
        if len(items) > 1
    ]


def rule_applies(rule, profile):
    antecedent, consequent, _ = rule
    return set(antecedent) <= set(profile) and consequent not in profile


def ranked_items(profile, all_rules):
    """Return ``(item, confidence)`` for each recommended item, highest confidence first."""
    max_confidence = {}
    for _, item, confidence in (
        rule for rule in all_rules if rule_applies(rule, profile)
    ):
        max_confidence[item] = max(confidence, max_confidence.get(item, 0))
    return sorted(max_confidence.items(), key=lambda entry: (-entry[1], entry[0]))


def best_item(profile, all_rules):
    return next(iter(ranked_items(profile, all_rules)), (None, None))


def contains_sequence(purchases, sequence):
    """Return whether the ``(time, item)`` pairs contain the sequence at strictly increasing times."""
    matched_at = float("-inf")
    for target in sequence:
        matched_at = min(
            (time for time, item in purchases if item == target and time > matched_at),
            default=None,
        )
        if matched_at is None:
            return False
    return True


def frequent_sequences(histories, min_count):
    items = {item for history in histories for _, item in history}
    frequent, level = {}, [()]
    while level:
        candidates = ((*sequence, item) for sequence in level for item in items)
        counts = {
            s: sum(contains_sequence(history, s) for history in histories)
            for s in candidates
        }
        level = {sequence: n for sequence, n in counts.items() if n >= min_count}
        frequent |= level
    return frequent


def components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
