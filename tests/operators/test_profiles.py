"""Test operators that build, update and summarize baskets and profiles."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from cartlore.operators import serving
from cartlore.operators.baskets import collect_pruned_baskets
from cartlore.operators.changes import apply_decisions, get_latest_decisions
from cartlore.operators.profiling import size_quantiles, with_reach
from cartlore.operators.timeline import (
    merge_visits,
    build_visit_fragments,
    with_next_event,
)
from tests.support import plain
from tests.support.frames import (
    at,
    make_frame,
    itemset_frame,
    explain_plan,
    profile_frame,
    random_sets,
    collect_rows,
    rule_frame,
)


def test_prunes_infrequent_items_when_collecting_large_basket(spark):
    scans = [(1, item) for item in range(500)] + [
        (2, 7),
        (2, 7),
        (3, 900),
        (4, None),
        (None, 7),
    ]
    scans_df = make_frame(spark, "basket long, item long", scans)
    baskets_df = collect_pruned_baskets(scans_df, "basket", "item", 0.5)
    assert sorted(collect_rows(baskets_df)) == [(1, (7,)), (2, (7,)), (3, ())]


@pytest.mark.parametrize("block", [1_000, 3], ids=["one block", "many blocks"])
def test_recommends_most_popular_items_not_in_profile(spark, monkeypatch, block):
    monkeypatch.setattr(serving, "RANKS_PER_BLOCK", block)
    counts = {item: item % 4 for item in range(-1, 10)}
    popular = sorted(counts, key=lambda item: (-counts[item], item))
    profiles = [
        *random_sets(1, 30, longest=25),
        popular[:6],
        popular[:-1],
        popular,
        [None],
    ]
    user_items = [
        (user, item)
        for user, profile in enumerate(profiles)
        for item in profile or [None]
    ]
    result_df = serving.recommend_popular_items(
        make_frame(spark, "user_id long, item long", user_items),
        make_frame(spark, "item long, freq long", counts.items()),
        k=2,
    )
    assert collect_rows(result_df) == Counter(
        (user, rank, item)
        for user, profile in enumerate(profiles)
        for rank, item in enumerate(
            [item for item in popular if item not in profile][:2], 1
        )
    )


def test_infers_implied_items_from_cyclic_rules(spark):
    rules = [
        ([1], 2, 1.0),
        ([2], 1, 1.0),
        ([2], 3, 1.0),
        ([1, 3], 4, 1.0),
        ([9], 5, 1.0),
    ]
    implied_df = serving.infer_implied_items(
        profile_frame(spark, [[1], [3], []]), rule_frame(spark, rules)
    )
    assert sorted(collect_rows(implied_df)) == [(0, 2, 1), (0, 3, 2), (0, 4, 3)]


def test_reach_counts_distinct_users_not_baskets(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, None, rng.getrandbits(40)]), items)
        for items in random_sets(2, 9_000)
    ]
    rows += [(1, [50, 51])] * 900 + [(None, [60])] * 900
    counts = plain.itemsets([items for _, items in rows], 0.08)
    baskets_df = make_frame(spark, "user_id long, items array<long>", rows)
    actual = collect_rows(
        with_reach(baskets_df, itemset_frame(spark, counts)), "items", "est_users"
    )
    assert len(actual) == len(counts)
    for items, estimate in actual:
        users = {user for user, basket in rows if set(items) <= set(basket)} - {None}
        assert estimate == pytest.approx(len(users), rel=0.03)


def test_size_quantiles_are_within_rank_error_tolerance(spark):
    sets = random_sets(3, 30_000, n_items=300, longest=40)
    sizes = [len(items) for items in sets]
    sets_df = make_frame(
        spark, "name string, items array<long>", [("all", items) for items in sets]
    )
    actual = collect_rows(size_quantiles(sets_df, (25, 50, 99), by=["name"]))
    assert sorted(pct for _, pct, _, _ in actual) == [25, 50, 99]
    for _, pct, estimate, n_sets in actual:
        assert n_sets == len(sets)
        assert 100 * sum(size < estimate for size in sizes) / n_sets <= pct + 0.1
        assert 100 * sum(size <= estimate for size in sizes) / n_sets >= pct - 0.1


def test_finds_next_event_at_same_timestamp_or_many_time_buckets_later(spark):
    rng = random.Random(4)
    requests, events = (
        [(rng.randrange(n_keys), at(rng.randrange(200))) for _ in range(60)]
        for n_keys in (5, 4)
    )
    requests += events[:3] * 2
    schema = "key long, at timestamp"
    result_df = with_next_event(
        make_frame(spark, schema, requests), make_frame(spark, schema, events), ["key"]
    )
    assert collect_rows(result_df) == Counter(
        (
            key,
            request_ts,
            min(
                (ts for k, ts in events if k == key and ts >= request_ts), default=None
            ),
        )
        for key, request_ts in requests
    )


def test_visit_ends_only_when_session_gap_is_exceeded(spark):
    session_gap = timedelta(minutes=30)
    scans = [
        (1, 5, at(0)),
        (1, 4, at(30)),
        (1, 5, at(60)),
        (1, 6, at(90.01)),
        (2, 7, at(75)),
    ]
    scans_df = make_frame(
        spark, "user_id long, item_id long, scanned_at timestamp", scans
    )
    assert sorted(
        collect_rows(
            merge_visits(build_visit_fragments(scans_df, session_gap), session_gap)
        )
    ) == [
        (1, at(0), at(60), 3, (4, 5)),
        (1, at(90.01), at(90.01), 1, (6,)),
        (2, at(75), at(75), 1, (7,)),
    ]


def test_aggregates_skewed_user_without_collect_list(spark):
    session_gap = timedelta(minutes=30)
    rows = [
        (1 if n % 3 == 0 else n + 9, n % 2, at(n), n, n % 2 == 0) for n in range(900)
    ]
    schema = (
        "user_id long, item_id long, scanned_at timestamp, change_id long, held boolean"
    )
    events_df = make_frame(spark, schema, rows)
    visits_df = merge_visits(build_visit_fragments(events_df, session_gap), session_gap)
    decisions_df = get_latest_decisions(
        events_df.withColumnRenamed("scanned_at", "changed_at")
    )
    profiles_df = apply_decisions(profile_frame(spark, [[], [1, 7]]), decisions_df)
    assert "collect_list" not in explain_plan(visits_df) + explain_plan(profiles_df)
    assert min(collect_rows(visits_df)) == (1, at(0), at(897), 300, (0, 1))
    assert min(collect_rows(profiles_df)) == (1, (0, 7), 1, 1)
