"""Allocate a limited number of offers per item, highest-confidence matches first.

A greedy scan of all matches in order would be one long serial pass. Deferred acceptance (Gale and
Shapley, 1962) gives the same allocation: each user requests their best available match, and an
oversubscribed item rejects all matches ranked below its quota cutoff. Each iteration finalizes at
least one item that fills its quota, and at most ``profiles_per_offer`` items can do so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartlore.functions.sets import array_literal
from cartlore.functions.thresholds import validate_positive
from cartlore.operators.recommend import Recommender
from cartlore.plans.materialize import checkpoint
from cartlore.plans.ordering import with_position


def allocate_offers(
    profiles: DataFrame, rules: DataFrame, profiles_per_offer: int
) -> DataFrame:
    """Return ``[user_id, rec, confidence]`` per profile; the last two are null if it gets no offer.

    Each item's quota is one offer per ``profiles_per_offer`` profiles, rounded up. Matches are
    allocated by descending confidence, then ascending item and user, at most one per user.
    """
    validate_positive("profiles_per_offer", profiles_per_offer)
    quota = -(-profiles.count() // profiles_per_offer)
    ranked_matches = F.expr(
        "sort_array(collect_list(struct(place, rec, confidence))) AS wishes"
    )
    with Recommender(rules) as recommender:
        matches = recommender.top(profiles.select("user_id", "items"))
        preferences = checkpoint(matches.groupBy("user_id").agg(ranked_matches))
    cutoff_by_item = {}
    while True:
        cutoffs = array_literal(
            [*cutoff_by_item.values()], matches.drop("place").schema
        )
        best_match = F.get(
            F.filter("wishes", lambda match: _is_within_quota(match, cutoffs)), 0
        )
        requests = (
            preferences.select("user_id", F.inline(F.array(best_match)))
            .drop("place")
            .dropna()
        )
        new_cutoffs = _find_quota_cutoffs(requests, quota)
        if not new_cutoffs:
            return profiles.select("user_id").join(requests, "user_id", "left")
        cutoff_by_item |= {request.rec: request.asDict() for request in new_cutoffs}


def _is_within_quota(match: Column, cutoffs: Column) -> Column:
    def outranks_match(cutoff: Column) -> Column:
        wins_tie = (cutoff["confidence"] == match["confidence"]) & (
            cutoff["user_id"] < F.col("user_id")
        )
        return (cutoff["rec"] == match["rec"]) & (
            (cutoff["confidence"] > match["confidence"]) | wins_tie
        )

    return ~F.exists(cutoffs, outranks_match)


def _find_quota_cutoffs(requests: DataFrame, quota: int) -> list[Row]:
    """Return the last request within ``quota`` for each oversubscribed item."""
    oversubscribed = sorted(
        requests.groupBy("rec").count().filter(F.col("count") > quota).collect()
    )
    if not oversubscribed:
        return []
    items, counts = zip(*oversubscribed)
    order = ["rec", F.desc("confidence"), "user_id"]
    ranked = with_position(
        requests.filter(F.col("rec").isin(*items)), order, "position", start=1
    )
    cutoff_positions = [sum(counts[:i]) + quota for i in range(len(items))]
    return (
        ranked.filter(F.col("position").isin(cutoff_positions))
        .drop("position")
        .collect()
    )
