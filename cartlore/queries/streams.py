"""Queries that read tables as streams and return results after processing all available data.

Rerunning with the same ``output`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlore.queries.common import (
    MIN_SCOPE_COUNT,
    output_folder,
    read_supplied_rules,
    set_as_text,
)
from cartlore.sources.tables import (
    as_profiles,
    read_profiles,
    repartition_if_small,
    read_table_stream,
)
from cartlore.sources.text import line_baskets
from cartlore.streaming.activity import OfferConversions, VisitSessionizer
from cartlore.streaming.items import DailyFrequentItems
from cartlore.streaming.patterns import HeavyHitterPairs, RuleMonitor
from cartlore.streaming.recommendations import (
    NextItemSuggestions,
    ProfileScoring,
    RecommendationRefresh,
)
from cartlore.streaming.weekly import WeeklyRetraining, WindowItemsets


def stream_recommend_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the top item for each incoming profile using the supplied rules."""
    profiles = as_profiles(
        repartition_if_small(
            read_table_stream(spark, data_dir, "profiles"), data_dir, "profiles"
        )
    )
    rules = read_supplied_rules(spark, data_dir)
    return ProfileScoring(profiles, rules, output_folder(spark, output)).catch_up()


def stream_refresh_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest recommendation for each user whose profile has changed."""
    changes = read_table_stream(spark, data_dir, "profile_changes")
    profiles = read_profiles(spark, data_dir)
    rules = read_supplied_rules(spark, data_dir)
    return RecommendationRefresh(
        changes, profiles, rules, output_folder(spark, output)
    ).catch_up()


def stream_next_item_in_basket(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the next item each time a new item is scanned into a basket."""
    scans = read_table_stream(spark, data_dir, "basket_scans")
    rules = read_supplied_rules(spark, data_dir)
    return NextItemSuggestions(scans, rules, output_folder(spark, output)).catch_up()


def stream_session_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's scans, splitting on inactivity gaps longer than 30 minutes."""
    scans = read_table_stream(spark, data_dir, "basket_scans")
    sessions = VisitSessionizer(scans, output_folder(spark, output)).catch_up()
    return sessions.withColumn("itemset", set_as_text("items")).drop("items")


def stream_offer_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether and when each offer converted to a scan of the item within one week."""
    offers, scans = (
        read_table_stream(spark, data_dir, table)
        for table in ("offer_log", "basket_scans")
    )
    return OfferConversions(offers, scans, output_folder(spark, output)).catch_up()


def stream_daily_frequent_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each day's frequent items, ranked by frequency."""
    receipts = read_table_stream(spark, data_dir, "baskets")
    return DailyFrequentItems(receipts, output_folder(spark, output)).catch_up()


def stream_window_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent itemsets over four-week sliding windows with a one-week slide interval."""
    receipts = read_table_stream(spark, data_dir, "baskets")
    job = WindowItemsets(
        receipts, output_folder(spark, output), min_count=MIN_SCOPE_COUNT
    )
    return job.catch_up().select(
        "window_start", set_as_text("items", "itemset"), "freq", "n_baskets"
    )


def stream_retrain_and_recommend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend an item for each incoming basket using rules mined from the preceding week."""
    receipts = read_table_stream(spark, data_dir, "baskets")
    job = WeeklyRetraining(
        receipts, output_folder(spark, output), min_count=MIN_SCOPE_COUNT
    )
    return job.catch_up()


def stream_rule_confidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor each supplied rule's weekly confidence and flag large drops from its stated value."""
    receipts = read_table_stream(spark, data_dir, "baskets")
    rules = read_supplied_rules(spark, data_dir)
    return RuleMonitor(receipts, rules, output_folder(spark, output)).catch_up()


def stream_approx_frequent_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = 0.02,
    error: float = 0.005,
) -> DataFrame:
    """Find heavy-hitter item pairs in the basket lines, estimating support to within ``error``."""
    lines = repartition_if_small(
        read_table_stream(spark, data_dir, "basket_lines"), data_dir, "basket_lines"
    )
    baskets = line_baskets(lines)
    return HeavyHitterPairs(
        baskets, output_folder(spark, output), min_support, error
    ).catch_up()
