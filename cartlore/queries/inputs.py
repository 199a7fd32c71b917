"""Queries that validate, prepare and profile input data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.sets import size_band
from cartlore.functions.thresholds import DEFAULT_MIN_SUPPORT
from cartlore.jobs import loading
from cartlore.jobs.profile_store import ProfileStore
from cartlore.operators.profiling import item_support, size_quantiles
from cartlore.plans.materialize import union_all
from cartlore.queries.common import itemset_and_size_columns, output_folder, set_as_text
from cartlore.sources.tables import read_baskets, read_profiles, read_table
from cartlore.sources.text import read_stored_lines
from cartlore.sources.warehouse import read_word_baskets


def malformed_line_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each basket or profile line that would fail a strict run, with location and reason."""
    inputs = {
        "baskets": read_stored_lines(spark, data_dir, "basket_lines"),
        "profiles": read_stored_lines(spark, data_dir, "profile_lines"),
    }
    report = loading.quarantine_invalid_lines(inputs, output_folder(spark, output))
    return report.select(
        "input_name", "file_name", "byte_offset", "line_no", "reason", "token_no"
    )


def validate_rule_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation status of each supplied rule and the priority of the valid ones."""
    rule_book = read_table(spark, data_dir, "rule_book")
    validated = loading.publish_rules(rule_book, output_folder(spark, output))
    return validated.select("rule_id", "status", "rule_no")


def baskets_from_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate self-scan events into one row per basket."""
    scans = read_table(spark, data_dir, "basket_scans")
    baskets = loading.load_scans(scans, output_folder(spark, output))
    return baskets.select(
        "basket_id", "user_id", "started_at", *itemset_and_size_columns(), "n_scans"
    )


def orders_to_basket_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each order as a line of basket text, encoding product names by frequency rank."""
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    encoded = loading.export_named_baskets(
        line_items.toDF("basket_id", "product"),
        parts.toDF("product", "name"),
        output_folder(spark, output),
    )
    return encoded.select("basket_id", *itemset_and_size_columns()).toDF(
        "l_orderkey", "line", "n_items"
    )


def item_support_ranks(
    spark: SparkSession, data_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Compute the support of each item and rank the frequent ones."""
    items = item_support(read_baskets(spark, data_dir), min_support)
    return items.withColumnsRenamed({"item": "item_id", "rank": "item_rank"})


def rank_encoded_baskets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Encode baskets as their frequent items' ranks and merge duplicates into weighted rows."""
    baskets = read_baskets(spark, data_dir)
    encoded = loading.compact_baskets(
        baskets, min_support, output_folder(spark, output)
    )
    return encoded.select(set_as_text("ranks"), "weight")


def merge_weighted_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the weight of each distinct basket across receipts and weighted franchise baskets."""
    baskets = read_baskets(spark, data_dir)
    weighted_baskets = read_table(spark, data_dir, "weighted_baskets")
    merged = loading.merge_tallies(
        baskets, weighted_baskets, output_folder(spark, output)
    )
    return merged.select(set_as_text("items", "itemset"), "weight")


def upsert_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored profiles and count each one's added and removed items."""
    store = ProfileStore(spark, output_folder(spark, output))
    store.start_from(read_profiles(spark, data_dir))
    profiles = store.apply(read_table(spark, data_dir, "profile_changes"))
    return profiles.select(
        "user_id", *itemset_and_size_columns(), "n_added", "n_removed"
    )


def approx_set_size_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of basket sizes and profile sizes."""
    inputs = {
        "baskets": read_baskets(spark, data_dir),
        "profiles": read_profiles(spark, data_dir),
    }
    sets = union_all(
        df.select(F.lit(n).alias("input_name"), "items") for n, df in inputs.items()
    )
    return size_quantiles(sets, percents, by=["input_name"])


def document_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket documents by distinct word count and return each band's count, max and total size."""
    n_items = F.size("items")
    return (
        read_word_baskets(spark, data_dir)
        .groupBy(size_band(n_items).alias("band"))
        .agg(
            F.count("*").alias("n_sets"),
            F.max(n_items).alias("largest"),
            F.sum(n_items).alias("total_items"),
        )
    )
