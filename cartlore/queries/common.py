"""Constants and helpers shared by the query modules."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.sets import join_items
from cartlore.operators.baskets import build_pruned_receipt_baskets
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.rule_book import filter_valid_rules
from cartlore.plans.limits import SHUFFLED_TABLE_BYTES
from cartlore.plans.materialize import unique_checkpoint_path
from cartlore.sources.filesystem import get_size_bytes
from cartlore.sources.tables import as_baskets, read_repartitioned, read_table

# Default boundary for period comparisons and train/test splits.
CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)
# Minimum support count for a pattern within a store, a window or another subset of the data.
MIN_SCOPE_COUNT = 10


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path under the shared checkpoint directory."""
    return output or unique_checkpoint_path(spark, "output")


def set_as_text(column: str, alias: str | None = None) -> Column:
    """Format a set column as a string, keeping its name unless ``alias`` is given."""
    return join_items(column).alias(alias or column)


def itemset_and_size_columns() -> tuple[Column, Column]:
    """Return the ``itemset`` and ``n_items`` columns derived from ``items``."""
    return set_as_text("items", "itemset"), F.array_size("items").alias("n_items")


def read_minable_baskets(
    spark: SparkSession, data_dir: str, min_support: float, *columns: str
) -> DataFrame:
    """Read ``[*columns, items]`` from ``baskets``, pruning infrequent items if the table is large."""
    receipts = read_table(spark, data_dir, "baskets")
    if get_size_bytes(spark, f"{data_dir}/baskets.parquet") <= SHUFFLED_TABLE_BYTES.of(
        receipts
    ):
        return as_baskets(receipts, *columns).drop("basket_id")
    return build_pruned_receipt_baskets(receipts, min_support, *columns)


def mine_receipts(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    """Mine frequent itemsets from the ``baskets`` table."""
    return mine_itemsets(
        read_minable_baskets(spark, data_dir, min_support), min_support
    )


def read_supplied_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rules from the ``rule_book`` table."""
    return filter_valid_rules(read_repartitioned(spark, data_dir, "rule_book"))
