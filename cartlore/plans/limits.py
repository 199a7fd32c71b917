"""Size thresholds at which operators switch execution strategy. They never affect results.

Each limit is a Spark setting, so it can be tuned per job with ``--conf`` or ``spark.conf.set``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class NumericSetting:
    """An integer Spark setting and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum number of values (rows plus array elements) in a broadcast table.
BROADCAST_VALUES = NumericSetting("spark.cartlore.broadcastValues", 4_000_000)
# Maximum number of broadcast blocks of that size for rules or itemsets before falling back to a join.
BROADCAST_BLOCKS = NumericSetting("spark.cartlore.broadcastBlocks", 16)
# Maximum number of values in a rule or itemset list that is copied in full to every Python worker.
WORKER_VALUES = NumericSetting("spark.cartlore.workerValues", 1_000_000)
# Maximum number of items in a dictionary that is inlined in the query plan as a literal.
INLINE_ITEMS = NumericSetting("spark.cartlore.inlineItems", 10_000)
# Pairs are counted map-side for items that account for more than one in this many purchases.
COMMON_ITEMS = NumericSetting("spark.cartlore.commonItems", 65_536)
# Approximate maximum number of basket items that a task holds in memory at once.
SLICE_VALUES = NumericSetting("spark.cartlore.sliceValues", 8_000_000)
# Minimum local count threshold at which a slice may generate candidate itemsets of any length.
MIN_SLICE_COUNT = NumericSetting("spark.cartlore.minSliceCount", 64)
# Maximum size of a set that is searched as an array; larger sets are joined item by item.
MAX_SEARCH_SET_ITEMS = NumericSetting("spark.cartlore.searchedSetItems", 8_192)
# Maximum size of a set that is shuffled in full with each of its items.
SHUFFLED_SET_ITEMS = NumericSetting("spark.cartlore.shuffledSetItems", 128)
# Maximum size of a receipts table that is shuffled in full without first scanning for rare items.
SHUFFLED_TABLE_BYTES = NumericSetting("spark.cartlore.shuffledTableBytes", 64 << 20)
# Maximum number of a user's purchases collected into a single row.
HISTORY_ITEMS = NumericSetting("spark.cartlore.historyItems", 1_000_000)


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def get_task_slots(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count(checkpointed: DataFrame) -> int:
    """Return the number of partitions in a checkpointed DataFrame."""
    return checkpointed.rdd.getNumPartitions()


def estimate_task_count(df: DataFrame, n_values: int) -> int:
    """Return the number of slice-sized tasks for ``n_values``, rounded up to full task waves."""
    slots = get_task_slots(df)
    return slots * max(1, -(-n_values // (slots * SLICE_VALUES.of(df))))
