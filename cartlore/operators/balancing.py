"""Distribute profiles round-robin so every task or batch gets an even share of each size band.

A single round-robin sequence continues across bands, so counts differ by at most one both within
each band and overall, even if all profiles are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartlore.functions.sets import SIZE_BAND_BOUNDS, array_literal, size_band
from cartlore.functions.thresholds import validate_positive
from cartlore.plans.materialize import checkpoint
from cartlore.plans.ordering import SortOrder, with_position

N_BANDS = len(SIZE_BAND_BOUNDS) + 1


def rebalance(profiles: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition profiles round-robin by size band, for inputs skewed by clustered large profiles.

    Rows are assigned in their physical order, which is checkpointed first so that task retries are
    deterministic. Only a count and first row ID per partition and band are collected to the driver.
    """
    banded = profiles.withColumn("_band", _band()).sortWithinPartitions("_band")
    run_expr = F.spark_partition_id() * N_BANDS + F.col("_band")
    indexed = checkpoint(
        banded.withColumns({"_run": run_expr, "_row": F.monotonically_increasing_id()})
    )
    run_stats = (
        indexed.groupBy("_band", "_run").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((run_id for _, run_id, *_ in run_stats), default=0))
    n_assigned = 0
    for _, run_id, first_row, n_rows in sorted(run_stats):
        offsets[run_id], n_assigned = n_assigned - first_row, n_assigned + n_rows
    position = F.col("_row") + array_literal(offsets, LongType())[F.col("_run")]
    repartitioned = indexed.repartitionById(
        n_partitions, (position % n_partitions).cast("int")
    )
    return repartitioned.drop("_band", "_run", "_row")


def assign_batches_round_robin(
    profiles: DataFrame, order: SortOrder, n_batches: int
) -> DataFrame:
    """Add ``band`` and ``batch_no``, assigning each band's profiles round-robin in ``order``."""
    validate_positive("n_batches", n_batches)
    indexed = with_position(
        profiles.withColumn("band", _band()), ["band", *order], "batch_no"
    )
    return indexed.withColumn("batch_no", (F.col("batch_no") % n_batches).cast("int"))


def _band() -> Column:
    return size_band(F.coalesce(F.array_size("items"), F.lit(0)))
