"""Materialization of intermediate results that tolerates executor loss."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartlore.plans.limits import overridden, get_partition_count, get_task_slots

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cartlore-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def unique_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def repartition_and_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small but compute-heavy input with enough partitions to use all cores.

    Spark coalesces partitions by byte size, which would leave the downstream work to a few tasks.
    """
    checkpointed = checkpoint(df)
    slots = get_task_slots(df)
    needs_repartition = 2 * get_partition_count(checkpointed) < slots
    return (
        checkpoint(checkpointed.repartition(slots))
        if needs_repartition
        else checkpointed
    )


def summarized(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Row]:
    """Checkpoint ``df`` and compute the named aggregates in the same pass."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    observed = df.observe("summary", *agg_exprs)
    checkpointed = checkpoint(observed)
    # Read metrics from the plan: an ``Observation`` waits for an event that a busy cluster may drop.
    metrics = observed._jdf.queryExecution().observedMetrics().get("summary")
    if metrics.isEmpty():
        return checkpointed, checkpointed.agg(*agg_exprs).first()
    return checkpointed, Row(**json.loads(metrics.get().json()))


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID, checkpointed so that it stays stable across task retries."""
    return checkpoint(df.withColumn(name, F.monotonically_increasing_id()))


@contextmanager
def cached(df: DataFrame, enabled: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. An already cached DataFrame is left unchanged."""
    storage_level = df.storageLevel
    if not enabled or storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    # Let AQE coalesce partitions; otherwise the cache keeps every shuffle partition, however small.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with overridden(df.sparkSession, conf_key, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
