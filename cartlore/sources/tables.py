"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartlore.functions.sets import distinct_items
from cartlore.plans.limits import get_task_slots
from cartlore.sources.filesystem import get_size_bytes

# Input size limit per micro-batch.
STREAM_BATCH_BYTES = 64 << 30
# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 256 << 10


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if it has too few row groups."""
    return repartition_if_small(
        read_table(spark, folder, table_name), folder, table_name
    )


def repartition_if_small(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Repartition a table that is too small for its scan to use all task slots."""
    n_bytes = get_size_bytes(df.sparkSession, f"{folder}/{table_name}.parquet")
    slots = get_task_slots(df)
    n_tasks = min(slots, n_bytes // MIN_TASK_BYTES)
    return df.repartition(n_tasks) if n_tasks > 1 + n_bytes // ROW_GROUP_BYTES else df


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with a bounded micro-batch size."""
    # By default Spark skips files a week older than the newest, but late files must be processed.
    return spark.readStream.options(
        maxBytesPerTrigger=STREAM_BATCH_BYTES, maxFileAge="36500d"
    )


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    reader = file_stream_reader(spark).schema(
        read_table(spark, folder, table_name).schema
    )
    # A file stream needs a directory or a glob; the braces turn even a single file into a glob.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")


def as_baskets(receipts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate receipts and return ``[basket_id, *columns, items]``."""
    deduplicated = receipts.select("basket_id", *columns, "item_ids").distinct()
    return deduplicated.withColumn("items", distinct_items("item_ids")).drop("item_ids")


def as_profiles(df: DataFrame) -> DataFrame:
    """Convert stored profiles to ``[user_id, items]``."""
    return df.select("user_id", distinct_items("item_ids").alias("items"))


def as_tallies(df: DataFrame) -> DataFrame:
    """Return ``[items, weight]`` for the baskets with a positive weight."""
    return df.filter("weight > 0").select(
        distinct_items("item_ids").alias("items"), "weight"
    )


def read_baskets(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the ``baskets`` table as ``[basket_id, *columns, items]``."""
    return as_baskets(read_table(spark, folder, "baskets"), *columns)


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``profiles`` table as ``[user_id, items]``."""
    return as_profiles(read_repartitioned(spark, folder, "profiles"))
