"""Global row numbers, ranks and running totals without a single-partition window.

Rows are range-partitioned by the sort order. Each shuffle partition computes its local result and
adds the totals of the preceding partitions as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartlore.functions.sets import array_literal
from cartlore.plans.materialize import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def with_position(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Sort the rows and number them consecutively from ``start``. ``order`` must have no ties."""
    partitioned = _partition_by_range(df, order)
    position = _partition_offset(partitioned, F.lit(1)) + F.col("_row") + start
    return partitioned.withColumn(output_col, position).drop("_range", "_row")


def with_exclusive_prefix_sum(
    df: DataFrame, order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. ``order`` must have no ties."""
    partitioned = _partition_by_range(df, order)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_row")
    ) - F.col(value_col)
    total = _partition_offset(partitioned, F.col(value_col)) + local_sum
    return partitioned.withColumn(output_col, total).drop("_range", "_row")


def with_rank(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier on ``keys``.

    Ties are aggregated before sorting, so a large group of tied rows does not skew one task.
    """
    ranks = with_exclusive_prefix_sum(
        df.groupBy(*keys).count(), order, "count", "_before"
    )
    return df.join(
        ranks.select(*keys, (F.col("_before") + 1).alias(output_col)), list(keys)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also applies the limit
    before the shuffle, so a skewed group shuffles at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _partition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``, adding partition ID ``_range`` and local index ``_row``.

    The result is checkpointed so that recomputation cannot change either column.
    """
    row_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_row": row_index})
    )


def _partition_offset(partitioned: DataFrame, value: Column) -> Column:
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return array_literal(list(accumulate(ordered_totals, initial=0)), LongType())[
        F.col("_range")
    ]
