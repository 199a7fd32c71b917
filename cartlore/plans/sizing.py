"""DataFrame size measurement, so that broadcast decisions use actual sizes, never estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from cartlore.plans.limits import BROADCAST_BLOCKS, BROADCAST_VALUES, WORKER_VALUES
from cartlore.plans.materialize import summarized
from cartlore.plans.tasks import broadcast_table

# Number of string or binary bytes that count as one value.
BYTES_PER_VALUE = 8


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed DataFrame with its row count and its size in values."""

    rows: DataFrame
    n_rows: int
    n_values: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_values <= BROADCAST_VALUES.of(self.rows)

    @property
    def fits_workers(self) -> bool:
        """Whether the DataFrame is small enough for each Python worker to deserialize and index."""
        return self.n_values <= WORKER_VALUES.of(self.rows)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.rows, self.n_values)

    def broadcast_blocks(
        self, order: Sequence[tuple[str, str]] = ()
    ) -> list[Broadcast]:
        """Broadcast the rows as Arrow tables, split into blocks sized for the broadcast limit.

        Return an empty list if this would need more than ``BROADCAST_BLOCKS`` blocks.
        """
        n_blocks = max(1, -(-self.n_values // BROADCAST_VALUES.of(self.rows)))
        if n_blocks > BROADCAST_BLOCKS.of(self.rows):
            return []
        if n_blocks == 1:
            return [broadcast_table(self.rows, order)]
        block_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
        return [
            broadcast_table(self.rows.filter(block_id == i), order)
            for i in range(n_blocks)
        ]


def measured(df: DataFrame) -> SizedFrame:
    """Checkpoint ``df`` and count its rows and values."""
    checkpointed, stats = summarized(
        df, n_rows=F.count("*"), n_values=F.sum(row_value_count(df))
    )
    return SizedFrame(checkpointed, stats.n_rows, stats.n_values or 0)


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size, ``n_values``, is within the limit."""
    return F.broadcast(df) if n_values <= BROADCAST_VALUES.of(df) else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for a join with a DataFrame whose join keys may be skewed.

    A small table is broadcast. A large one is still checkpointed: adaptive query execution can
    split a skewed partition only if the other side is not aggregated in the join stage.
    """
    return measured(df).for_join()


def split_oversized_groups(
    rows: DataFrame, key: str, size: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups whose aggregate ``size`` is within ``limit`` and oversized groups.

    The first DataFrame is safe to group by key. The second, None if no group is oversized, needs a
    plan that keeps each key distributed across tasks.
    """
    group_sizes = rows.groupBy(key).agg(size.alias("_size"))
    oversized = measured(group_sizes.filter(F.col("_size") > limit).select(key))
    if not oversized.n_rows:
        return rows, None
    oversized_keys = oversized.for_join()
    return rows.join(oversized_keys, key, "left_anti"), rows.join(
        oversized_keys, key, "left_semi"
    )


def row_value_count(df: DataFrame) -> Column:
    """Return a row's size in values: 1, plus array elements, plus scaled string and binary bytes."""
    terms = ["1L"]
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            terms.append(f"coalesce(array_size(`{field.name}`), 0)")
        if field.dataType.simpleString() in ("string", "array<string>"):
            terms.append(
                f"octet_length(concat_ws('', `{field.name}`)) div {BYTES_PER_VALUE}"
            )
        if isinstance(field.dataType, BinaryType):
            terms.append(f"coalesce(length(`{field.name}`), 0) div {BYTES_PER_VALUE}")
    return F.expr(" + ".join(terms))
