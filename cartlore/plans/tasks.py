"""Broadcast and output schema helpers for Arrow task functions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame


def broadcast_table(df: DataFrame, order: Sequence[tuple[str, str]] = ()) -> Broadcast:
    """Broadcast ``df`` as an Arrow table. The caller must have checked or bounded its size.

    ``order`` lists sort keys as pairs of a column name and "ascending" or "descending".
    """
    table = df.toArrow().combine_chunks()
    return df.sparkSession.sparkContext.broadcast(
        table.sort_by(list(order)) if order else table
    )


@contextmanager
def releasing(*broadcasts: Broadcast) -> Iterator[None]:
    """Destroy ``broadcasts`` on exit. Results that use them must be materialized in the block."""
    try:
        yield
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def build_task_schema(*dfs: DataFrame, **extra_columns: str) -> str:
    """Build a nullable DDL schema from the columns of ``dfs`` followed by ``extra_columns``."""
    columns = [column for df in dfs for column in df.dtypes] + list(
        extra_columns.items()
    )
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
