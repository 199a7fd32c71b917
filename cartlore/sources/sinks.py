"""Output writers. They fail if the target directory exists instead of overwriting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.sources.filesystem import publishing


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ordered_text(
    df: DataFrame, line_col: Column | str, order_by: str, path: str
) -> None:
    """Write one line per row, globally sorted by ``order_by`` across part files in name order."""
    text = F.col(line_col) if isinstance(line_col, str) else line_col
    with publishing(df.sparkSession, path) as staging_path:
        df.orderBy(order_by).select(text.cast("string")).write.text(staging_path)
