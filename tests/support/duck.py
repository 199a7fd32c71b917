"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match, comparing doubles to nine decimal places."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert _normalize_rows(actual) == _normalize_rows(expected)


def _columns(table):
    return [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]


def _normalize_rows(table):
    records = table.cast(pa.schema(_columns(table))).to_pylist()
    return Counter(
        tuple(
            f"{value + 0.0:.9f}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in records
    )
