"""Shared test helpers: reference implementations, small test datasets and DuckDB assertions."""
