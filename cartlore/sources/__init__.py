"""Readers and writers for text files, Parquet tables and versioned tables."""
