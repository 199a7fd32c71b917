"""Batch jobs that validate inputs, compose operators and write outputs."""
