"""Structured Streaming jobs that update result tables exactly once, however late data arrives."""
