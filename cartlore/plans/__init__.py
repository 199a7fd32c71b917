"""Scalability helpers: size limits, checkpointing, skew handling and global ordering."""
