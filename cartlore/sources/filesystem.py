"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fail_if_exists(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists and will not be overwritten")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` on success.

    A failed write leaves no partial output at ``path`` to block a retry.
    """
    fail_if_exists(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parent_dir = fs.makeQualified(hadoop_path).getParent().toString()
    staging_path = f"{parent_dir}/_{hadoop_path.getName()}-{uuid.uuid4().hex}"
    yield staging_path
    fail_if_exists(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"{staging_path} could not be renamed to {path}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def resolve_base_dir(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without a URI scheme, of a directory or of a file's parent."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return (
        (hadoop_path.getParent() if fs.isFile(hadoop_path) else hadoop_path)
        .toUri()
        .getPath()
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a directory's entry names in descending order, or nothing if it does not exist."""
    fs, pattern = _resolve_hadoop_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + "/*"
    )
    statuses = fs.globStatus(pattern) or ()
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()
