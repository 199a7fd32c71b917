"""Helpers to inject commit failures, simulate cache loss and detect broadcast leaks."""

from contextlib import contextmanager
from unittest.mock import create_autospec, patch

from pyspark import Broadcast, SparkContext

from cartlore.sources import versioned


class Crash(Exception):
    pass


def crash_at_commit(table_suffix=""):
    """Return a context manager that fails commits to tables whose path ends in ``table_suffix``."""
    create_marker = versioned.create_marker

    def create_or_crash(spark, path):
        if f"{table_suffix}/commits/" in path:
            raise Crash(path)
        create_marker(spark, path)

    return patch.object(versioned, "create_marker", create_or_crash)


def evict_cached_blocks(spark):
    """Simulate losing all executors by evicting cached blocks without unpersisting DataFrames."""
    java_context = spark.sparkContext._jsc
    cached_rdd_ids = list(java_context.getPersistentRDDs())
    assert cached_rdd_ids
    for rdd_id in cached_rdd_ids:
        java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def no_broadcast_left():
    """Assert that the block creates at least one broadcast variable and destroys them all."""
    with (
        patch.object(
            SparkContext, "broadcast", _spy(SparkContext.broadcast)
        ) as broadcast_spy,
        patch.object(Broadcast, "destroy", _spy(Broadcast.destroy)) as destroy_spy,
    ):
        yield
    assert broadcast_spy.call_count == destroy_spy.call_count > 0


def _spy(method):
    return create_autospec(method, side_effect=method)
