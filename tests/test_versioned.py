"""Tests for versioned tables with atomic commits."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlore.sources.versioned import AppendTable, KeyedTable
from tests.support.failures import Crash, crash_at_commit
from tests.support.frames import make_frame, collect_rows

SCHEMA = "key long, amount long"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with crash_at_commit(), pytest.raises(Crash):
        table.append(make_frame(spark, SCHEMA, [(1, 1)]), 0)
    assert table.read().isEmpty()
    for version, amount in ((0, 2), (0, 3), (2, 4)):
        table.append(make_frame(spark, SCHEMA, [(1, amount)]), version)
    assert sorted(collect_rows(table.read())) == [(1, 2), (1, 4)]
    assert list(collect_rows(table.read(since=1))) == [(1, 4)]


def test_compaction_limits_directories_scanned(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    for version in range(26):
        table.append(spark.range(version, version + 1, 1, 1), version)
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    for since, before in (0, 26), (3, 20), (15, 16):
        assert collect_rows(table.read(since, before)) == Counter(
            zip(range(since, before))
        )


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_rows_are_inserted_updated_and_deleted_by_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=snapshot_every
    )
    table.upsert(make_frame(spark, SCHEMA, [(1, 10), (2, 20), (3, 30)]), 0)
    table.upsert(
        make_frame(spark, SCHEMA, [(2, 21), (4, 40)]), 1, table.read().filter("key > 1")
    )
    for _ in range(2):
        table.add(make_frame(spark, SCHEMA, [(1, 5), (3, 7)]), 2)
    assert sorted(collect_rows(table.read())) == [(1, 15), (2, 21), (3, 7), (4, 40)]
    assert sorted(collect_rows(table.read(before=2))) == [(1, 10), (2, 21), (4, 40)]
    filtered_df = table.read(
        touching=make_frame(spark, "key long", zip([1, 4, 4])), where=F.col("key") > 1
    )
    assert collect_rows(filtered_df) == {(4, 40): 1}
