"""Versioned Parquet tables with atomic commits. Only one writer at a time is supported.

Each version is written to its own directory and becomes visible once its commit marker exists, so
readers never see the output of a failed writer. Writes are idempotent per version, which makes
micro-batch replays and job restarts safe. Files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlore.plans.materialize import checkpoint
from cartlore.sources.filesystem import create_marker, list_names_descending

# Compact an append-only table once this many directories span a similar number of versions.
MERGE_FOLDERS = 8


def filter_by_min_max(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Filter ``column`` to its min/max range in ``wanted``, using literals for data skipping."""
    # Collect the bounds as strings to support dates outside Python's datetime range.
    min_max = wanted.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    bounds = (F.lit(value).cast(wanted.schema[column].dataType) for value in min_max)
    return df.filter(F.col(column).between(*bounds))


class Commit(NamedTuple):
    """A committed version: a full snapshot, or the changes from ``first`` through ``version``."""

    first: int
    version: int
    is_snapshot: bool
    folder: str


class VersionedTable:
    """Base class for append-only and keyed tables. ``schema`` is a DDL string."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._stored_schema = StructType.fromDDL(schema)

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 if the table has no commits."""
        return next((commit.version + 1 for commit in self._commits()), 0)

    def _commits(self, before: int | None = None) -> Iterator[Commit]:
        """Yield commits in descending version order."""
        for name in list_names_descending(self._spark, f"{self._path}/commits"):
            version, kind, _ = name.split("-")
            first_version = (
                kind.removeprefix("since") if kind.startswith("since") else version
            )
            if before is None or int(version) < before:
                folder = f"{self._path}/data/{name}"
                yield Commit(
                    int(first_version), int(version), kind == "snapshot", folder
                )

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self._spark.read.schema(self._stored_schema).parquet(
            *(c.folder for c in commits)
        )
        return rows if commits else rows.limit(0)

    def _commit(self, rows: DataFrame, version: int, kind: str = "change") -> None:
        name = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        rows.to(self._stored_schema).write.parquet(f"{self._path}/data/{name}")
        create_marker(self._spark, f"{self._path}/commits/{name}")


class AppendTable(VersionedTable):
    """An append-only versioned table.

    Recent commits are merged by tiered compaction. Over n versions, each row is rewritten about
    log n times and a read opens about log n directories.
    """

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows``, unless ``version`` has already been committed."""
        if version < self.next_version():
            return
        self._commit(rows, version)
        tier = []
        for commit in self._covering():
            if tier and commit.version - commit.first > version - tier[-1].first:
                break
            tier.append(commit)
        if len(tier) >= MERGE_FOLDERS:
            self._commit(self._load(tier), version, f"since{tier[-1].first}")

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the rows of versions from ``since`` (inclusive) to ``before`` (exclusive)."""
        return self._load(self._covering(since, before))

    def _covering(self, since: int = 0, before: int | None = None) -> list[Commit]:
        """Return the fewest non-overlapping commits that cover the version range, newest first."""
        selected = []
        for commit in self._commits(before):
            if commit.version < since or (selected and selected[-1].first == since):
                break
            if commit.first >= since and (
                not selected or commit.version < selected[-1].first
            ):
                selected.append(commit)
        return selected


class KeyedTable(VersionedTable):
    """A merge-on-read versioned table with one row per non-null ``key``.

    A version stores only its changes. A full snapshot is written every ``snapshot_every``
    versions to limit how many directories a read must merge. Its files are sorted by ``sort_by``
    (the key by default), which enables data skipping when reading recent rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sort_by: str | None = None,
        snapshot_every: int = 16,
    ):
        super().__init__(spark, path, f"{schema}, _version long, _deleted boolean")
        self._columns = self._stored_schema.names[:-2]
        self._key = list(key)
        self._snapshot_every = snapshot_every
        self._values = [name for name in self._columns if name not in key]
        self._order = [sort_by] if sort_by else self._key or self._columns

    def read(
        self,
        before: int | None = None,
        touching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``.

        Both filters are pushed down, so only matching rows are merged. ``touching`` holds the
        values to look up for a subset of the key columns. Once ``where`` is true for a key, it
        must remain true in all later versions.
        """
        commits = self._since_snapshot(before)
        rows = self._load(commits)
        if where is not None:
            rows = rows.filter(where)
        if touching is not None and commits:
            pruned = filter_by_min_max(rows, touching, touching.columns[0])
            rows = pruned.join(touching.distinct(), touching.columns, "left_semi")
        return (self._newest(rows) if len(commits) > 1 else rows).select(*self._columns)

    def publish(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as a full snapshot, replacing the table's contents."""
        if version >= self.next_version():
            self._commit(self._stamp(rows, version), version, "snapshot")

    def upsert(
        self, rows: DataFrame, version: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete any keys in ``replacing`` that are absent from ``rows``."""
        commits = self._since_snapshot(None)
        if not commits:
            self.publish(rows, version)
        elif version > commits[0].version:
            changes = self._stamp(rows, version)
            if replacing is not None:
                changes = checkpoint(changes)
                deletes = replacing.join(changes, self._key, "left_anti")
                changes = changes.unionByName(
                    self._stamp(deletes, version, deleted=True)
                )
            if len(commits) < self._snapshot_every:
                self._commit(changes, version)
            else:
                merged = self._newest(self._load(commits).unionByName(changes))
                self.publish(merged.sortWithinPartitions(*self._order), version)

    def add(self, deltas: DataFrame, version: int) -> None:
        """Increment the stored values by ``deltas`` (one row per key). New keys start at 0."""
        if self.next_version() > 0:
            deltas = checkpoint(deltas.select(*self._columns))
            combined = self.read(version, deltas.select(*self._key)).unionByName(deltas)
            deltas = combined.groupBy(*self._key).agg(
                *(F.sum(c).alias(c) for c in self._values)
            )
        self.upsert(deltas, version)

    def _since_snapshot(self, before: int | None) -> list[Commit]:
        commits = []
        for commit in self._commits(before):
            commits.append(commit)
            if commit.is_snapshot:
                break
        return commits

    def _stamp(self, rows: DataFrame, version: int, deleted: bool = False) -> DataFrame:
        meta_cols = F.lit(version).cast("long").alias("_version"), F.lit(deleted).alias(
            "_deleted"
        )
        return rows.select(*self._columns, *meta_cols)

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("_deleted", *self._values), "_version").alias(
            "_row"
        )
        merged = rows.groupBy(*self._key).agg(latest_row).select(*self._key, "_row.*")
        return merged.filter(~F.col("_deleted"))
