"""Base class for streaming jobs that write each micro-batch as a table version."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlore.plans.limits import overridden
from cartlore.plans.materialize import checkpoint
from cartlore.sources.versioned import AppendTable, KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and result tables under ``folder``.

    Micro-batch n writes version n of each table. A job restarted on the same folder resumes from
    the checkpoint. Replayed batches are idempotent because existing versions are not rewritten.
    """

    # Checkpoint each micro-batch so it is computed only once, even with repeated reads or executor
    # loss. Disable this only if the source is a plain, stateless scan.
    stores_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    def admit(self, batch: DataFrame, version: int) -> DataFrame:
        """Filter a micro-batch before it is applied. Keeps all rows by default."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch to the tables, reading their state from before ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the input processed so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.source()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._take)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the stream, and return the result."""
        try:
            self.start(availableNow=True).awaitTermination()
        finally:
            self.release()
        return self.result()

    def release(self) -> None:
        """Release the job's executor resources after its stream has stopped."""

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in this job's folder."""
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        sort_by: str | None = None,
    ) -> KeyedTable:
        """Return an updatable table in this job's folder. Without a key it holds a single row."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, sort_by)

    def counter(self, name: str) -> KeyedTable:
        """Return a single-row table that stores a ``total``."""
        return self.keyed_table(name, "total long")

    def total_before(self, name: str, version: int) -> int:
        """Return a counter's value before ``version``, or 0 if it had none."""
        previous_row = self.counter(name).read(before=version).first()
        return previous_row.total if previous_row else 0

    def running_total(self, name: str, amount: int, version: int) -> int:
        """Add a micro-batch's ``amount`` to a stored counter, and return the new total."""
        total = amount + self.total_before(name, version)
        self.counter(name).publish(self.spark.sql(f"SELECT {total}L AS total"), version)
        return total

    def _take(self, batch: DataFrame, version: int) -> None:
        # Stateful streams disable adaptive query execution; re-enable it to handle skewed keys.
        with overridden(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            filtered_batch = self.admit(
                checkpoint(batch) if self.stores_batches else batch, version
            )
            if not filtered_batch.isEmpty():
                self.apply(filtered_batch, version)
