"""Storage for mined itemsets and rules, keyed by input fingerprint and thresholds."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.jobs.settings import RunSettings
from cartlore.sources.screening import screened
from cartlore.sources.sinks import write_table
from cartlore.sources.versioned import AppendTable

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "version long, model string, min_support double, min_confidence double, fingerprint string, "
    "n_baskets long, n_invalid long, n_rules long"
)


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash of ``df`` that is independent of row order."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    n_rows, hash_sum = df.agg(F.count("*"), digest).first()
    return f"{n_rows}x{int(hash_sum or 0) % 2**64:016x}"


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return fingerprint(files.drop("content"))


@dataclass(frozen=True)
class MiningResult:
    """Frequent itemsets, with the counts of valid and invalid input lines."""

    itemsets: DataFrame
    n_baskets: int
    n_invalid: int


@dataclass(frozen=True)
class SavedModel(MiningResult):
    """A mining result saved as the ``itemsets`` and ``rules`` tables under ``folder``."""

    rules: DataFrame
    folder: str


class ModelStore:
    """Stores models under ``folder``, adding each to the manifest only once it is fully written."""

    def __init__(self, spark: SparkSession, folder: str, settings: RunSettings):
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._manifest = AppendTable(spark, f"{folder}/manifest", MANIFEST_SCHEMA)

    def mine(self, lines: DataFrame, quarantine_path: str) -> MiningResult:
        """Mine the valid basket lines and quarantine the invalid ones."""
        with screened(lines, quarantine_path, self._settings.strict) as baskets:
            itemsets = self._settings.mine(baskets.sets, cache_input=False)
        return MiningResult(itemsets, baskets.n_valid, baskets.n_invalid)

    def save(
        self, input_fingerprint: str, result: MiningResult, rules: DataFrame
    ) -> SavedModel:
        """Save a model and register it in the manifest under ``input_fingerprint``."""
        name = f"model-{uuid.uuid4().hex}"
        version = self._manifest.next_version()
        folder = f"{self._folder}/{name}"
        itemsets = write_table(result.itemsets, f"{folder}/itemsets")
        rules = write_table(rules, f"{folder}/rules")
        metadata = {
            "version": version,
            "model": name,
            **self._identity(input_fingerprint),
        }
        metadata |= {"n_baskets": result.n_baskets, "n_invalid": result.n_invalid}
        entry = rules.agg(F.count("*").alias("n_rules"))
        self._manifest.append(
            entry.withColumns({k: F.lit(v) for k, v in metadata.items()}), version
        )
        log.info("saved the itemsets and rules in %s", folder)
        return SavedModel(itemsets, result.n_baskets, result.n_invalid, rules, folder)

    def find(self, input_fingerprint: str) -> SavedModel | None:
        """Return the latest model for this input and thresholds; ``None`` if missing or corrupt."""
        if self._manifest.next_version() == 0:
            return None
        entries = self._manifest.read()
        for name, value in self._identity(input_fingerprint).items():
            entries = entries.filter(F.col(name) == value)
        latest = entries.orderBy(F.desc("version")).first()
        if latest is None or (self._settings.strict and latest.n_invalid):
            return None
        folder = f"{self._folder}/{latest.model}"
        try:
            itemsets = self._spark.read.parquet(f"{folder}/itemsets")
            rules = self._spark.read.parquet(f"{folder}/rules")
        except AnalysisException:
            return None
        if rules.count() != latest.n_rules:
            return None
        return SavedModel(itemsets, latest.n_baskets, latest.n_invalid, rules, folder)

    def _identity(self, input_fingerprint: str) -> dict[str, float | str]:
        return {
            "min_support": float(self._settings.min_support),
            "min_confidence": float(self._settings.min_confidence),
            "fingerprint": input_fingerprint,
        }
