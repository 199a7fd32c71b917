"""A two-stage pipeline that can be interrupted at any point and resumed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartlore.jobs.model_store import ModelStore, fingerprint
from cartlore.jobs.settings import DEFAULT_SETTINGS, RunSettings
from cartlore.sources.versioned import AppendTable

log = logging.getLogger(__name__)

RECOMMENDATION_SCHEMA = "user_id long, rec long, confidence double"


class ResumableRun:
    """Mines basket lines and scores profiles, saving each completed stage under ``folder``.

    A saved model is reused only if the thresholds and input lines match.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._store = ModelStore(spark, folder, settings)

    def train(self, lines: DataFrame) -> str:
        """Mine or reuse a model, and return the folder with its ``itemsets`` and ``rules``."""
        input_fingerprint = fingerprint(lines.select("line"))
        if saved_model := self._store.find(input_fingerprint):
            log.info("reusing the rules mined from %d baskets", saved_model.n_baskets)
            return saved_model.folder
        result = self._store.mine(lines, f"{self._folder}/quarantine")
        return self._store.save(
            input_fingerprint, result, self._settings.rules(result.itemsets)
        ).folder

    def finish(self, lines: DataFrame, profiles: DataFrame) -> DataFrame:
        """Run any incomplete stages and return ``[user_id, rec, confidence]``."""
        model_folder = self.train(lines)
        path = f"{model_folder}/recommendations-{fingerprint(profiles.select('user_id', 'items'))}"
        table = AppendTable(self._spark, path, RECOMMENDATION_SCHEMA)
        if table.next_version() == 0:
            rules = self._spark.read.parquet(f"{model_folder}/rules")
            with self._settings.recommending(profiles, rules) as recommendations:
                table.append(recommendations, 0)
        return table.read()
