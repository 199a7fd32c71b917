"""The text pipeline: reads baskets and profiles, writes frequent itemsets and recommendations."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.jobs.model_store import (
    MiningResult,
    ModelStore,
    SavedModel,
    file_fingerprint,
)
from cartlore.jobs.settings import DEFAULT_SETTINGS, RunSettings
from cartlore.operators.recommend import NO_RECOMMENDATION
from cartlore.operators.rendering import render_plain_itemsets
from cartlore.operators.rules import rank_rules, generate_serving_rules
from cartlore.plans.limits import estimate_task_count
from cartlore.plans.materialize import checkpoint
from cartlore.plans.ordering import with_position
from cartlore.sources.filesystem import (
    create_marker,
    exists,
    publishing,
    fail_if_exists,
    get_size_bytes,
)
from cartlore.sources.screening import fail_on_invalid_lines, screened
from cartlore.sources.sinks import write_ordered_text
from cartlore.sources.text import parsed_lines, read_text_lines

log = logging.getLogger(__name__)

# Paths relative to the input and output folders.
BASKET_INPUT = "D.dat"
PROFILE_INPUT = "U.dat"
ITEMSET_OUTPUT = "Freq"
RECOMMENDATION_OUTPUT = "Rec"
# Estimated bytes per item in a line of text.
ITEM_BYTES = 6


class NoSavedRulesError(LookupError):
    """No rules have been saved for these baskets and settings."""


@dataclass
class TextRun:
    """A pipeline run over the inputs ``D.dat`` and ``U.dat``, each a file or a folder of files.

    ``run`` executes the full pipeline; ``mine`` and ``recommend`` each execute one stage. The model
    is saved under ``temp_folder``, alongside the quarantined lines, and is reused only if the
    basket files and thresholds match. This lets an interrupted run resume without mining again.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    temp_folder: str
    settings: RunSettings = DEFAULT_SETTINGS

    def run(self) -> DataFrame:
        """Write ``Freq`` and ``Rec``, and return the recommendations as ``[idx, rec]``.

        Fails before mining if a conflicting output exists, the profiles are missing or, in strict
        mode, a profile is invalid.
        """
        fail_if_exists(self.spark, self._output(RECOMMENDATION_OUTPUT))
        profiles = self._lines(PROFILE_INPUT)
        should_write_itemsets = self._itemsets_are_due()
        if self.settings.strict:
            self._refuse_invalid(profiles)
        if self._saved is None:
            self._store.save(
                self._source, self.mined, self.settings.rules(self.mined.itemsets)
            )
        if should_write_itemsets:
            self.write_itemsets()
        return self._recommend_from(self.mined)

    def mine(self) -> None:
        """Save the ranked rules and write ``Freq``."""
        should_write_itemsets = self._itemsets_are_due()
        self.save_rules()
        if should_write_itemsets:
            self.write_itemsets()

    def recommend(self) -> DataFrame:
        """Write ``Rec`` using the model that an earlier run saved for the same baskets."""
        if self._saved is None:
            raise NoSavedRulesError(
                f"{self.temp_folder} has no rules for this {BASKET_INPUT} at these thresholds"
            )
        return self._recommend_from(self._saved)

    @cached_property
    def mined(self) -> MiningResult:
        """The frequent itemsets of the valid basket lines, loaded if saved and mined otherwise."""
        result = self._saved
        if result is None:
            result = self._store.mine(
                self._lines(BASKET_INPUT), self._quarantine(BASKET_INPUT)
            )
        log.info(
            "%d baskets hold %d frequent itemsets",
            result.n_baskets,
            result.itemsets.count(),
        )
        return result

    def write_itemsets(self) -> DataFrame:
        """Write ``Freq`` with one itemset per line, least frequent item first.

        Lines are sorted lexicographically. Returns ``[line_no, line, freq]``, numbered from 0.
        """
        with publishing(self.spark, self._output(ITEMSET_OUTPUT)) as staging_path:
            lines = with_position(
                render_plain_itemsets(self.mined.itemsets), ["line"], "line_no"
            )
            lines.select("line").write.text(staging_path)
            create_marker(self.spark, f"{staging_path}/{self._itemset_marker}")
        return lines.select("line_no", "line", "freq")

    def save_rules(self) -> DataFrame:
        """Save the itemsets and ranked rules, and return the rules with their ``rule_rank``."""
        if self._saved is not None and "rule_rank" in self._saved.rules.columns:
            return self._saved.rules
        rules = checkpoint(self.settings.rules(self.mined.itemsets))
        return self._store.save(self._source, self.mined, rank_rules(rules)).rules

    def write_recommendations(self, rules: DataFrame) -> DataFrame:
        """Write ``Rec`` with the top item for each line of ``U.dat``, in order, or 0 if none.

        Long lines tend to cluster in these files, so profiles are always rebalanced to avoid skew.
        """
        path = self._output(RECOMMENDATION_OUTPUT)
        lines = self._lines(PROFILE_INPUT)
        fail_if_exists(self.spark, path)
        n_bytes = get_size_bytes(self.spark, f"{self.input_folder}/{PROFILE_INPUT}")
        n_partitions = self.settings.n_profile_partitions or estimate_task_count(
            lines, n_bytes // ITEM_BYTES
        )
        settings = replace(self.settings, n_profile_partitions=n_partitions)
        rec = F.coalesce("rec", F.lit(NO_RECOMMENDATION)).alias("rec")
        with (
            screened(
                lines, self._quarantine(PROFILE_INPUT), settings.strict
            ) as profiles,
            settings.recommending(
                profiles.indexed().select("idx", "items"), rules
            ) as scored,
        ):
            recommendations = checkpoint(scored.select("idx", rec))
        write_ordered_text(recommendations, "rec", "idx", path)
        return recommendations

    def _recommend_from(self, result: MiningResult) -> DataFrame:
        rules = generate_serving_rules(result.itemsets, self.settings.min_confidence)
        return self.write_recommendations(rules)

    def _refuse_invalid(self, profile_lines: DataFrame) -> None:
        """Fail on an invalid profile. If a basket is also invalid, its error is raised instead."""
        with parsed_lines(profile_lines) as profiles:
            if profiles.n_invalid:
                with parsed_lines(self._lines(BASKET_INPUT)) as baskets:
                    fail_on_invalid_lines(baskets)
                fail_on_invalid_lines(profiles)

    def _itemsets_are_due(self) -> bool:
        """Return whether ``Freq`` needs writing. Fails if it exists without a matching marker."""
        if exists(self.spark, f"{self._output(ITEMSET_OUTPUT)}/{self._itemset_marker}"):
            return False
        fail_if_exists(self.spark, self._output(ITEMSET_OUTPUT))
        return True

    @property
    def _itemset_marker(self) -> str:
        return f"_MINED_{self._source}_{self.settings.min_support}"

    @cached_property
    def _store(self) -> ModelStore:
        return ModelStore(self.spark, self.temp_folder, self.settings)

    @property
    def _saved(self) -> SavedModel | None:
        return self._store.find(self._source)

    @cached_property
    def _source(self) -> str:
        return file_fingerprint(self.spark, f"{self.input_folder}/{BASKET_INPUT}")

    def _lines(self, name: str) -> DataFrame:
        return read_text_lines(self.spark, f"{self.input_folder}/{name}")

    def _output(self, name: str) -> str:
        return f"{self.output_folder}/{name}"

    def _quarantine(self, name: str) -> str:
        return f"{self.temp_folder}/quarantine/{name}"
