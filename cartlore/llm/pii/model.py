"""PII detection using regex candidates scored by gradient-boosted trees.

Well-formed email and IP addresses, card numbers and international phone numbers are always
reported. Looser patterns generate candidate spans, which boosted trees score by format and context.
Candidates are then filtered by a per-kind threshold calibrated on holdout annotations. Inference
is a single column expression, so it needs no shuffle and runs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.llm.columns import typed_literal, let, sanitize_text
from cartlore.llm.pii.boosting import BoostedTrees, fit_trees
from cartlore.llm.pii.patterns import (
    STRICT_PATTERNS,
    PII_KINDS,
    CANDIDATE_PATTERNS,
    PREFILTER_PATTERN,
    feature_bits,
    is_valid,
)
from cartlore.llm.pii.spans import located, redact_spans, prefix_scan
from cartlore.llm.training import calibrate_threshold, sample_by_hash
from cartlore.plans.materialize import checkpoint

# About one in this many annotated texts is held out for threshold calibration.
HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiModel:
    """Fitted boosted trees and the per-kind score thresholds for accepting candidate spans."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return the detected PII spans as ``[kind, place, certain, score]`` structs.

        Spans are sorted by start offset, then in ``PII_KINDS`` order. Null or empty text has no
        spans. Spans may overlap, but a candidate fully contained in another span is dropped.
        """

        def detect_spans(text: Column) -> Column:
            matches = located(text, STRICT_PATTERNS)
            valid = F.filter(
                matches, lambda match: is_valid(match["kind"], match["value"])
            )
            strict_spans = F.transform(
                valid, lambda match: _build_span(match, True, F.lit(1.0))
            )
            detected = _drop_covered_spans(F.concat(strict_spans, self._accepted(text)))
            return F.when(text.rlike(PREFILTER_PATTERN), detected).otherwise(F.array())

        return let(sanitize_text(text), detect_spans)

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each span with a tag like ``[EMAIL]``. Null or PII-free text is unchanged."""
        original = F.col(text) if isinstance(text, str) else text
        return let(
            self.spans(text),
            lambda spans: F.when(F.size(spans) == 0, original).otherwise(
                redact_spans(sanitize_text(text), spans)
            ),
        )

    def _accepted(self, text: Column) -> Column:
        thresholds = typed_literal(self.thresholds, "map<string, double>")
        scored = F.transform(
            _find_candidate_spans(text),
            lambda span: _build_span(span, False, self.trees.probability(span["bits"])),
        )
        return F.filter(scored, lambda span: span["score"] >= thresholds[span["kind"]])


def train_pii_model(
    annotated: DataFrame,
    max_texts: int = 200_000,
    n_trees: int = 40,
    depth: int = 4,
    precision: float = 0.7,
) -> PiiModel:
    """Train a model on at most ``max_texts`` rows of ``[text, spans[kind, start, end]]``.

    A candidate is positive if it overlaps an annotated span of the same kind. Spark counts the
    positives and negatives for each feature combination, and the trees are fitted to those counts.
    Each kind's threshold is calibrated to the target ``precision`` on the holdout set. Candidates
    of a kind with no holdout positives are never accepted.
    """
    sample = annotated.select(sanitize_text().alias("text"), "spans")
    sample = sample_by_hash(sample, "text", max_texts).repartition("text")
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)) == 0
    candidates = sample.select(
        "spans",
        is_holdout.alias("held_back"),
        F.inline(_find_candidate_spans(F.col("text"))),
    )
    is_positive = F.expr(
        "exists(spans, s -> s.kind = kind AND s.start < place.end AND place.start < s.end)"
    )
    n_positive = F.count_if(is_positive)
    counts = checkpoint(
        candidates.groupBy("held_back", "kind", "bits").agg(
            n_positive.alias("n_right"), (F.count("*") - n_positive).alias("n_wrong")
        )
    )
    train_rows = sorted(
        counts.filter("NOT held_back").select("bits", "n_right", "n_wrong").collect()
    )
    trees = fit_trees(*np.array(train_rows, np.int64).reshape(-1, 3).T, n_trees, depth)
    score = trees.probability(F.col("bits"))
    holdout_rows = sorted(
        counts.filter("held_back").select("kind", score, "n_right", "n_wrong").collect()
    )
    thresholds = {}
    for kind in sorted({row.kind for row in holdout_rows if row.n_right}):
        outcomes = np.array([row[1:] for row in holdout_rows if row.kind == kind])
        thresholds[kind] = calibrate_threshold(*outcomes.T, precision)
    return PiiModel(trees, thresholds)


def _find_candidate_spans(text: Column) -> Column:
    """Return a ``[kind, place, bits]`` struct for each match of ``CANDIDATE_PATTERNS``."""

    def featurize(match: Column) -> Column:
        kind, offsets = match["kind"], match["place"]
        bits = feature_bits(kind, match["value"], match["lead_in"], match["sequel"])
        return F.struct(kind.alias("kind"), offsets.alias("place"), bits.alias("bits"))

    return F.transform(located(text, CANDIDATE_PATTERNS), featurize)


def _build_span(match: Column, is_strict: bool, score: Column) -> Column:
    kind = match["kind"].alias("kind")
    offsets = match["place"].alias("place")
    return F.struct(
        kind, offsets, F.lit(is_strict).alias("certain"), score.alias("score")
    )


def _drop_covered_spans(spans: Column) -> Column:
    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(F.array_prepend(sorted_spans["place"]["end"], 0), F.greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["place"]["end"] > max_ends[i]),
            ),
        )

    def longest_first_key(span: Column) -> list[Column]:
        return [
            span["place"]["start"],
            -span["place"]["end"],
            ~span["certain"],
            -span["score"],
        ]

    def output_order_key(span: Column) -> list[Column]:
        return [
            span["place"]["start"],
            F.array_position(F.lit(PII_KINDS), span["kind"]),
        ]

    return _sort_spans(
        let(_sort_spans(spans, longest_first_key), drop_covered), output_order_key
    )


def _sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    return F.sort_array(keyed)["span"]
