"""Shared classifier training utilities: bounded sampling and threshold calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.llm.columns import typed_literal, sanitize_text
from cartlore.plans.materialize import checkpoint
from cartlore.plans.sizing import prepare_lookup_table


def sample_by_hash(
    df: DataFrame, key: str, n_rows: int, stratum: str | None = None
) -> DataFrame:
    """Sample the ``n_rows`` with the lowest ``key`` hashes, as evenly as possible across strata.

    Rows ranked far beyond the limit are filtered out map-side, so few need to be sorted.
    """
    if stratum:
        with_counts = df.join(
            prepare_lookup_table(df.groupBy(stratum).count()), stratum
        )
    else:
        with_counts = df.withColumn("count", F.lit(df.count()))
    expected_rank = (F.xxhash64(key) / 2.0**64 + 0.5) * F.col("count")
    candidates = with_counts.filter(expected_rank <= 2 * n_rows + 100)
    return (
        candidates.orderBy(expected_rank, *df.columns).limit(n_rows).select(*df.columns)
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int,
    max_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample untruncated ``[text, label]`` rows for documents in ``labels`` (``[doc_id, label]``).

    Sampling is hash-based, so it does not depend on partitioning. The sample is capped at
    ``max_texts`` texts and ``max_bytes`` in total. Duplicates and null IDs or labels are dropped.
    With ``balanced``, all labels are sampled equally until the rarer ones are exhausted.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled = sample_by_hash(
        valid_labels, "doc_id", max_texts, "label" if balanced else None
    ).distinct()
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = checkpoint(texts.select("text", "label").distinct())
    row_hash = F.xxhash64("text", "label")
    sizes = (
        texts.select(row_hash.alias("lot"), F.octet_length("text"))
        .orderBy("lot")
        .limit(max_texts)
    )
    last_hash, skipped_hashes = 0, []
    for last_hash, size in sizes.collect():
        if size <= max_bytes:
            max_bytes -= size
        else:
            skipped_hashes.append(last_hash)
    is_skipped = F.array_contains(
        typed_literal(skipped_hashes, "array<long>"), row_hash
    )
    return texts.filter((row_hash <= last_hash) & ~is_skipped)


def calibrate_threshold(
    scores: np.ndarray,
    n_correct: np.ndarray,
    n_incorrect: np.ndarray,
    precision: float,
    floor: float = 0,
) -> float:
    """Return a score threshold at which holdout predictions meet the target ``precision``.

    A false positive costs ``precision`` and a false negative ``1 - precision``. The threshold is
    the midpoint of the score gap with the lowest total cost. ``floor`` is the scores' lower bound.
    """
    negated_scores, score_index = np.unique(-scores, return_inverse=True)
    gains = np.bincount(
        score_index, n_correct * (1 - precision) - n_incorrect * precision
    )
    n_accepted = np.argmax(np.append(0, np.cumsum(gains)))
    return float(
        np.concatenate([[1], -negated_scores, [floor]])[
            n_accepted : n_accepted + 2
        ].mean()
    )
