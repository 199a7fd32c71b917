"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors. The dot product of two terms' factors
models their interaction. This lets the model learn that an insult is toxic alongside a mention of
a group but harmless alongside a mention of a printer, which a linear model cannot express.

The vocabulary covers every term in a bounded sample of labelled texts. Each term is regularized
according to its statistical evidence, alone or paired with another term. The fitted model is
serialized with the tasks, which score full texts within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.lists import whole
from cartlore.llm.columns import make_chunked_udf, sanitize_text
from cartlore.llm.kernels.evidence import score_term_interactions, score_terms
from cartlore.llm.kernels.factorization import (
    FactorizationMachine,
    filter_terms,
    terms_of,
)
from cartlore.llm.training import sample_labelled_documents

# Minimum G statistic for a term to count as strongly toxic (p = 1/50,000).
STRONG_EVIDENCE_THRESHOLD = 18.2
# Terms with a G statistic below this value (p = 1/200) are heavily regularized.
WEAK_EVIDENCE_THRESHOLD = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses the bias."""
        return make_chunked_udf(self.machine, "double")(sanitize_text(text))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score() < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 256 << 20,
    n_factors: int = 4,
    n_steps: int = 600,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``[doc_id, toxic]``).

    Training uses every term in a sample capped at ``max_texts`` texts and ``max_bytes`` bytes.
    If there are no labelled texts, all scores are 0.1.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = sample_labelled_documents(docs, labels, max_texts, max_bytes)
    hashes = make_chunked_udf(partial(terms_of, None), "array<int>")("text")
    distinct_terms = sample.select(F.explode(hashes).alias("term")).distinct()
    vocabulary = np.sort(distinct_terms.toArrow()["term"].to_numpy())
    terms = make_chunked_udf(partial(terms_of, vocabulary), "array<int>")("text").alias(
        "terms"
    )
    examples = sample.select(terms, "label", F.xxhash64("text", "label").alias("lot"))
    examples = examples.toArrow().sort_by("lot")
    terms = whole(examples["terms"])
    targets = examples["label"].to_numpy()
    return ToxicityModel(
        _fit_factorization_machine(
            vocabulary, terms, targets, n_factors, n_steps, penalty
        )
    )


def _fit_factorization_machine(
    vocabulary: np.ndarray,
    examples: pa.ListArray,
    labels: np.ndarray,
    n_factors: int,
    n_steps: int,
    penalty: float,
) -> FactorizationMachine:
    """Fit strongly toxic terms, find interactions that explain the residuals, then fit all terms.

    Gradient descent alone cannot isolate a term pair among the hundreds of other terms in a text.
    """
    n_terms, n_toxic = len(vocabulary), labels.sum()
    model = FactorizationMachine(
        vocabulary,
        strengths=np.ones(n_terms, np.float32),
        bias=math.log((n_toxic + 0.1) / (len(labels) - n_toxic + 0.9)),
        weights=np.zeros(n_terms, np.float32),
        factors=np.zeros((n_factors, n_terms), np.float32),
    )
    if 0 < n_toxic < len(labels):
        term_scores = score_terms(examples, labels, n_terms)
        strong_terms = filter_terms(examples, term_scores >= STRONG_EVIDENCE_THRESHOLD)
        model.fit(strong_terms, labels, n_steps, penalty)
        interaction_scores = score_term_interactions(
            examples,
            labels,
            model.predict(strong_terms),
            n_terms,
            STRONG_EVIDENCE_THRESHOLD,
        )
        model.strengths[:] = _evidence_to_strengths(
            np.maximum(term_scores, interaction_scores)
        )
        model.factors[:] = np.random.default_rng(0).normal(0, 0.01, model.factors.shape)
        model.fit(examples, labels, n_steps, penalty)
    return model


def _evidence_to_strengths(evidence: np.ndarray) -> np.ndarray:
    """Map evidence to strengths in [0, 1], suppressing weak evidence that is often just noise."""
    return (evidence / STRONG_EVIDENCE_THRESHOLD).clip(0, 1) * (
        evidence / WEAK_EVIDENCE_THRESHOLD
    ).clip(0, 1) ** 6
