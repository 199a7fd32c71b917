"""Scores for the association of terms and term pairs with a label, on the chi-squared scale."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import flatten, slice_by_budget, spans
from cartlore.llm.kernels.factorization import filter_terms
from cartlore.llm.kernels.text import CHUNK_SIZE, lengths_to_offsets


def score_terms(examples: pa.ListArray, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Return the G statistic for terms positively associated with label 1, and 0 for the rest."""
    doc_freq, pos_freq = _sums_by_term(
        examples, np.stack([np.ones(len(labels)), labels]), n_terms
    )
    n_docs, n_pos = len(labels), labels.sum()
    split_ll = _log_likelihood(pos_freq, doc_freq) + _log_likelihood(
        n_pos - pos_freq, n_docs - doc_freq
    )
    return (
        2
        * (split_ll - _log_likelihood(n_pos, n_docs))
        * (pos_freq * n_docs > doc_freq * n_pos)
    )


def score_term_interactions(
    examples: pa.ListArray,
    labels: np.ndarray,
    predicted: np.ndarray,
    n_terms: int,
    penalty: float,
) -> np.ndarray:
    """Score how well each term explains the residuals of ``predicted``, alone or in its best pair.

    A pair is scored on what neither term explains alone, minus a multiple-comparison ``penalty``.
    All pairs are evaluated, except for terms whose score upper bound cannot exceed the penalty.
    """
    residuals = labels - predicted
    doc_var = np.maximum(predicted * (1 - predicted), residuals**2).clip(1e-12)
    term_sum, term_var = _sums_by_term(
        examples, np.stack([residuals, doc_var]), n_terms
    )
    scores = term_sum**2 / (term_var + 1)
    is_candidate = np.zeros(n_terms, bool)
    for one_sided in residuals.clip(0), (-residuals).clip(0):
        values = np.stack(
            [one_sided, one_sided**2 / doc_var, doc_var * (one_sided > 0)]
        )
        side_sum, upper_bound, side_var = _sums_by_term(examples, values, n_terms)
        is_candidate |= (
            np.minimum(side_sum**2, upper_bound * side_var / (side_var + 1)) > penalty
        )
    terms = np.flatnonzero(is_candidate)[
        np.argsort(-term_var[is_candidate], kind="stable")
    ]
    effects = term_sum[terms] / term_var[terms]
    best_scores = np.zeros(len(terms))
    pairs = _sums_by_pair(
        filter_terms(examples, is_candidate), np.stack([residuals, doc_var]), terms
    )
    for rank, (pair_sum, pair_var) in enumerate(pairs):
        partners = np.flatnonzero(pair_sum**2 > penalty * (pair_var + 1))
        pair_sum, pair_var = pair_sum[partners], pair_var[partners]
        unexplained = [
            (pair_sum - effect * pair_var) ** 2
            for effect in (0, effects[rank], effects[partners])
        ]
        pair_scores = np.minimum.reduce(unexplained) / (pair_var + 1)
        best_scores[partners] = np.maximum(best_scores[partners], pair_scores)
        best_scores[rank] = pair_scores.max(initial=0)
    scores[terms] = np.maximum(scores[terms], best_scores - penalty)
    return scores


def _sums_by_pair(
    examples: pa.ListArray, values: np.ndarray, terms: np.ndarray
) -> Iterator[np.ndarray]:
    """For each term, sum ``values`` over the texts where it co-occurs with each earlier term."""
    rank_by_term = np.zeros(terms.max(initial=0) + 1, np.int32)
    rank_by_term[terms] = np.arange(len(terms))
    ranks = rank_by_term[examples.flatten().to_numpy()]
    doc_offsets = lengths_to_offsets(examples.value_lengths().to_numpy())
    for start, stop in pairwise(doc_offsets):
        ranks[start:stop].sort()
    posting_offsets = lengths_to_offsets(np.bincount(ranks, minlength=len(terms)))
    postings = ranks.argsort()
    for rank, (term_start, term_stop) in enumerate(pairwise(posting_offsets)):
        doc_idx = (
            np.searchsorted(doc_offsets, postings[term_start:term_stop], side="right")
            - 1
        )
        lengths = postings[term_start:term_stop] - doc_offsets[doc_idx]
        sums = np.zeros((len(values), rank))
        for chunk in slice_by_budget(lengths, CHUNK_SIZE):
            earlier = ranks.take(
                spans(doc_offsets[doc_idx[chunk]], lengths[chunk])
            ).astype(np.intp)
            for row, weights in zip(sums, values[:, doc_idx[chunk]]):
                row += np.bincount(earlier, weights.repeat(lengths[chunk]), rank)
        yield sums


def _sums_by_term(
    examples: pa.ListArray, values: np.ndarray, n_terms: int
) -> np.ndarray:
    """Sum each row of ``values`` (one column per text) over the texts containing each term."""
    sums = np.zeros((len(values), n_terms))
    for chunk in slice_by_budget(examples.value_lengths().to_numpy(), CHUNK_SIZE):
        lengths, term_ids = flatten(examples[chunk])
        term_ids = term_ids.to_numpy().astype(np.intp)
        for row, weights in zip(sums, values[:, chunk]):
            row += np.bincount(term_ids, np.repeat(weights, lengths), n_terms)
    return sums


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    return sum(
        k * np.log(np.maximum(k, 1) / np.maximum(trials, 1))
        for k in (successes, trials - successes)
    )
