"""Hashed text features and a factorization machine trained on them (Rendle, ICDM 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlore.kernels.lists import flatten, factorize, parent_indices
from cartlore.llm.kernels.text import (
    OTHER,
    SPACE,
    to_list_array,
    lengths_to_offsets,
    split_words,
    sums_by_list,
    word_hashes,
)

# Word prefixes of these lengths are also terms, so inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 8)
TERM_BITS = 31
# Sum of a text's feature values when all its terms have zero strength. If it grew with text length,
# their factors would absorb the weight of an insult, which would then be missed among unseen words.
BACKGROUND_TOTAL = 2


def terms_of(vocabulary: np.ndarray | None, texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct terms as hashes, or as indices into a sorted ``vocabulary``.

    Words and stems have even hashes. One that repeats within a text also emits its hash plus one.
    """
    words = split_words(texts, [SPACE, OTHER])
    n_terms, terms = flatten(_words_to_terms(words.distinct).take(words.sequence))
    keys = np.sort(
        np.repeat(parent_indices(words.lengths), n_terms) << TERM_BITS
        | terms.to_numpy()
    )
    keys += np.diff(keys, prepend=-1) == 0
    keys = keys[np.diff(keys, prepend=-1) > 0]
    doc_idx = keys >> TERM_BITS
    term_ids = (keys & (1 << TERM_BITS) - 1).astype(np.int32)
    if vocabulary is not None:
        term_ids = _lookup_term_indices(vocabulary, term_ids)
    return to_list_array(
        term_ids[term_ids >= 0],
        np.bincount(doc_idx[term_ids >= 0], minlength=len(texts)),
    )


def filter_terms(examples: pa.ListArray, term_mask: np.ndarray) -> pa.ListArray:
    """Keep only the terms selected by the boolean ``term_mask`` in each example."""
    lengths, term_ids = flatten(examples)
    is_selected = term_mask[term_ids.to_numpy()]
    n_selected = np.diff(
        np.searchsorted(np.flatnonzero(is_selected), lengths_to_offsets(lengths))
    )
    return to_list_array(term_ids.filter(is_selected), n_selected)


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's vocabulary index, or -1 if it is out of vocabulary.

    Each distinct term is looked up once, in ascending order.
    """
    distinct, codes = factorize(pa.array(terms))
    indices = np.searchsorted(vocabulary, distinct.to_numpy()).astype(np.int32)
    in_vocab = indices < len(vocabulary)
    in_vocab[in_vocab.copy()] = (
        vocabulary[indices[in_vocab]] == distinct.to_numpy()[in_vocab]
    )
    return np.where(in_vocab, indices, -1)[codes]


def _words_to_terms(words: pa.Array) -> pa.ListArray:
    lengths = pc.utf8_length(words).to_numpy()
    has_term = lengths[:, None] > (0, *STEM_LENGTHS)
    hashes = np.zeros(has_term.shape, np.uint64)
    hashes[:, 0] = word_hashes(words)
    for column, length in enumerate(STEM_LENGTHS, 1):
        stems = pc.utf8_slice_codeunits(words.filter(has_term[:, column]), 0, length)
        hashes[has_term[:, column], column] = word_hashes(stems)
    terms = (hashes >> 64 - TERM_BITS).astype(np.int32) & ~1
    return to_list_array(terms[has_term], has_term.sum(axis=1))


@dataclass
class FactorizationMachine:
    """Models log odds as a bias, per-term weights and pairwise dot products of latent factors.

    The feature value of a present term is its entry in ``strengths``, from 0 to 1. Values are
    floored at an equal share of ``BACKGROUND_TOTAL``, so every term contributes without weak terms
    dominating long texts. ``factors`` has one column per term.
    """

    vocabulary: np.ndarray
    strengths: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text."""
        return pa.array(self.predict(terms_of(self.vocabulary, texts)))

    def predict(self, examples: pa.ListArray) -> np.ndarray:
        """Predict the probability of label 1 for each list of vocabulary indices."""
        return self._forward(examples)[0]

    def fit(
        self, examples: pa.ListArray, labels: np.ndarray, n_steps: int, penalty: float
    ) -> None:
        """Minimize log loss plus ``penalty / 2`` times the squared L2 norm, using AdaGrad.

        A term's penalty is split across its texts, so a step updates only the terms in its batch.
        """
        rng = np.random.default_rng(0)
        learning_rate = 0.5
        batch_size = min(len(labels), 256)
        doc_freq = np.zeros(len(self.weights))
        np.add.at(doc_freq, examples.flatten().to_numpy(), 1.0)
        local_id_by_term = np.zeros(len(self.weights), np.intp)
        bias_accum = 1.0
        weight_accum = np.full_like(self.weights, 0.01)
        factor_accum = np.ones_like(self.factors)
        for _ in range(n_steps):
            batch = rng.choice(len(labels), batch_size, replace=False)
            predicted, lengths, term_ids, values, cross_sums = self._forward(
                examples.take(batch)
            )
            errors = predicted - labels[batch]
            grads = errors.repeat(lengths) * values
            is_active = np.zeros(len(local_id_by_term), bool)
            is_active[term_ids] = True
            active_ids = np.flatnonzero(is_active)
            local_id_by_term[active_ids] = np.arange(len(active_ids))
            local_ids = local_id_by_term.take(term_ids)
            decay = penalty * np.bincount(local_ids) / doc_freq[active_ids]
            bias_accum += errors.sum() ** 2
            self.bias -= learning_rate * errors.sum() / bias_accum**0.5
            _adagrad_step(
                self.weights,
                weight_accum,
                active_ids,
                np.bincount(local_ids, grads),
                decay,
                learning_rate,
            )
            for factor, accum, cross_sum in zip(self.factors, factor_accum, cross_sums):
                _adagrad_step(
                    factor,
                    accum,
                    active_ids,
                    np.bincount(local_ids, grads * cross_sum),
                    decay,
                    learning_rate / 5,
                )

    def _forward(self, examples: pa.ListArray) -> tuple:
        """Run the forward pass.

        Returns each text's probability and term count, then each present term's index, feature
        value and cross sums (the value-weighted factors of the other terms in its text, summed).
        """
        lengths, term_ids = flatten(examples)
        term_ids = term_ids.to_numpy().astype(np.intp)
        min_values = (BACKGROUND_TOTAL / lengths.clip(BACKGROUND_TOTAL)).astype(
            np.float32
        )
        values = np.maximum(self.strengths.take(term_ids), min_values.repeat(lengths))
        effects = self.weights.take(term_ids) * values
        cross_sums = []
        for factor in self.factors:
            weighted = factor.take(term_ids) * values
            cross_sums.append(
                sums_by_list(weighted, lengths).repeat(lengths) - weighted
            )
            effects += weighted * cross_sums[-1] / 2
        log_odds = self.bias + sums_by_list(effects, lengths).astype(float)
        return (1 + np.tanh(log_odds / 2)) / 2, lengths, term_ids, values, cross_sums


def _adagrad_step(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    loss_gradient: np.ndarray,
    decay: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one in-place AdaGrad update to the parameters at ``indices``."""
    current = parameters.take(indices)
    gradient = (loss_gradient + decay * current).astype(np.float32)
    accumulator[indices] = sum_squares = accumulator.take(indices) + gradient**2
    parameters[indices] = current - learning_rate * gradient / np.sqrt(sum_squares)
