"""Softmax classifier over the mean embedding of hashed subwords (Joulin et al., EACL 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlore.kernels.lists import flatten, spans, start_offsets
from cartlore.llm.kernels.text import (
    NUMBER,
    OTHER,
    SPACE,
    to_list_array,
    code_points,
    to_byte_buffer,
    split_words,
    sums_by_list,
)

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
SEPARATORS = (SPACE, NUMBER, OTHER)


def hash_subwords(words: pa.Array) -> pa.ListArray:
    """Add boundary markers to each word and hash its character n-grams into buckets."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(marked).to_numpy().astype(np.int64)
    chars = np.append(
        code_points(to_byte_buffer(marked)[0]), np.zeros(MAX_SUBWORD_LENGTH, np.uint32)
    )
    hashes = np.zeros(lengths.sum(), np.uint32)
    buckets = np.empty((len(hashes), MAX_SUBWORD_LENGTH), np.int32)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + chars[offset : offset + len(hashes)]
        ) * 0x9E3779B1
        buckets[:, offset] = hashes >> 32 - BUCKET_BITS
    is_valid = np.arange(MAX_SUBWORD_LENGTH) < -spans(-lengths, lengths)[:, None]
    is_valid[start_offsets(lengths), 0] = is_valid[np.cumsum(lengths) - 1, 0] = False
    counts = (lengths[:, None] - np.arange(MAX_SUBWORD_LENGTH)).clip(0).sum(axis=1) - 2
    return to_list_array(buckets[is_valid], counts)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class PassageSampler:
    """Samples passages of 1 to 64 words from labelled texts, balanced across languages."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.words = split_words(texts, SEPARATORS)
        self.labels = labels
        self.subwords, self.starts = hash_subwords(self.words.distinct), start_offsets(
            self.words.lengths
        )
        self.chances = np.cumsum(1 / np.bincount(labels)[labels])
        self.random = np.random.default_rng(0)

    def draw(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample ``n`` passages and return their labels, subword counts and flattened buckets."""
        text_idx = np.searchsorted(
            self.chances, self.random.uniform(0, self.chances[-1], n)
        )
        text_lengths = self.words.lengths[text_idx]
        n_words = np.minimum(text_lengths, 2 ** self.random.uniform(0, 6, n)).astype(
            np.int64
        )
        starts = self.starts[text_idx] + self.random.integers(
            text_lengths - n_words + 1
        )
        counts, buckets = flatten(
            self.subwords.take(self.words.sequence[spans(starts, n_words)])
        )
        return self.labels[text_idx], sums_by_list(counts, n_words), buckets.to_numpy()


@dataclass
class SubwordClassifier:
    """Linear classifier: ``embeddings`` is dimensions x buckets, ``output`` dimensions x languages.

    Buckets unseen in training stay zero, so an unknown script gets uniform probabilities.
    Calibration scales the logits of a text with n subwords by ``sharpness * n / (n + doubt)``, where
    ``sharpness`` is an inverse temperature and ``doubt`` is a smoothing pseudo-count.
    """

    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0

    def fit(
        self, sampler: PassageSampler, n_steps: int, rate: float, batch_size: int = 32
    ) -> None:
        """Minimize log loss with SGD, decaying the learning rate linearly to zero."""
        for learning_rate in np.linspace(rate, 0, n_steps, endpoint=False):
            labels, counts, buckets = sampler.draw(batch_size)
            hidden = self._summed(buckets, counts) / counts.clip(1)[:, None]
            errors = softmax(hidden @ self.output)
            errors[np.arange(batch_size), labels] -= 1
            updates = (learning_rate * self.output @ errors.T / counts.clip(1)).astype(
                np.float32
            )
            self.output -= learning_rate * hidden.T @ errors / batch_size
            for weights, update in zip(self.embeddings, updates):
                np.subtract.at(weights, buckets, np.repeat(update, counts))

    def calibrate(
        self, sampler: PassageSampler, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit temperature scaling on ``n`` passages; return confidences and a correctness mask."""
        labels, counts, buckets = sampler.draw(n)
        logit_sums = self._summed(buckets, counts) @ self.output

        def compute_log_loss(params: tuple[float, float]) -> float:
            self.sharpness, self.doubt = params
            return -np.log(
                self._probabilities(logit_sums, counts)[np.arange(n), labels] + 1e-9
            ).sum()

        param_grid = [(2 ** (a / 2), 2.0**b) for a in range(-4, 7) for b in range(9)]
        self.sharpness, self.doubt = min(param_grid, key=compute_log_loss)
        probabilities = self._probabilities(logit_sums, counts)
        return probabilities.max(axis=1), probabilities.argmax(axis=1) == labels

    def folded(self) -> SubwordClassifier:
        """Return an equivalent model, fusing the output layer into the embeddings if smaller."""
        n_dimensions, n_languages = self.output.shape
        if n_dimensions <= n_languages:
            return self
        logits = (self.output.T @ self.embeddings).astype(np.float32)
        return SubwordClassifier(
            logits, np.eye(n_languages), self.sharpness, self.doubt
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities for each text, embedding each distinct word only once."""
        words = split_words(texts, SEPARATORS)
        counts, buckets = flatten(hash_subwords(words.distinct))
        word_sums = np.column_stack(
            [self._summed(buckets.to_numpy(), counts), counts]
        ).T
        text_sums = [
            sums_by_list(values.take(words.sequence), words.lengths)
            for values in word_sums
        ]
        return self._probabilities(
            np.column_stack(text_sums[:-1]) @ self.output, text_sums[-1]
        )

    def _summed(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        buckets = buckets.astype(np.intp)
        return np.column_stack(
            [sums_by_list(row.take(buckets), counts) for row in self.embeddings]
        )

    def _probabilities(self, logit_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(logit_sums * (self.sharpness / (counts + self.doubt))[:, None])
