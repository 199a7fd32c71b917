"""A blocked Bloom filter that detects hashes that may have been inserted more than once.

A hash sets one bit in each byte of one 64-bit word. Each word tracks the bits set at least once
(``seen``) and more than once (``again``). All bits of a duplicate hash are in ``again``, so there
are no false negatives. Storage is sparse, and each task holds only some slices of the filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import coalesce_batches, positions_within_group, whole
from cartlore.llm.kernels.text import to_binary_array, to_byte_buffer

BITS_PER_HASH = 8
# Number of words per filter slice, and maximum number of hashes inserted per batch.
SLICE_WORDS, STEP_HASHES = 1 << 17, 1 << 20
FILTER_WORD_DTYPE = np.dtype([("number", "<i8"), ("seen", "<u8"), ("again", "<u8")])


def digests_of(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each text's bytes after ASCII lowercasing."""
    return pa.array(
        [hashlib.sha256(raw.lower()).digest() for raw in texts.tolist()], pa.binary()
    )


def compute_probes(digests: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's word index and bit mask, each derived from eight digest bytes."""
    data = to_byte_buffer(digests)[0].reshape(len(digests), -1)
    index_hashes = data[:, :8].flatten().view("<i8")
    mask_bytes = data[:, 8:16].flatten()
    return index_hashes % n_words, (1 << mask_bytes % 8).view("<u8")


def build_partial_filter(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial filter for one task's hashes as ``[slice, words]`` rows."""
    for digests in coalesce_batches(batches, len, STEP_HASHES):
        words = np.zeros(len(digests), FILTER_WORD_DTYPE)
        words["number"], words["seen"] = compute_probes(whole(digests[0]), n_words)
        words = _merge_filter_words(words)
        slices, starts = np.unique(words["number"] // SLICE_WORDS, return_index=True)
        packed = to_binary_array(
            words.view(np.uint8),
            np.append(starts, len(words)) * FILTER_WORD_DTYPE.itemsize,
        )
        yield pa.record_batch({"slice": slices, "words": packed.cast(pa.binary())})


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial filters for one slice.

    Yields ``[number, again]`` for the words with enough bits set to contain a duplicate hash.
    """
    words = np.zeros(0, FILTER_WORD_DTYPE)
    for batch in batches:
        words = _merge_filter_words(
            np.concatenate(
                [words, to_byte_buffer(batch["words"])[0].view(FILTER_WORD_DTYPE)]
            )
        )
    words = words[np.bitwise_count(words["again"]) >= BITS_PER_HASH]
    yield pa.record_batch(
        {"number": words["number"], "again": words["again"].astype(np.int64)}
    )


def may_repeat(folded: np.ndarray, n_words: int, digests: pa.Array) -> pa.Array:
    """Flag possible duplicates by probing ``folded``, the ``again`` bits in fewer words."""
    word_indices, masks = compute_probes(digests, n_words)
    return pa.array(folded[word_indices % len(folded)] & masks == masks)


def _merge_filter_words(words: np.ndarray) -> np.ndarray:
    """Sort words by index and merge them pairwise until each index appears once."""
    words = words[np.argsort(words["number"])]
    while len(right := np.flatnonzero(positions_within_group(words["number"]) % 2)):
        seen_bits = words["seen"]
        duplicate_bits = words["again"]
        duplicate_bits[right - 1] |= duplicate_bits[right] | (
            seen_bits[right - 1] & seen_bits[right]
        )
        seen_bits[right - 1] |= seen_bits[right]
        words = np.delete(words, right)
    return words
