"""MinHash LSH bands and exact Jaccard similarity over word shingles (n-grams)."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import (
    parent_indices,
    spans,
    start_offsets,
    matrix_to_list_array,
    whole,
)
from cartlore.llm.kernels.links import LinkAccumulator
from cartlore.llm.kernels.text import (
    SPACE,
    splitmix64_finalize,
    split_words,
    word_hashes,
)

# Maximum number of cells of the text-by-shingle matrix to materialize at once.
MATRIX_CELLS = 1 << 22


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text shingle counts and flattened 64-bit hashes. Short texts get one shingle."""
    words = split_words(texts, [SPACE])
    padded_lengths = np.maximum(words.lengths, n_words)
    padded = np.zeros(padded_lengths.sum() + n_words, np.uint64)
    padded[spans(start_offsets(padded_lengths), words.lengths)] = word_hashes(
        words.distinct
    )[words.sequence]
    hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for offset in range(n_words):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[offset : offset + len(hashes)]
    counts = padded_lengths - n_words + 1
    return counts, splitmix64_finalize(
        hashes[spans(start_offsets(padded_lengths), counts)]
    )


def sign(n_words: int, n_bands: int, n_rows: int, texts: pa.Array) -> pa.StructArray:
    """Compute each text's shingle digest (``node``) and MinHash band hashes (``bands``)."""
    counts, hashes = hash_shingles(texts, n_words)
    starts = start_offsets(counts)
    hashes32 = (hashes >> 32).astype(np.uint32)
    multipliers = np.random.RandomState(0).randint(
        1 << 32, size=(n_bands, n_rows), dtype=np.uint32
    )
    bands = np.empty((len(texts), n_bands), np.uint64)
    for band_idx, band_multipliers in enumerate(multipliers | 1):
        band = np.full(len(texts), band_idx + 1, np.uint64)
        for multiplier in band_multipliers:
            band = splitmix64_finalize(band) + np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        bands[:, band_idx] = band
    digests = [
        hashlib.sha256(text_hashes).digest()[:16]
        for text_hashes in np.split(hashes, starts[1:])
    ]
    columns = [pa.array(digests), matrix_to_list_array(bands.view(np.int64))]
    return pa.StructArray.from_arrays(columns, ["node", "bands"])


def verify(
    n_words: int, threshold: float, tile: pa.Table, left: slice, right: slice
) -> pa.Table:
    """Count links between two row ranges of a tile, using exact Jaccard similarity of shingles."""
    _, shingle_idx, text_idx = _shingle_sets(whole(tile["text"]), n_words)
    set_sizes = np.bincount(text_idx)
    n_shared = _count_shared_shingles(shingle_idx, text_idx, left, right)
    is_similar = (
        n_shared / (set_sizes[left, None] + set_sizes[right] - n_shared) >= threshold
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if left == right else is_similar
    )
    accumulator = LinkAccumulator(tile)
    accumulator.add(left.start + left_idx, right.start + right_idx)
    return accumulator.summary()


def near_centre(n_words: int, threshold: float, block: pa.Table) -> pa.Table:
    """Return ``[node, copies, centre]`` for texts similar to all others with the same ``centre``.

    ``centre`` is a digest of the c shingles found in a majority of the block's texts. Two texts
    with a total of m missing and e extra shingles have Jaccard similarity of at least
    (c - m) / (c + e). It is thus sufficient that each meets the threshold with its m and e doubled.
    """
    hashes, shingle_idx, text_idx = _shingle_sets(whole(block["text"]), n_words)
    in_centre = 2 * np.bincount(shingle_idx) > len(block)
    centre_size = in_centre.sum()
    n_shared = np.bincount(text_idx, in_centre[shingle_idx])
    n_missing = centre_size - n_shared
    n_extra = np.bincount(text_idx) - n_shared
    is_near = (centre_size - 2 * n_missing) / (centre_size + 2 * n_extra) >= threshold
    near_nodes = block.select(["node", "copies"]).filter(is_near)
    centre_digest = hashlib.sha256(hashes[in_centre]).digest()[:16]
    return near_nodes.append_column("centre", pa.repeat(centre_digest, len(near_nodes)))


def _shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the distinct (shingle index, text index) pairs."""
    counts, hashes = hash_shingles(texts, n_words)
    hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    pair_keys = np.sort(shingle_idx * len(texts) + parent_indices(counts))
    return hashes, *np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts))


def _count_shared_shingles(
    shingle: np.ndarray, text: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count shared shingles per left/right pair of distinct texts. ``shingle`` must be sorted."""
    is_shared = np.bincount(shingle) > 1
    column = (np.cumsum(is_shared) - 1)[shingle][is_shared[shingle]]
    text = text[is_shared[shingle]]
    n_shared = np.zeros((left.stop - left.start, right.stop - right.start))
    chunk_width = max(1, min(is_shared.sum(), MATRIX_CELLS // right.stop))
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_width]))
        incidence = np.zeros((right.stop, chunk_width), np.float32)
        incidence[text[chunk], column[chunk] - start] = 1
        n_shared += incidence[left] @ incidence[right].T
    return n_shared
