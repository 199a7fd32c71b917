"""Item bitmaps with one bit per basket, so a single bitwise AND tests 64 baskets."""

from __future__ import annotations

import numpy as np

from cartlore.kernels.lists import start_offsets

# Number of 64-bit words per vectorized step; small enough to stay in the CPU cache.
CHUNK_WORDS = 1 << 16


def pack_bitmaps(
    baskets: np.ndarray, items: np.ndarray, n_baskets: int, n_items: int
) -> np.ndarray:
    """Build one bitmap per item from (basket index, item index) pairs."""
    n_words = (n_baskets + 63) // 64
    words = np.zeros(n_items * n_words, dtype=np.uint64)
    bit_masks = np.uint64(1) << (baskets & 63).astype(np.uint64)
    np.bitwise_or.at(
        words, items.astype(np.int64) * n_words + (baskets >> 6), bit_masks
    )
    return words.reshape(n_items, n_words)


def unpack_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and basket index of every set bit, in bitmap order."""
    bitmap_idx, word_idx = np.divmod(np.flatnonzero(bitmaps != 0), bitmaps.shape[1])
    bit_idx = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[bit_idx >> 6], word_idx[bit_idx >> 6] * 64 + (bit_idx & 63)


class WeightedBitmaps:
    """Item bitmaps over baskets with positive integer weights.

    Each bitmap has one section per bit plane of the weights, and a basket appears in the section
    of every bit set in its weight. A weighted count then reduces to one popcount per section.
    """

    def __init__(self, baskets: np.ndarray, items: np.ndarray, weights: np.ndarray):
        n_items = items.max(initial=0) + 1
        used_bits = int(np.bitwise_or.reduce(weights))
        self._digits = np.array([1 << n for n in range(63) if used_bits >> n & 1])
        sections = []
        for bit_value in self._digits:
            has_bit = weights & bit_value > 0
            positions = np.cumsum(has_bit) - 1
            mask = has_bit[baskets]
            sections.append(
                pack_bitmaps(
                    positions[baskets[mask]], items[mask], has_bit.sum(), n_items
                )
            )
        self._section_starts = start_offsets(
            np.array([section.shape[1] for section in sections])
        )
        self.bitmaps = np.hstack(sections)

    def weigh(self, bitmaps: np.ndarray) -> np.ndarray:
        """Return the total basket weight for each given intersection of the item bitmaps."""
        popcounts = np.bitwise_count(bitmaps)
        return (
            np.add.reduceat(popcounts, self._section_starts, axis=1, dtype=np.uint32)
            @ self._digits
        )
