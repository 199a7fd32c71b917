"""Subset matching and support counting of broadcast patterns over batches of baskets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from cartlore.kernels.bitmaps import CHUNK_WORDS, WeightedBitmaps
from cartlore.kernels.lists import (
    flatten,
    parent_indices,
    group_row_indices,
    spans,
    start_offsets,
)

# Maximum size in bits of the item bitmaps for one chunk of a batch (64 MB).
PIECE_BITS = 1 << 29


class EncodedChunk(NamedTuple):
    """A chunk's batch row indices (``members``) and its contents as (chunk row, item id) pairs."""

    members: np.ndarray
    rows: np.ndarray
    items: np.ndarray


class PatternIndex:
    """An index of itemsets whose items, followed by any ``other_items``, get 0-based ids.

    Each pattern is indexed by its pivot, the item that occurs in the fewest patterns. A chunk only
    looks up patterns whose pivot it contains, so it avoids scanning the full pattern list.

    Only items present in a chunk get a bitmap. Their *slots* are 1-based bitmap indices; all other
    items map to slot 0, whose bitmap is always empty.
    """

    def __init__(self, patterns: pa.ChunkedArray, other_items: Sequence[pa.Array] = ()):
        self.lengths, flat_items = flatten(patterns)
        self.starts = start_offsets(self.lengths)
        values = pa.concat_arrays(
            [flat_items, *(other.cast(flat_items.type) for other in other_items)]
        )
        self.items, self.vocabulary = pd.factorize(values.to_pandas())

        items = self.items[: len(flat_items)]
        n_items = max(1, len(self.vocabulary))
        freq_item_keys = np.bincount(items)[items] * n_items + items
        non_empty = np.flatnonzero(self.lengths)
        pivots = np.minimum.reduceat(freq_item_keys, self.starts[non_empty]) % n_items
        self._filed = non_empty[np.argsort(pivots)]
        self._n_filed = np.bincount(pivots, minlength=n_items)
        self._first_filed = start_offsets(self._n_filed)

    def pieces(
        self, baskets: pa.Array, row_indices: np.ndarray
    ) -> Iterator[EncodedChunk]:
        """Encode the given rows of a list column in chunks whose bitmaps fit in memory."""
        lengths, values = flatten(baskets.take(row_indices))
        encoded = values.dictionary_encode()
        vocab_ids = pa.array(
            self.vocabulary.get_indexer(encoded.dictionary.to_pandas())
        )
        items = vocab_ids.take(encoded.indices).fill_null(-1).to_numpy()
        rows = parent_indices(lengths)[items >= 0]
        items = items[items >= 0]
        step = max(64, PIECE_BITS // max(1, len(vocab_ids)))
        for start in range(0, len(row_indices), step):
            span = slice(*np.searchsorted(rows, [start, start + step]))
            yield EncodedChunk(
                row_indices[start : start + step], rows[span] - start, items[span]
            )

    def within(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted ids of the non-empty patterns using only ``items``, and each item's slot."""
        present = pd.unique(items)
        slots = np.zeros(len(self.vocabulary), dtype=np.int32)
        slots[present] = np.arange(1, len(present) + 1)
        candidates = np.sort(
            self._filed[spans(self._first_filed[present], self._n_filed[present])]
        )
        item_slots = slots[
            self.items[spans(self.starts[candidates], self.lengths[candidates])]
        ]
        return (
            candidates[
                np.minimum.reduceat(item_slots, start_offsets(self.lengths[candidates]))
                > 0
            ],
            slots,
        )

    def holders(
        self, pattern_ids: np.ndarray, slots: np.ndarray, bitmaps: np.ndarray
    ) -> np.ndarray:
        """Return, for each given pattern, a bitmap of the rows that contain all its items."""
        longest_first = np.argsort(-self.lengths[pattern_ids])
        starts = self.starts[pattern_ids[longest_first]]
        lengths = self.lengths[pattern_ids[longest_first]]
        result = bitmaps.take(slots[self.items[starts]], axis=0)
        for position in range(1, lengths[0]):
            active_starts = starts[: np.count_nonzero(lengths > position)]
            result[: len(active_starts)] &= bitmaps.take(
                slots[self.items[active_starts + position]], axis=0
            )
        return result.take(np.argsort(longest_first), axis=0)


class SupportAccumulator(PatternIndex):
    """Accumulates the weighted support count of each itemset across chunks of baskets."""

    def __init__(self, itemsets: pa.Table):
        super().__init__(itemsets["items"])
        self._itemsets = itemsets
        self._freq = np.zeros(len(itemsets), dtype=np.int64)
        self._empty = np.flatnonzero(self.lengths == 0)

    def add(self, chunk: EncodedChunk, weights: np.ndarray) -> None:
        """Update the support counts with a chunk of weighted baskets."""
        candidates, slots = self.within(chunk.items)
        index = WeightedBitmaps(chunk.rows, slots[chunk.items], weights)
        self._freq[self._empty] += weights.sum()
        step = max(1, CHUNK_WORDS // index.bitmaps.shape[1])
        for start in range(0, len(candidates), step):
            pattern_ids = candidates[start : start + step]
            self._freq[pattern_ids] += index.weigh(
                self.holders(pattern_ids, slots, index.bitmaps)
            )

    def counts(self) -> list[pa.RecordBatch]:
        """Return the itemsets with nonzero support, along with their ``freq``."""
        counted = self._itemsets.append_column("freq", pa.array(self._freq))
        return counted.filter(pa.array(self._freq > 0)).to_batches()


def make_support_counter(itemsets: Broadcast, by: Sequence[str]) -> Callable:
    """Build the partition function that computes partial support counts.

    Maps ``[*by, items, weight]`` to ``[*by, items, freq]``.
    """

    def count_support(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = itemsets.value
        accumulators = {
            key: SupportAccumulator(table.take(rows))
            for key, rows in group_row_indices(table, by)
        }
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for key, group_rows in group_row_indices(batch, by):
                if key not in accumulators:
                    continue
                for chunk in accumulators[key].pieces(batch["items"], group_rows):
                    accumulators[key].add(chunk, weights[chunk.members])
        for accumulator in accumulators.values():
            yield from accumulator.counts()

    return count_support
