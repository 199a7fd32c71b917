"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A
merge updates three leaves, and each update propagates to the root in ``log2(width)`` steps.

Each word is padded with the ``GONE`` sentinel to a power of two greater than its length. Symbols
form a circular linked list, so the padding both precedes the first symbol and follows the last.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from cartlore.kernels.lists import spans
from cartlore.llm.kernels.text import to_list_array, lengths_to_offsets

GONE = -1
# Below this many words of the same width, a per-word loop is faster than the vectorized merge.
MIN_SIDE_BY_SIDE = 32


class MergeRules:
    """A vocabulary's merge rules ``(left id, right id, merged id)``, in ascending rank order."""

    def __init__(self, rules: np.ndarray):
        self.never = len(rules)
        self.merged = rules[:, 2].astype(np.int32)
        pair_keys = np.append(rules[:, 0] << 32 | rules[:, 1], np.iinfo(np.int64).max)
        self.ranks = np.argsort(pair_keys, kind="stable")
        self.pairs = pair_keys[self.ranks]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge each word in ``symbols``, delimited by ``offsets``, and return its token ids."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            has_width = widths == width
            indices = spans(offsets[:-1][has_width], lengths[has_width])
            is_symbol = np.arange(width) < lengths[has_width, None]
            words = np.full(is_symbol.shape, GONE)
            words[is_symbol] = symbols[indices]
            if len(words) < MIN_SIDE_BY_SIDE:
                words[:] = [self._merge_one(word) for word in words.tolist()]
            else:
                self._merge_side_by_side(words)
            symbols[indices] = words[is_symbol]
        is_token = symbols != GONE
        return to_list_array(
            symbols[is_token], np.diff(lengths_to_offsets(is_token)[offsets])
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.never
        )

    def _merge_side_by_side(self, words: np.ndarray) -> None:
        """Merge ``words`` in place, vectorized across rows with one segment tree per row."""
        n_words, width = words.shape
        positions = np.arange(width)
        symbols = words.reshape(-1)
        trees = np.empty((n_words, 2 * width), np.int64)
        trees[:, width:] = (
            self._ranks_of(words, np.roll(words, -1, axis=1)) * width + positions
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        trees = trees.reshape(-1)
        prev_pos = np.tile(np.roll(positions, 1), n_words)
        next_pos = np.tile(np.roll(positions, -1), n_words)

        def update_leaves(
            tree_start: np.ndarray, leaf: np.ndarray, rank: np.ndarray | int
        ) -> None:
            node, min_key = leaf + width, rank * width + leaf
            for _ in range(width.bit_length() - 1):
                trees[tree_start + node] = min_key
                node, min_key = node >> 1, np.minimum(
                    min_key, trees[tree_start + (node ^ 1)]
                )
            trees[tree_start + 1] = min_key

        base = np.arange(n_words) * width
        while len(base := base[trees[2 * base + 1] < self.never * width]):
            rank, left = np.divmod(trees[2 * base + 1], width)
            previous = prev_pos[base + left]
            right = next_pos[base + left]
            following = next_pos[base + right]
            symbols[base + left], symbols[base + right] = self.merged[rank], GONE
            next_pos[base + left], prev_pos[base + following] = following, left
            update_leaves(2 * base, right, self.never)
            for first, second in (previous, left), (left, following):
                update_leaves(
                    2 * base,
                    first,
                    self._ranks_of(symbols[base + first], symbols[base + second]),
                )

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def _merge_one(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        ranks = self._rank_by_pair
        no_merge_rank = self.never
        tree = [no_merge_rank * width] * (2 * width)
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]

        def update_leaf(leaf: int) -> None:
            min_key = (
                ranks.get(symbols[leaf] << 32 | symbols[next_pos[leaf]], no_merge_rank)
                * width
                + leaf
            )
            node = leaf + width
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for leaf in range(width):
            update_leaf(leaf)
        while tree[1] < no_merge_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged[rank]), GONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for leaf in right, left, prev_pos[left]:
                update_leaf(leaf)
        return symbols
