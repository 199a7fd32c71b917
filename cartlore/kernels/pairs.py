"""Item co-occurrence counting over bounded chunks of baskets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartlore.kernels import lists

# Number of co-occurrences counted per step.
CHUNK_VALUES = 1 << 17


class PairCounts(NamedTuple):
    """Co-occurrence counts of integer-encoded items. A self-pair holds the item's own count."""

    item: np.ndarray
    other: np.ndarray
    freq: np.ndarray

    def take(self, indexer: np.ndarray) -> PairCounts:
        """Select pairs by boolean mask or index array."""
        return PairCounts(*(column[indexer] for column in self))

    def frequent(self, min_count: int, min_share: float) -> PairCounts:
        """Return non-self pairs that meet both thresholds. Pairs must be sorted by ``item``."""
        self_pairs = self.take(self.item == self.other)
        pairs = self.take(self.freq >= min_count)
        threshold = np.floor(
            min_share * self_pairs.freq[np.searchsorted(self_pairs.item, pairs.item)]
        )
        return pairs.take((pairs.item != pairs.other) & (pairs.freq >= threshold))

    def best(self, top_k: int | None) -> PairCounts:
        """Return each item's ``top_k`` most frequent pairs, breaking ties by smaller ``other``."""
        if top_k is None:
            return self
        order = np.lexsort((self.other, -self.freq, self.item))
        return self.take(order[lists.positions_within_group(self.item[order]) < top_k])


def count_anchor_pairs(
    items: np.ndarray,
    basket_sizes: np.ndarray,
    anchors: np.ndarray,
    baskets: np.ndarray,
) -> Iterator[PairCounts]:
    """Yield sorted (anchor, item) co-occurrence counts, never splitting an anchor across chunks.

    ``items`` holds the flattened baskets, with lengths ``basket_sizes``. ``baskets`` gives the
    basket index of each anchor occurrence.
    """
    anchor_order = np.argsort(anchors)
    n_items = int(items.max(initial=0)) + 1
    anchors = anchors[anchor_order].astype(np.int64)
    baskets = baskets[anchor_order]
    starts = lists.start_offsets(basket_sizes)[baskets]
    basket_sizes = basket_sizes[baskets]
    for chunk in lists.slice_by_budget(
        np.bincount(anchors, basket_sizes), CHUNK_VALUES
    ):
        rows = slice(*np.searchsorted(anchors, [chunk.start, chunk.stop]))
        pair_keys = np.repeat(anchors[rows] * n_items, basket_sizes[rows])
        pair_keys += items[lists.spans(starts[rows], basket_sizes[rows])]
        unique_keys, freq = np.unique(pair_keys, return_counts=True)
        yield PairCounts(*np.divmod(unique_keys, n_items), freq)


def make_stripe_counter(chunk_size: int) -> Callable:
    """Build the partition function from ``[ranks]`` to partial counts ``[rank, others, freqs]``."""

    def count_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in lists.coalesce_batches(
            batches, lambda batch: len(batch["ranks"].values), chunk_size
        ):
            basket_sizes, values = lists.flatten(chunk["ranks"])
            ranks = values.to_numpy()
            for pairs in count_anchor_pairs(
                ranks, basket_sizes, ranks, lists.parent_indices(basket_sizes)
            ):
                offsets = np.flatnonzero(np.diff(pairs.item, prepend=-1, append=-1))
                rank, *value_cols = (column.astype(np.int32) for column in pairs)
                if len(offsets):
                    others, freqs = (
                        pa.ListArray.from_arrays(offsets, column)
                        for column in value_cols
                    )
                    stripes = {
                        "rank": rank[offsets[:-1]],
                        "others": others,
                        "freqs": freqs,
                    }
                    yield pa.record_batch(stripes)

    return count_stripes


def make_stripe_merger(
    block_size: int, n_ranks: int, min_count: int, min_share: float, top_k: int | None
) -> Callable:
    """Build the grouped map function from a rank block's stripes to ``[item, other, freq]``."""

    def merge_stripes(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_rank = key[0].as_py() * block_size
        totals = np.zeros(block_size * n_ranks, dtype=np.int64)
        for batch in batches:
            (lengths, others), freqs = (
                lists.flatten(batch["others"]),
                batch["freqs"].flatten(),
            )
            row_offsets = np.repeat(
                (batch["rank"].to_numpy() - first_rank) * n_ranks, lengths
            )
            np.add.at(
                totals,
                row_offsets + others.to_numpy(),
                freqs.to_numpy().astype(np.int64),
            )
        pair_keys = np.flatnonzero(totals)
        pairs = PairCounts(
            first_rank + pair_keys // n_ranks, pair_keys % n_ranks, totals[pair_keys]
        )
        yield pa.record_batch(
            pairs.frequent(min_count, min_share).best(top_k)._asdict()
        )

    return merge_stripes


def make_cell_counter(min_count: int, min_share: float, top_k: int | None) -> Callable:
    """Build the grouped map function that counts the item pairs in one cell.

    Maps ``[items, n_common, anchors]`` to ``[item, other, freq]``. The first ``n_common`` items of
    a basket are not assigned to a cell, so their pairs with the anchors are emitted in both
    directions.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        basket_sizes, item_values = lists.flatten(cell["items"])
        n_anchors, anchor_values = lists.flatten(cell["anchors"])
        vocabulary, codes = lists.factorize(
            pa.concat_arrays([item_values, anchor_values])
        )
        items, anchors = np.split(codes, [len(item_values)])
        is_common = np.zeros(len(vocabulary), dtype=bool)
        is_common[
            items[
                lists.spans(
                    lists.start_offsets(basket_sizes), cell["n_common"].to_numpy()
                )
            ]
        ] = True
        is_frequent = np.bincount(anchors)[anchors] >= min_count
        for counts in count_anchor_pairs(
            items,
            basket_sizes,
            anchors[is_frequent],
            lists.parent_indices(n_anchors)[is_frequent],
        ):
            pairs = counts.frequent(min_count, min_share)
            reversed_pairs = PairCounts(pairs.other, pairs.item, pairs.freq).take(
                is_common[pairs.other]
            )
            item, other, freq = map(
                np.concatenate, zip(pairs.best(top_k), reversed_pairs.best(top_k))
            )
            columns = [vocabulary.take(item), vocabulary.take(other), freq]
            yield pa.record_batch(columns, names=list(PairCounts._fields))

    return count_pairs
