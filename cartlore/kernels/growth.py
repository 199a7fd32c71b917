"""Frequent itemset mining on one slice of baskets, using depth-first bitmap intersection.

Implements Eclat (Zaki, "Scalable algorithms for association mining", 2000), vectorized to extend
many itemsets in each NumPy step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from cartlore.kernels import lists
from cartlore.kernels.bitmaps import CHUNK_WORDS, WeightedBitmaps

# Use bitmaps when they need at most this many bits per item occurrence.
DENSE_BITS_PER_ITEM = 64
OUTPUT_ROWS = 50_000
# A slice aborts once its borderline candidates exceed a fixed budget plus an allowance for each
# clearly frequent itemset.
DOUBTS_ALLOWED, DOUBTS_PER_CERTAINTY = 100_000, 16
# An itemset is clearly frequent if its count is at least this many standard deviations above the
# slice's share of the support threshold.
CERTAIN_DEVIATIONS = 6
# Sentinel count, emitted with an empty itemset, that marks a slice as aborted.
GAVE_UP = -1

# Each batch is a matrix of same-size itemsets (one per row) and their support counts.
ItemsetBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def mine_frequent_itemsets(
    baskets: np.ndarray,
    ranks: np.ndarray,
    weights: np.ndarray,
    min_count: int,
    max_size: float,
    group: int = 0,
    n_groups: int = 1,
) -> ItemsetBatches:
    """Yield the frequent itemsets whose largest rank, modulo ``n_groups``, equals ``group``.

    ``baskets`` and ``ranks`` are parallel arrays of basket contents, sorted by basket, then rank.
    """
    counts = np.zeros(ranks.max(initial=0) + 1, dtype=np.int64)
    np.add.at(counts, ranks, weights[baskets])
    is_frequent = counts >= min_count
    frequent = np.flatnonzero(is_frequent)
    owned = np.flatnonzero(frequent % n_groups == group)
    if not len(owned):
        return
    yield frequent[owned, None], counts[frequent[owned]]
    if max_size == 1 or len(frequent) == 1:
        return
    mask = is_frequent[ranks]
    baskets = baskets[mask]
    items = (np.cumsum(is_frequent) - 1)[ranks[mask]]
    is_dense = len(frequent) * len(weights) <= DENSE_BITS_PER_ITEM * len(items)
    mine_fn = _mine_by_intersection if is_dense else _mine_by_projection
    for itemsets, supports in mine_fn(
        baskets, items, weights, owned, min_count, max_size
    ):
        yield frequent[itemsets], supports


def _mine_by_projection(
    baskets, items, weights, owned, min_count, max_size
) -> ItemsetBatches:
    """Mine a sparse slice by recursing on each item's projected database of basket prefixes."""
    item_order = np.argsort(items, kind="stable")
    item_counts = np.bincount(items)
    item_starts = lists.start_offsets(item_counts)
    prefix_lengths = lists.positions_within_group(baskets)
    for item in owned:
        idx = item_order[item_starts[item] : item_starts[item] + item_counts[item]]
        prefix_items = items[
            lists.spans(idx - prefix_lengths[idx], prefix_lengths[idx])
        ]
        projected = (
            lists.parent_indices(prefix_lengths[idx]),
            prefix_items,
            weights[baskets[idx]],
        )
        for itemsets, supports in mine_frequent_itemsets(
            *projected, min_count, max_size - 1
        ):
            yield np.column_stack([np.full(len(itemsets), item), itemsets]), supports


def _mine_by_intersection(
    baskets, items, weights, owned, min_count, max_size
) -> ItemsetBatches:
    """Mine a dense slice by joining itemsets with earlier ones differing only in the last item."""
    singletons = np.arange(items.max() + 1)
    index = WeightedBitmaps(baskets, items, weights)

    def extend(itemsets, bitmaps, parents, n_siblings) -> ItemsetBatches:
        for chunk in lists.slice_by_budget(n_siblings * bitmaps.shape[1], CHUNK_WORDS):
            left = np.repeat(parents[chunk], n_siblings[chunk])
            right = lists.spans(parents[chunk] - n_siblings[chunk], n_siblings[chunk])
            intersections = bitmaps[right]
            intersections &= bitmaps[
                parents[chunk] if chunk.stop - chunk.start == 1 else left
            ]
            supports = index.weigh(intersections)
            frequent = np.flatnonzero(supports >= min_count)
            if len(frequent):
                extended = np.column_stack(
                    [itemsets[left[frequent]], itemsets[right[frequent], -1]]
                )
                yield extended, supports[frequent]
                if extended.shape[1] < max_size and len(frequent) > 1:
                    n_earlier = lists.positions_within_group(left[frequent])
                    yield from extend(
                        extended,
                        intersections[frequent],
                        np.arange(len(frequent)),
                        n_earlier,
                    )

    return extend(singletons[:, None], index.bitmaps, owned, owned)


def abort_on_candidate_explosion(
    candidates: ItemsetBatches, share: float, weights: np.ndarray
) -> ItemsetBatches:
    """Yield a slice's candidates, ending with ``GAVE_UP`` if too many have counts near ``share``.

    An n-item set just below the global threshold exceeds the local one in some slices by chance,
    and each of those would emit all 2 ** n subsets as false positives. Weights above the square
    root of ``share`` are spread evenly across slices, so they add no sampling variance.
    """
    clipped_weights = weights.clip(max=share**0.5)
    stddev = (
        min(clipped_weights @ clipped_weights, share * clipped_weights.max()) ** 0.5
    )
    budget = DOUBTS_ALLOWED
    for itemsets, supports in candidates:
        n_clearly_frequent = np.count_nonzero(
            supports >= share + CERTAIN_DEVIATIONS * stddev
        )
        budget += DOUBTS_PER_CERTAINTY * n_clearly_frequent - (
            len(supports) - n_clearly_frequent
        )
        if budget < 0:
            yield np.empty((1, 0)), np.array([GAVE_UP])
            return
        yield itemsets, supports


def make_shard_miner(
    by: Sequence[str], max_size: int | None, may_give_up: bool = False
) -> Callable:
    """Build the grouped map function that mines one shard into ``[*by, ranks, freq]`` rows.

    A shard has the columns ``prefix`` and ``weight``, plus the constant columns ``group``,
    ``n_groups`` and ``slice_count``. ``may_give_up`` also requires ``share``, the shard's portion
    of the support threshold when its ``by`` group is split into slices.
    """

    def generate_batches(shard: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths, ranks = lists.flatten(shard["prefix"])
        min_count, *group_args = (
            shard[c][0].as_py() for c in ("slice_count", "group", "n_groups")
        )
        baskets = (
            lists.parent_indices(lengths),
            ranks.to_numpy(),
            shard["weight"].to_numpy(),
        )
        candidates = mine_frequent_itemsets(
            *baskets, min_count, max_size or np.inf, *group_args
        )
        if may_give_up and (share := shard["share"][0].as_py()):
            candidates = abort_on_candidate_explosion(candidates, share, baskets[2])
        for itemsets, supports in candidates:
            key_cols = {name: pa.repeat(shard[name][0], len(itemsets)) for name in by}
            result_cols = {
                "ranks": lists.matrix_to_list_array(itemsets.astype(np.int32)),
                "freq": supports,
            }
            yield pa.record_batch(key_cols | result_cols)

    def mine_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in lists.coalesce_batches(
            generate_batches(pa.Table.from_batches(batches)), len, OUTPUT_ROWS
        ):
            yield from table.to_batches()

    return mine_shard
