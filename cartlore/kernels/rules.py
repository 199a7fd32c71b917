"""Association rule generation from batches of itemsets, with redundant rules pruned.

A rule is kept only if removing any one antecedent item lowers its confidence. Rules with a
single-item antecedent are never considered redundant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from cartlore.kernels.lists import (
    flatten,
    factorize,
    start_offsets,
    matrix_to_list_array,
)


class SubsetCounts:
    """Itemset support counts keyed by Zobrist hash, so removing an item takes a single XOR."""

    def __init__(self, itemsets: pa.Table):
        lengths, flat_items = flatten(itemsets["items"])
        (self.names, item_ids), self._freq = (
            factorize(flat_items),
            itemsets["freq"].to_numpy(),
        )
        for seed in count():
            self.codes = np.random.default_rng(seed).integers(
                1 << 63, size=len(self.names)
            )
            self._keys = pd.Index(
                np.bitwise_xor.reduceat(self.codes[item_ids], start_offsets(lengths))
            )
            if self._keys.is_unique:
                break

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the support counts for the given hash keys."""
        return self._freq[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)

    def confidences(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute rule confidences using each item of each row as the consequent.

        Returns each rule's confidence and the best confidence with one antecedent item removed.
        """
        codes, size = self.codes[items], items.shape[1]
        itemset_keys = np.bitwise_xor.reduce(codes, axis=1, keepdims=True)
        antecedent_freq = self.of(itemset_keys ^ codes)
        subrule_confidence = np.zeros((len(items), size, size))
        if size > 2:
            i, j = np.triu_indices(size, 1)
            sub_antecedent_freq = self.of(itemset_keys ^ codes[:, i] ^ codes[:, j])
            subrule_confidence[:, i, j] = antecedent_freq[:, j] / sub_antecedent_freq
            subrule_confidence[:, j, i] = antecedent_freq[:, i] / sub_antecedent_freq
        return self.of(itemset_keys) / antecedent_freq, subrule_confidence.max(axis=2)


def make_rule_generator(itemsets: Broadcast, min_confidence: float) -> Callable:
    """Build the partition function from ``[items]`` to ``[antecedent, consequent, confidence]``."""

    def generate_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = SubsetCounts(itemsets.value)
        for batch in batches:
            lengths, flat_items = flatten(batch["items"])
            item_ids = pc.index_in(flat_items, counts.names).to_numpy()
            for size in np.unique(lengths[lengths > 1]).tolist():
                items = item_ids[
                    start_offsets(lengths)[lengths == size, None] + np.arange(size)
                ]
                confidence, subrule_confidence = counts.confidences(items)
                rows, columns = np.nonzero(
                    (confidence > subrule_confidence) & (confidence >= min_confidence)
                )
                antecedents = items[rows][np.arange(size) != columns[:, None]].reshape(
                    -1, size - 1
                )
                yield pa.record_batch(
                    {
                        "antecedent": matrix_to_list_array(antecedents, counts.names),
                        "consequent": counts.names.take(items[rows, columns]),
                        "confidence": confidence[rows, columns],
                    }
                )

    return generate_rules
