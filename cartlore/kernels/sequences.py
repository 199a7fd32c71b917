"""Support counting for one-item extensions of sequential patterns over purchase histories."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from cartlore.kernels.lists import flatten, parent_indices, matrix_to_list_array

# Maximum number of cells in a batch's user-by-item matrix of last visits.
TABLE_CELLS = 1 << 24

SequencePattern = tuple[int, ...]


class SequenceMatches(NamedTuple):
    """The users who match a sequence, and the earliest visit at which each completes it."""

    sequence: SequencePattern
    users: np.ndarray
    ends: np.ndarray


class Histories:
    """A batch of purchase histories with visit ids ordered by user, then time.

    A user's baskets with the same timestamp count as one visit.
    """

    def __init__(self, batch: pa.RecordBatch, vocabulary: pa.Array):
        n_baskets, baskets = flatten(batch["visits"])
        users = parent_indices(n_baskets)
        times = flatten(batch["times"])[1].to_numpy()
        is_new_visit = (np.diff(users, prepend=-1) != 0) | (
            np.diff(times, prepend=0) != 0
        )
        visit_ids = np.cumsum(is_new_visit, dtype=np.int32) - 1

        n_items, values = flatten(baskets)
        unknown_id = len(vocabulary)
        items = (
            pc.index_in(values, value_set=vocabulary).fill_null(unknown_id).to_numpy()
        )
        visits = np.repeat(visit_ids, n_items)
        self._last_visit = np.full((len(batch), unknown_id + 1), -1, dtype=np.int32)
        np.maximum.at(self._last_visit, (np.repeat(users, n_items), items), visits)
        bounds = np.cumsum(np.bincount(items, minlength=unknown_id + 1))[:-1]
        self._visits_with = np.split(visits[np.argsort(items, kind="stable")], bounds)

        all_users = np.arange(len(batch))
        initial_ends = (
            np.searchsorted(users[is_new_visit], all_users).astype(np.int32) - 1
        )
        self._trail = [SequenceMatches((), all_users, initial_ends)]

    def continuing(
        self, sequence: SequencePattern, next_items: np.ndarray
    ) -> np.ndarray:
        """For each of ``next_items``, count the users who buy it after matching ``sequence``."""
        matches = self._followers(sequence)
        last_visits = self._last_visit.take(matches.users, axis=0).take(
            next_items, axis=1
        )
        return (last_visits > matches.ends[:, None]).sum(axis=0, dtype=np.int32)

    def _followers(self, sequence: SequencePattern) -> SequenceMatches:
        """Return the matches for ``sequence``. Calls in sorted order reuse cached prefixes."""
        while self._trail[-1].sequence != sequence[: len(self._trail) - 1]:
            self._trail.pop()
        for item in sequence[len(self._trail) - 1 :]:
            prefix, users, ends = self._trail[-1]
            can_extend = self._last_visit[users, item] > ends
            visits = self._visits_with[item]
            next_ends = visits[np.searchsorted(visits, ends[can_extend], side="right")]
            self._trail.append(
                SequenceMatches((*prefix, item), users[can_extend], next_ends)
            )
        return self._trail[-1]


def candidate_extensions(
    sequences: list[SequencePattern],
) -> dict[SequencePattern, np.ndarray]:
    """Map each sequence to the items for which ``(*sequence[1:], item)`` is also frequent."""
    items_by_prefix = defaultdict(list)
    for sequence in sequences:
        items_by_prefix[sequence[:-1]].append(sequence[-1])
    return {
        s: np.array(items_by_prefix[s[1:]])
        for s in sorted(sequences)
        if s[1:] in items_by_prefix
    }


def follower_counter(frequent: Broadcast) -> Callable:
    """Build the partition function that counts support for candidate sequence extensions.

    Maps histories ``[times, visits]`` to partial counts ``[sequence, n_users]``. ``frequent``
    holds the frequent sequences to extend, all of the same length.
    """

    def count_support(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = flatten(frequent.value["sequence"])[1].dictionary_encode()
        vocabulary = encoded.dictionary
        sequences = encoded.indices.to_numpy().reshape(len(frequent.value), -1)
        next_items = candidate_extensions(list(map(tuple, sequences.tolist())))
        if not next_items:
            return
        prefixes = np.repeat(
            list(next_items), list(map(len, next_items.values())), axis=0
        )
        candidates = np.column_stack(
            [prefixes, np.concatenate(list(next_items.values()))]
        )
        n_users = np.zeros(len(candidates), dtype=np.int64)
        step = max(1, TABLE_CELLS // len(vocabulary))
        for batch in batches:
            for start in range(0, len(batch), step):
                histories = Histories(batch.slice(start, step), vocabulary)
                n_users += np.concatenate(
                    [histories.continuing(*e) for e in next_items.items()]
                )
        matched_sequences = matrix_to_list_array(candidates[n_users > 0], vocabulary)
        yield pa.record_batch(
            {"sequence": matched_sequences, "n_users": n_users[n_users > 0]}
        )

    return count_support
