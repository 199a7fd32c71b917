"""Matching broadcast rules against one batch of profiles, in priority order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from cartlore.kernels.bitmaps import CHUNK_WORDS, pack_bitmaps, unpack_bitmaps
from cartlore.kernels.lists import positions_within_group, group_row_indices, whole
from cartlore.kernels.patterns import PatternIndex, EncodedChunk

# Most profiles match one of the top rules, so the step size starts small and then doubles.
FIRST_STEP_RULES = 16
# Rebuild the bitmaps once at most 1 / REPACK_FACTOR of their profiles still need recommendations.
REPACK_FACTOR = 3


class RankedRules(PatternIndex):
    """An index over a ``table`` of rules sorted by priority."""

    def __init__(self, table: pa.Table):
        super().__init__(table["antecedent"], [whole(table["consequent"])])
        self.table, self.consequents = table, self.items[self.lengths.sum() :]
        self._is_offered = (
            np.bincount(self.consequents, minlength=len(self.vocabulary)) > 0
        )
        self._n_offered = np.count_nonzero(self._is_offered)

    def n_offers(self, chunk: EncodedChunk) -> np.ndarray:
        """Return each profile's maximum recommendation count: the distinct consequents it lacks."""
        n_rows = len(chunk.members)
        item_row_keys = pd.unique(
            (chunk.items * n_rows + chunk.rows)[self._is_offered[chunk.items]]
        )
        n_present = np.bincount(item_row_keys % n_rows, minlength=n_rows)
        return (self._n_offered - n_present) * (
            np.bincount(chunk.rows, minlength=n_rows) > 0
        )


class TopKRuleSearch:
    """Finds the top ``k`` items for each profile in a chunk, with the best rule for each item."""

    def __init__(self, rules: RankedRules, chunk: EncodedChunk, k: int):
        self._rules, self._piece = rules, chunk
        self._wanted = np.minimum(k, rules.n_offers(chunk))
        self._won_rows = self._won_rules = np.empty(0, dtype=np.int64)

    def winners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and rule indices of the selected matches, sorted by row, then priority."""
        pending = self._pack_waiting()
        step = FIRST_STEP_RULES
        while len(pending):
            rule_ids, pending = pending[:step], pending[step:]
            self._try(rule_ids)
            step = min(2 * step, max(1, CHUNK_WORDS // self._held.shape[1]))
            if REPACK_FACTOR * np.count_nonzero(self._wanted) <= len(self._waiting):
                pending = self._pack_waiting()
                pending = pending[pending > rule_ids[-1]]
        order = np.argsort(self._won_rows, kind="stable")
        return self._won_rows[order], self._won_rules[order]

    def _pack_waiting(self) -> np.ndarray:
        """Build bitmaps for only the rows that still need items; return their candidate rules."""
        is_active = self._wanted > 0
        mask = is_active[self._piece.rows]
        rows = self._piece.rows[mask]
        items = self._piece.items[mask]
        self._waiting, self._bit_of = (
            np.flatnonzero(is_active),
            np.cumsum(is_active) - 1,
        )
        candidates, self._slots = self._rules.within(items)
        slots = self._slots[items]
        self._held = self._bitmaps(rows, slots, slots.max(initial=0) + 1)
        return candidates

    def _bitmaps(self, rows: np.ndarray, slots: np.ndarray, n_slots: int) -> np.ndarray:
        return pack_bitmaps(self._bit_of[rows], slots, len(self._waiting), n_slots)

    def _try(self, rule_ids: np.ndarray) -> None:
        consequents = self._rules.consequents[rule_ids]
        active_rows = np.flatnonzero(self._wanted)
        matches = self._rules.holders(rule_ids, self._slots, self._held)
        matches &= ~(
            self._held[self._slots[consequents]] | self._already_won(consequents)
        )
        matches &= self._bitmaps(active_rows, np.zeros_like(active_rows), 1)
        matched_rules, matched_bits = unpack_bitmaps(matches)
        self._award(self._waiting[matched_bits], rule_ids[matched_rules])

    def _already_won(self, consequents: np.ndarray) -> np.ndarray:
        """Return, per consequent, a bitmap of the active rows it was already recommended to."""
        is_active = self._wanted[self._won_rows] > 0
        rows = self._won_rows[is_active]
        recommended = self._rules.consequents[self._won_rules[is_active]]
        items, slots = np.unique(consequents, return_inverse=True)
        mask = np.isin(recommended, items)
        return self._bitmaps(
            rows[mask], np.searchsorted(items, recommended[mask]), len(items)
        )[slots]

    def _award(self, rows: np.ndarray, rules: np.ndarray) -> None:
        """Record the first match per (row, item), up to each row's remaining quota.

        Matches must be sorted by rule priority.
        """
        row_item_keys = (
            rows * len(self._rules.vocabulary) + self._rules.consequents[rules]
        )
        first = np.unique(row_item_keys, return_index=True)[1]
        first = first[np.lexsort((rules[first], rows[first]))]
        selected = first[
            positions_within_group(rows[first]) < self._wanted[rows[first]]
        ]
        np.subtract.at(self._wanted, rows[selected], 1)
        self._won_rows = np.append(self._won_rows, rows[selected])
        self._won_rules = np.append(self._won_rules, rules[selected])


def make_rule_matcher(
    rules: Broadcast,
    by: Sequence[str],
    rule_cols: Sequence[str],
    k: int,
    keep_unserved: bool,
) -> Callable:
    """Build the partition function that replaces ``items`` with ``place`` and ``rule_cols``."""

    def append_rule_columns(
        profiles: pa.RecordBatch, ranks: pa.Array, matches: pa.Table
    ) -> list[pa.RecordBatch]:
        columns = [*profiles.columns, ranks, *matches.columns]
        return pa.table(
            columns, names=[*profiles.column_names, "place", *rule_cols]
        ).to_batches()

    def match_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rules.value
        rule_groups = dict(group_row_indices(table, by))
        get_rules = cache(lambda key: RankedRules(table.take(rule_groups[key])))
        for batch in batches:
            profiles = batch.drop_columns(["items"])
            is_unmatched = np.ones(len(batch), dtype=bool)
            for key, group_rows in group_row_indices(batch, by):
                if key not in rule_groups:
                    continue
                for chunk in get_rules(key).pieces(batch["items"], group_rows):
                    rows, rule_ids = TopKRuleSearch(get_rules(key), chunk, k).winners()
                    matched_rows = chunk.members[rows]
                    ranks = pa.array(positions_within_group(rows) + 1, pa.int32())
                    is_unmatched[matched_rows] = False
                    matches = get_rules(key).table.select(rule_cols).take(rule_ids)
                    yield from append_rule_columns(
                        profiles.take(matched_rows), ranks, matches
                    )
            if keep_unserved:
                unmatched_rows = np.flatnonzero(is_unmatched)
                nulls = pa.nulls(is_unmatched.sum(), pa.int32())
                yield from append_rule_columns(
                    profiles.take(unmatched_rows),
                    nulls,
                    table.select(rule_cols).take(nulls),
                )

    return match_rules
