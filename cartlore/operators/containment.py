"""Set-containment join: match each set to every pattern it contains, using an equi-join.

Each pattern is indexed by its pivot, the member that occurs in the fewest sets. A set is compared
only with patterns whose pivot it contains, and with each of them at most once.

A few common items account for most item occurrences but are the pivots of few patterns. When the
full pattern table is too large to broadcast, those patterns are still broadcast, so sets are
shuffled only on their rare items.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.functions.sets import members
from cartlore.plans.limits import (
    MAX_SEARCH_SET_ITEMS,
    SHUFFLED_SET_ITEMS,
    get_shuffle_partitions,
)
from cartlore.plans.materialize import checkpoint, summarized, union_all, with_row_id
from cartlore.plans.sizing import SizedFrame, measured

# Number of pattern members checked individually before a set difference checks the rest.
DIRECT_TESTS = 4
# An item is common if it occurs in at least MIN_COMMON_HOLDERS sets and accounts for at least
# 1 / MAX_COMMON_ITEMS of all item occurrences.
MIN_COMMON_HOLDERS, MAX_COMMON_ITEMS = 64, 1 << 18


def containment_join(
    sets: DataFrame,
    patterns: DataFrame,
    pattern_col: str,
    *,
    probe: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join ``sets`` to ``patterns`` where ``pattern_col`` is a subset of ``items``.

    The result has the columns of both sides except the sets' ``items``, plus two 1-based positions
    in ``items``: ``completed_at`` for the last pattern member to appear, and ``probe_at`` for the
    item in the pattern's ``probe`` column (0 if absent). Empty patterns match nothing.
    ``sets`` is read more than once.

    When patterns are not broadcast, a narrow set is replicated for each join key. A wide set is
    shuffled once and joined to its candidate patterns by set ID. An oversized set is never
    replicated or searched as an array: its matches are verified by a second, item-level join.
    """
    index = _PivotIndex(patterns, pattern_col, probe, by, _explode_items(sets))
    return union_all(index.match_sets(sets, group) for group in index.shelves())


def join_rare_patterns(
    sets: DataFrame,
    patterns: DataFrame,
    pattern_col: str,
    *,
    probe: str | None = None,
    by: Sequence[str] = (),
) -> tuple[DataFrame, SizedFrame]:
    """Return the containment join for patterns with a rare member, and the remaining patterns.

    Rare patterns have few candidate sets each. The rest contain only common items and are better
    suited to bitmaps. Patterns that are empty or have a member found in no set are in neither part.
    """
    index = _PivotIndex(patterns, pattern_col, probe, by, _explode_items(sets))
    common, rare = index.common_and_rare()
    return index.match_sets(sets, rare), measured(
        common.filed.select(*patterns.columns)
    )


def containment_join_exploded(
    entries: DataFrame,
    key: str,
    patterns: DataFrame,
    pattern_col: str,
    *,
    probe: str | None = None,
) -> DataFrame:
    """Run the containment join on sets given as ``[key, item, position]`` rows.

    Sets are never collected into arrays, so one may span the table. Positions must be positive.
    """
    entries = entries.select(key, "item", "position").toDF("_set", "_item", "_position")
    index = _PivotIndex(
        patterns, pattern_col, probe, (), entries.withColumn("_width", F.lit(1))
    )
    return index.match_entries(entries, index.whole).withColumnRenamed("_set", key)


def _explode_items(sets: DataFrame) -> DataFrame:
    return sets.withColumn("_width", F.size("items")).withColumn(
        "_item", members("items")
    )


class _PatternGroup(NamedTuple):
    """Indexed patterns (``filed``) matched in one join. None has its pivot in ``skipped``."""

    filed: DataFrame
    is_broadcast: bool
    skipped: DataFrame | None = None


class _PivotIndex:
    """Patterns indexed by their rarest item in ``set_items`` (``[*by, _item, _width]``)."""

    def __init__(
        self,
        patterns: DataFrame,
        pattern_col: str,
        probe: str | None,
        by: Sequence[str],
        set_items: DataFrame,
    ):
        self._by, self._keys = list(by), [*by, "_item"]
        self._probe = (
            F.col(probe)
            if probe
            else F.lit(None).cast(set_items.schema["_item"].dataType)
        )
        numbered = measured(
            patterns.withColumn("_pattern", F.monotonically_increasing_id())
        )
        self._patterns = numbered.rows
        item_stats = set_items.groupBy(*self._keys).agg(
            F.count("*").alias("_holders"), F.max("_width").alias("_width")
        )
        counts, totals = summarized(
            item_stats, n_held=F.sum("_holders"), widest=F.max("_width")
        )
        self._holders = counts.drop("_width")
        self._n_held = totals.n_held or 0
        self._widest_set = totals.widest or 0
        self.whole = _PatternGroup(self._file(pattern_col), numbered.fits_broadcast)

    def shelves(self) -> Sequence[_PatternGroup]:
        """Return all patterns as one group, or as two if they are too large to broadcast."""
        return [self.whole] if self.whole.is_broadcast else self.common_and_rare()

    def common_and_rare(self) -> tuple[_PatternGroup, _PatternGroup]:
        """Split the patterns into those with only common items and those with a rare pivot."""
        cutoff = max(MIN_COMMON_HOLDERS, self._n_held / MAX_COMMON_ITEMS)
        items = F.broadcast(
            self._holders.filter(F.col("_holders") >= cutoff).select(*self._keys)
        )
        indexed = checkpoint(self.whole.filed)
        common = measured(indexed.join(items, self._keys, "left_semi"))
        rare = indexed.join(items, self._keys, "left_anti")
        return _PatternGroup(common.rows, common.fits_broadcast), _PatternGroup(
            rare, False, skipped=items
        )

    def match_sets(self, sets: DataFrame, group: _PatternGroup) -> DataFrame:
        """Run the containment join for one pattern group."""
        max_search = MAX_SEARCH_SET_ITEMS.of(sets)
        max_narrow = (
            max_search
            if group.is_broadcast
            else min(max_search, SHUFFLED_SET_ITEMS.of(sets))
        )
        payload_cols = self._patterns.drop("_pattern", *self._by).columns
        output_cols = [
            *sets.drop("items").columns,
            *payload_cols,
            "completed_at",
            "probe_at",
        ]

        entries = sets.withColumn("_set", F.xxhash64(*sets.columns)).selectExpr(
            "*", f"explode(if(size(items) <= {max_narrow}, items, NULL)) AS _item"
        )
        parts = [self._search(self._meet(entries, group))]
        if min(self._widest_set, max_search) > max_narrow:
            wide = sets.filter(F.size("items").between(max_narrow + 1, max_search))
            parts.append(self._match_wide(with_row_id(wide, "_set"), group))
        if self._widest_set > max_search:
            oversized = sets.filter(F.size("items") > max_search)
            parts.append(self._match_outsized(with_row_id(oversized, "_set"), group))
        return union_all(part.select(*output_cols) for part in parts)

    def _match_wide(self, sets: DataFrame, group: _PatternGroup) -> DataFrame:
        """Find candidates by set ID without shuffling the arrays, then join back to verify them."""
        entries = sets.select("_set", *self._by, F.explode("items").alias("_item"))
        candidates = self._meet(entries, group).drop(*self._keys)
        return self._search(candidates.join(sets.hint("merge"), "_set"))

    def _match_outsized(self, sets: DataFrame, group: _PatternGroup) -> DataFrame:
        """Explode and repartition the sets, then match them item by item."""
        entries = (
            sets.select(
                "_set", *self._by, F.posexplode("items").alias("_position", "_item")
            )
            .withColumn("_position", F.col("_position") + 1)
            .repartition("_set", "_item")
        )
        return self.match_entries(entries, group).join(sets.drop("items"), "_set")

    def _search(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates whose pattern is a subset of ``items``, using codegen predicates."""
        predicates = [
            f"(_size <= {index} OR array_contains(items, get(_members, {index})))"
            for index in range(1, DIRECT_TESTS)
        ]
        contains_rest = (
            f"(_size <= {DIRECT_TESTS} OR size(array_except(_members, items)) = 0)"
        )
        completed_at = "array_max(transform(_members, member -> int(array_position(items, member))))"
        probe_at = F.coalesce(
            F.array_position("items", self._probe).cast("int"), F.lit(0)
        )
        matches = candidates.filter(" AND ".join([*predicates, contains_rest]))
        return matches.withColumns(
            {"completed_at": F.expr(completed_at), "probe_at": probe_at}
        )

    def match_entries(self, entries: DataFrame, group: _PatternGroup) -> DataFrame:
        """Match exploded sets by joining on each pattern member and requiring all to be found."""
        lookup_items = F.concat("_members", F.array(self._probe))
        lookups = self._meet(entries, group).select(
            "_set",
            "_pattern",
            "_size",
            F.posexplode(lookup_items).alias("_member", "_item"),
        )
        return (
            lookups.join(entries.hint("merge"), ["_set", "_item"])
            .groupBy("_set", "_pattern", "_size")
            .agg(
                F.expr("count_if(_member < _size) AS _found"),
                F.expr("max(if(_member < _size, _position, 0)) AS completed_at"),
                F.expr("max(if(_member < _size, 0, _position)) AS probe_at"),
            )
            .filter("_found = _size")
            .join(self._patterns.drop(*self._by), "_pattern")
            .drop("_pattern", "_size", "_found")
        )

    def _file(self, pattern_col: str) -> DataFrame:
        """Index the patterns by adding ``_members`` (rarest first), ``_size`` and pivot ``_item``.

        Patterns that cannot match any set are filtered out before the join. Filtering afterwards
        would make Spark use the size as a join key and shuffle the members again.
        """
        size = F.size(pattern_col).alias("_size")
        member = F.explode(pattern_col).alias("_item")
        rarest_first = F.expr(
            "sort_array(collect_list(struct(_holders, _item)))._item AS _members"
        )
        sorted_members = (
            self._patterns.select("_pattern", *self._by, size, member)
            .join(self._holders, self._keys)
            .repartition("_pattern")
            .groupBy("_pattern", "_size")
            .agg(rarest_first)
            .filter("size(_members) = _size")
        )
        return self._patterns.join(sorted_members, "_pattern").withColumn(
            "_item", F.get("_members", 0)
        )

    def _meet(self, entries: DataFrame, group: _PatternGroup) -> DataFrame:
        """Join entries to patterns on the pivot item, using a broadcast or salted join."""
        if group.is_broadcast:
            return entries.join(F.broadcast(group.filed), self._keys)
        if group.skipped is not None:
            entries = entries.join(group.skipped, self._keys, "left_anti")
        left = self._salted(entries, F.expr("pmod(hash(_set), _salts)"))
        right = self._salted(group.filed, F.expr("explode(sequence(0, _salts - 1))"))
        # Force a sort-merge join: Spark sizes exploded rows by their input and might broadcast them.
        return left.join(right.hint("merge"), [*self._keys, "_salt"])

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Add ``_salt``, computed from ``_salts``, the number of shuffle partitions the item fills.

        Hot keys (more than one salt) are fewer than the partitions, so they are safe to broadcast.
        """
        n_salts = F.ceil(
            F.col("_holders") / max(self._n_held / get_shuffle_partitions(rows), 1)
        )
        hot_keys = self._holders.select(*self._keys, n_salts.alias("_salts")).filter(
            "_salts > 1"
        )
        joined = rows.join(F.broadcast(hot_keys), self._keys, "left").fillna(
            1, ["_salts"]
        )
        return joined.withColumn("_salt", salt).drop("_salts")
