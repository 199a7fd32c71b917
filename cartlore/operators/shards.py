"""Partitioning of frequent itemset mining into shards of bounded size.

The work is partitioned along two dimensions:

* by *group*: an itemset belongs to the group of its rarest item, and a group needs only the basket
  prefix ending at its last item (Li et al., "PFP: parallel FP-growth", 2008);
* by *slice*: a scope's baskets are hash-partitioned. An itemset that meets the global threshold
  meets the proportional local threshold in at least one slice (Savasere et al., "An efficient
  algorithm for mining association rules in large databases", 1995).

Slices bound task memory regardless of item skew or scope size, but each emits the same itemsets.
Groups emit each itemset once but replicate the baskets, so they are used only to fill cores that
the slices leave idle.

A slice cannot tell whether itemsets near the threshold are globally frequent. If these far
outnumber the rest it aborts, and the caller falls back to level-wise mining, pruning on exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.growth import GAVE_UP, make_shard_miner
from cartlore.operators.counting import BasketStats, ScopeStats, merge_duplicate_baskets
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.support import count_occurring
from cartlore.plans.limits import (
    MIN_SLICE_COUNT,
    SLICE_VALUES,
    get_task_slots,
    estimate_task_count,
)
from cartlore.plans.materialize import summarized
from cartlore.plans.sizing import measured
from cartlore.plans.tasks import build_task_schema

# Few itemsets are expected at or above this support, provided baskets average at most this many
# frequent items. Scanning the baskets then costs more than mining them.
FEW_ITEMSETS_SUPPORT = 0.04
FEW_ITEMSETS_WIDTH = 14
# With few itemsets, each slice's local threshold is scaled by this ratio. Nearly every borderline
# itemset is then reported by all slices, so a second scan of the baskets is rarely needed.
SLICE_THRESHOLD_RATIO = 0.85
# With few itemsets, extra slices are added for idle cores, provided each is at least 1/factor of a
# full slice and its threshold is at least factor times MIN_SLICE_COUNT.
SPARE_SLICE_FACTOR = 16


def build_conditional_prefixes(encoded: DataFrame, n_groups: int | str) -> DataFrame:
    """Explode ``ranks`` into one row per ``group``, with the ``prefix`` up to its last rank.

    A rank's group is the rank modulo ``n_groups`` (a number or a column name), which spreads
    adjacent ranks of similar cost across groups.
    """
    reversed_groups = f"reverse(transform(ranks, rank -> rank % {n_groups})) AS _groups"
    prefix = "slice(ranks, 1, size(ranks) + 1 - int(array_position(_groups, group))) AS prefix"
    return (
        encoded.selectExpr("*", reversed_groups)
        .selectExpr("*", "explode(array_distinct(_groups)) AS group")
        .selectExpr("* EXCEPT (ranks, _groups)", prefix)
    )


class ShardGrid:
    """Plans the number of slices and groups per scope, and mines the resulting shards."""

    def __init__(
        self,
        stats: BasketStats,
        dictionary: ItemDictionary,
        n_groups: int | None = None,
    ):
        self._census, self._dictionary = stats, dictionary
        self._layout = _plan_shard_layout(stats, dictionary, n_groups)
        layout = self._layout.table
        if stats.by:
            aggregates = F.min("sliced_count"), F.max("n_groups"), F.sum("copied_load")
            min_threshold, max_groups, load = layout.agg(*aggregates).first()
        else:
            scope = self._layout.only_row
            min_threshold = scope.sliced_count
            max_groups = scope.n_groups
            load = scope.copied_load
        self._sliced = min_threshold is not None
        self._grouped = max_groups != 1
        self._n_tasks = estimate_task_count(layout, load or 0)
        # Merging duplicate baskets costs an extra shuffle, which is not worth it for a small table.
        self._folds = self._sliced or (load or 0) > SLICE_VALUES.of(layout)
        # At a very low threshold, every subset of a few long baskets in a slice would be a candidate.
        self._too_thin = self._sliced and min_threshold < MIN_SLICE_COUNT.of(layout)

    def mine(self, max_size: int | None = None) -> DataFrame | None:
        """Return exact ``[*by, items, freq]`` for frequent itemsets, or None if mining aborts.

        Mining never aborts when ``max_size`` is 1 or 2.
        """
        can_abort = max_size not in (1, 2)
        if can_abort and self._too_thin:
            return None
        by, shards = self._census.by, self.shards()
        schema = build_task_schema(shards.select(*by), ranks="array<int>", freq="long")
        shard_itemsets = shards.groupBy("task", *by, "group", "slice").applyInArrow(
            make_shard_miner(by, max_size, may_give_up=can_abort), schema
        )
        return (
            self._settle(shard_itemsets)
            if self._sliced
            else self._dictionary.decode(shard_itemsets)
        )

    def shards(self) -> DataFrame:
        """Return weighted ``prefix`` rows per scope, group and slice, partitioned by ``task``."""
        by = self._census.by
        encoded = self._dictionary.encode(self._census.baskets)
        layout_cols = ("n_slices", "n_groups", "slice_count", "share")
        df = self._layout.attach(
            merge_duplicate_baskets(encoded) if self._folds else encoded, *layout_cols
        )
        df = _assign_slices(df) if self._sliced else df.selectExpr("*", "0 AS slice")
        if self._grouped:
            df = build_conditional_prefixes(df, "n_groups")
        else:
            df = df.selectExpr("*", "0 AS group", "ranks AS prefix")
        # Assign a scope's shards to tasks round-robin; hash collisions would overload some tasks.
        shard_id = F.expr("bigint(slice) * n_groups + group")
        task_id = (
            F.pmod(F.hash(*by) + shard_id if by else shard_id, self._n_tasks)
            .cast("int")
            .alias("task")
        )
        assigned = df.select(
            task_id, *by, "slice", "group", *layout_cols[1:], "prefix", "weight"
        )
        return assigned.repartitionById(self._n_tasks, "task")

    def _settle(self, shard_itemsets: DataFrame) -> DataFrame | None:
        """Sum the per-slice counts and recount only the candidates whose totals may be incomplete."""
        stats, by = self._census, self._census.by
        totals = shard_itemsets.groupBy(*by, "ranks").agg(
            F.sum("freq").alias("freq"), F.count("*").alias("n_reports")
        )
        # An itemset occurs fewer than slice_count times in any slice that did not report it.
        pruned = (
            self._layout.attach(totals, "n_slices", "slice_count", "min_count")
            .withColumn(
                "unreported", F.expr("(n_slices - n_reports) * (slice_count - 1)")
            )
            .filter(f"freq + unreported >= min_count OR freq <= {GAVE_UP}")
            .select(*by, "ranks", "freq", F.expr("unreported > 0 AS in_doubt"))
        )
        candidates, metrics = summarized(
            self._dictionary.decode(pruned),
            n=F.count_if("in_doubt"),
            gave_up=F.count_if(F.col("freq") <= GAVE_UP),
        )
        if metrics.gave_up:
            return None
        confirmed = candidates.filter("NOT in_doubt").drop("in_doubt")
        if not metrics.n:
            return confirmed
        to_recount = measured(candidates.filter("in_doubt").select(*by, "items"))
        recounted = count_occurring(
            self._dictionary.restrict(stats.baskets), to_recount, by
        )
        return confirmed.unionByName(stats.keep_frequent(recounted))


def _plan_shard_layout(
    stats: BasketStats, dictionary: ItemDictionary, n_groups: int | None
) -> ScopeStats:
    """Add ``n_slices``, ``n_groups`` and the local threshold ``slice_count`` to each scope."""
    slice_capacity = SLICE_VALUES.of(stats.baskets)
    slots = get_task_slots(stats.baskets)
    spare_threshold = SPARE_SLICE_FACTOR * MIN_SLICE_COUNT.of(stats.baskets)
    max_spare_slices = f"least(load * {SPARE_SLICE_FACTOR} div {slice_capacity}, min_count div {spare_threshold})"
    has_short_baskets = dictionary.total_freq <= FEW_ITEMSETS_WIDTH * stats.n_baskets
    return stats.scopes.extended(
        f"bigint(least(n_values, n_rows * {dictionary.size}, {dictionary.total_freq})) AS load",
        f"ceil(n_rows / {max(stats.totals.n_rows, 1)} * {slots}) AS cores",
        f"{has_short_baskets} AND min_count >= {FEW_ITEMSETS_SUPPORT} * n_baskets AS few_itemsets",
        f"if(few_itemsets, least(cores, {max_spare_slices}), 1) AS spare_slices",
        f"int(greatest(ceil(load / {slice_capacity}), spare_slices, 1)) AS n_slices",
        f"greatest(least({n_groups or 'int(cores / n_slices)'}, {dictionary.size}), 1) AS n_groups",
        "if(n_slices > 1, min_count / n_slices, 0) AS share",
        f"if(share > 0, ceil(if(few_itemsets, {SLICE_THRESHOLD_RATIO}, 1.0) * share), NULL) AS sliced_count",
        "coalesce(sliced_count, min_count) AS slice_count",
        "load * n_groups AS copied_load",
    )


def _assign_slices(encoded: DataFrame) -> DataFrame:
    """Assign each basket a ``slice`` by hash, splitting large weights across several slices.

    Without splitting, a heavily duplicated basket would make all its subsets locally frequent.
    Each split weight stays within the normal variation of counts between slices, unless the basket
    already spans every slice.
    """
    return (
        encoded.withColumn(
            "_shares", F.expr("least(n_slices, ceil(weight / sqrt(slice_count)))")
        )
        .withColumn("_share", F.expr("explode(sequence(0, _shares - 1))"))
        .withColumn("weight", F.expr("(weight + _share) div _shares"))
        .withColumn("slice", F.expr("int(pmod(hash(ranks) + _share, n_slices))"))
        .drop("_shares", "_share")
    )
