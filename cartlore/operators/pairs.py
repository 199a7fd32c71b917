"""Item co-occurrence counts, including rare items, without emitting a row per co-occurrence.

Pairs of common items are counted map-side, and each task emits one list of partial counts per item
(the "stripes" of Lin and Dyer, "Data-intensive text processing with MapReduce", 2010). Each rare
item is hashed to a partition (a cell), and the few baskets containing it are shuffled there.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.pairs import (
    make_cell_counter,
    make_stripe_counter,
    make_stripe_merger,
)
from cartlore.operators.components import connected_components
from cartlore.operators.counting import census_of
from cartlore.operators.dictionary import ItemDictionary
from cartlore.operators.lattice import sibling_unions
from cartlore.operators.support import count_support
from cartlore.plans.limits import COMMON_ITEMS, SLICE_VALUES, estimate_task_count
from cartlore.plans.materialize import checkpoint, repartition_and_checkpoint
from cartlore.plans.ordering import top_k_per_group
from cartlore.plans.sizing import prepare_lookup_table
from cartlore.plans.tasks import build_task_schema


class _PairFilter(NamedTuple):
    min_count: int
    min_share: float
    top: int | None


def co_occurrences(
    baskets: DataFrame,
    min_count: int = 1,
    *,
    min_share: float = 0.0,
    top: int | None = None,
) -> DataFrame:
    """Count item pairs in unweighted baskets.

    Returns ``[item, other, freq, item_freq, other_freq]``, with pairs in both directions.

    Args:
        min_count: minimum number of baskets that must contain both items.
        min_share: minimum fraction of ``item``'s baskets that must contain ``other``. The resulting
            count threshold is rounded down.
        top: maximum number of pairs to keep per item, ranked by ``freq`` descending and then
            ``other`` ascending. Adds the rank as ``place``.
    """
    baskets = repartition_and_checkpoint(baskets.select("items"))
    pair_filter = _PairFilter(min_count, min_share, top)
    item_stats = checkpoint(
        baskets.selectExpr("size(items) AS width", "explode(items) AS item")
        .groupBy("item")
        .agg(F.count("*").alias("freq"), F.sum("width").alias("load"))
        .filter(F.col("freq") >= min_count)
    )
    common_items, rare_load, is_split_by_freq = _split_common_and_rare_items(item_stats)
    pairs = _count_common_pairs(baskets, common_items, pair_filter)
    if rare_load:
        # A cell applies min_share to its own item, which is only safe if that item is the rarer one.
        cell_filter = (
            pair_filter if is_split_by_freq else pair_filter._replace(min_share=0.0)
        )
        pairs = pairs.unionByName(
            _count_rare_pairs(baskets, common_items, rare_load, cell_filter)
        )
    if top:
        pairs = top_k_per_group(pairs, ["item"], [F.desc("freq"), "other"], top)
    counts = item_stats.drop("load")
    return (
        pairs.join(counts.toDF("item", "item_freq"), "item")
        .join(counts.toDF("other", "other_freq"), "other")
        .filter(F.col("freq") >= F.floor(min_share * F.col("item_freq")))
    )


def _split_common_and_rare_items(
    item_stats: DataFrame,
) -> tuple[ItemDictionary, int, bool]:
    """Return the common items in item order, the rare items' summed basket sizes, and a flag.

    An item is common if it occurs in many baskets, or in baskets large enough to overload a cell.
    The flag indicates whether every common item is more frequent than every rare item.
    """
    freq_threshold = (item_stats.agg(F.sum("freq")).first()[0] or 0) // COMMON_ITEMS.of(
        item_stats
    ) + 1
    is_common = (F.col("freq") >= freq_threshold) | (
        F.col("load") > SLICE_VALUES.of(item_stats)
    )
    common_items = ItemDictionary(
        item_stats.filter(is_common).withColumn("freq", F.lit(0))
    )
    rare_load, n_low_freq_common = item_stats.agg(
        F.sum(F.when(~is_common, F.col("load"))),
        F.count_if(is_common & (F.col("freq") < freq_threshold)),
    ).first()
    return common_items, rare_load or 0, not n_low_freq_common


def _count_common_pairs(
    baskets: DataFrame, common_items: ItemDictionary, pair_filter: _PairFilter
) -> DataFrame:
    n_blocks = estimate_task_count(baskets, common_items.size**2)
    block_size = common_items.size // n_blocks + 1
    counter = make_stripe_counter(SLICE_VALUES.of(baskets))
    merger = make_stripe_merger(block_size, common_items.size, *pair_filter)
    encoded_pairs = (
        common_items.encode(baskets)
        .mapInArrow(counter, "rank int, others array<int>, freqs array<int>")
        .withColumn("block", F.expr(f"int(rank div {block_size})"))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(merger, "item long, other long, freq long")
    )
    return common_items.decode_single(
        common_items.decode_single(encoded_pairs, "item"), "other"
    )


def _count_rare_pairs(
    baskets: DataFrame,
    common_items: ItemDictionary,
    rare_load: int,
    pair_filter: _PairFilter,
) -> DataFrame:
    n_cells = estimate_task_count(baskets, rare_load)
    cell_expr = f"pmod(hash(item), {n_cells})"
    schema_template = baskets.selectExpr("items[0] AS item", "items[0] AS other")
    return (
        common_items.restrict(baskets.withColumn("whole", F.col("items")))
        .selectExpr("items", "array_except(whole, items) AS rare")
        .selectExpr("items || rare AS items", "size(items) AS n_common", "rare")
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(rare, item -> {cell_expr}))) AS cell",
        )
        .selectExpr(
            "cell",
            "items",
            "n_common",
            f"filter(rare, item -> {cell_expr} = cell) AS anchors",
        )
        .repartitionById(n_cells, "cell")
        .groupBy("cell")
        .applyInArrow(
            make_cell_counter(*pair_filter),
            build_task_schema(schema_template, freq="long"),
        )
    )


def find_affinity_groups(
    baskets: DataFrame, min_count: int, min_overlap: Fraction
) -> DataFrame:
    """Return ``[item, group_id, group_size]`` for the connected components of the item graph.

    Two items share an edge if they co-occur in at least ``min_count`` baskets and their Jaccard
    similarity is at least ``min_overlap``. ``group_id`` is the smallest item in the group.
    """
    union_freq = F.col("item_freq") + F.col("other_freq") - F.col("freq")
    edges = (
        co_occurrences(baskets, min_count, min_share=float(min_overlap))
        .filter(F.col("item") < F.col("other"))
        .filter(
            F.col("freq") * min_overlap.denominator
            >= union_freq * min_overlap.numerator
        )
    )
    members = connected_components(edges.select("item", "other")).toDF(
        "item", "group_id"
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(prepare_lookup_table(sizes), "group_id").select(
        "item", "group_id", "group_size"
    )


def find_substitutes(
    baskets: DataFrame, min_support: float, max_lift: Fraction
) -> DataFrame:
    """Return pairs of frequent items with ``lift <= max_lift``, even if they never co-occur."""
    with census_of(baskets, min_support) as stats:
        frequent_items = stats.frequent_items
        candidates = checkpoint(
            sibling_unions(frequent_items.select(F.array("item").alias("items")))
        )
        pair_counts = checkpoint(count_support(stats.baskets, candidates))
    # Use decimals because the product of two counts can overflow 64 bits.
    observed = F.col("freq_both").cast("decimal(18,0)") * stats.n_baskets
    expected = F.col("freq_a").cast("decimal(18,0)") * F.col("freq_b")
    return (
        pair_counts.select(F.get("items", 0), F.get("items", 1), "freq")
        .toDF("item_a", "item_b", "freq_both")
        .join(frequent_items.toDF("item_a", "freq_a"), "item_a")
        .join(frequent_items.toDF("item_b", "freq_b"), "item_b")
        .filter(observed * max_lift.denominator <= expected * max_lift.numerator)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .select("item_a", "item_b", "freq_a", "freq_b", "freq_both", "lift")
    )
