"""Partition a corpus into shards of similar byte size using a k-d tree over its metadata.

Each tree node covers a range of shards. It splits along its widest dimension at the weighted
median, or at the corresponding quantile for an odd shard count. All nodes of a level split
together. Exact medians are found by iteratively refining histograms that are aggregated map-side,
so the search shuffles no input rows and the texts are read once. Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from cartlore.llm.columns import typed_literal
from cartlore.plans.limits import estimate_task_count
from cartlore.plans.materialize import checkpoint, summarized
from cartlore.plans.ordering import with_position
from cartlore.plans.sizing import prepare_lookup_table

# Per-row overhead in bytes, added to the text size.
ROW_OVERHEAD = 16
# The shard count is capped because the tree is embedded in the query plan, two numbers per shard.
MAX_SHARDS = 1 << 18
# A point's key along a dimension is its coordinate, followed by a tie-breaking hash.
COORDINATE_BITS, TIE_BITS = 20, 42
# Histogram bin budget per tree level, and the minimum and maximum number of bins per node.
LEVEL_BINS = 1 << 19
MIN_BINS = 1 << 5
MAX_BINS = 1 << 14
# Colocate duplicates up to this fraction of a shard, or the largest document's size if greater.
MAX_GROUP_SHARE = 0.02


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Return ``[doc_id, size, text_crc32, shard, slot]`` per row, with zero-based shards and slots.

    Each shard holds about ``target_bytes``, or an equal share if ``n_shards`` is given. The tree
    splits on ``size`` and the ``dimensions`` columns. Numbers and timestamps are ordered by value,
    other types by hash; null, NaN and infinite values sort first. Each dimension's range is
    normalized by its corpus-wide range, and ties go to the first dimension.

    Null text counts as empty. Duplicate texts share a shard unless their combined size would skew
    it. Slots are ordered by ``doc_id``, nulls first, and each duplicate row gets its own slot. Some
    shards are empty if there are too few rows. Other columns are ignored.
    """
    if target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError("target_bytes and n_shards must be positive")
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD
    values = [
        *(_hash_to_double(docs, name) for name in dimensions),
        size.cast("double"),
    ]
    axes = range(len(values))
    rows, stats = summarized(
        docs.select(
            "doc_id",
            size.alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("tie"),
            F.array(*values).alias("point"),
        ),
        n_rows=F.count("*"),
        n_bytes=F.coalesce(F.sum("size"), F.lit(0)),
        largest=F.coalesce(F.max("size"), F.lit(0)),
        low=F.array(*(F.min(F.col("point")[axis]) for axis in axes)),
        high=F.array(*(F.max(F.col("point")[axis]) for axis in axes)),
    )
    n_shards = n_shards or max(1, -(-stats.n_bytes // target_bytes))
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{n_shards} shards are more than {MAX_SHARDS}; raise target_bytes"
        )
    max_group_bytes = max(stats.largest, MAX_GROUP_SHARE * stats.n_bytes / n_shards)
    point = F.array(*map(_quantize_axis, axes, stats.low, stats.high))
    points = _colocate_duplicates(rows.withColumn("point", point), max_group_bytes)
    tiebreaker = F.shiftrightunsigned("tie", 64 - TIE_BITS)
    keys = F.transform(
        "point", lambda coordinate: F.shiftleft(coordinate, TIE_BITS) + tiebreaker
    )
    points = points.withColumn("keys", keys).drop("point", "tie")
    points = checkpoint(points.coalesce(estimate_task_count(rows, stats.n_rows)))
    return _with_slots(
        points.withColumn("shard", _build_partition_tree(points, axes, n_shards)),
        n_shards,
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write the documents as Parquet under ``output_dir/shard=N``, sorted by slot.

    Rows with the same ID and text are treated as duplicates, and one of them fills all their slots.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    join_key = F.struct("doc_id", F.crc32(text).alias("text_crc32")).alias("key")
    keyed_docs = docs.drop("shard", "slot").select(join_key, F.struct("*").alias("row"))
    slots = assignments.select(
        F.struct("doc_id", "text_crc32").alias("key"), "shard", "slot"
    )
    joined = slots.join(keyed_docs.dropDuplicates(["key"]), "key").select(
        "row.*", "shard", "slot"
    )
    ordered = joined.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(output_dir)


def _hash_to_double(docs: DataFrame, name: str) -> Column:
    if isinstance(docs.schema[name].dataType, (NumericType, TimestampType)):
        value = docs[name].cast("double")
        return F.when(F.abs(value) < float("inf"), value)
    return F.when(docs[name].isNotNull(), F.xxhash64(docs[name]).cast("double"))


def _quantize_axis(axis: int, low: float | None, high: float | None) -> Column:
    """Quantize a coordinate in ``[low, high]`` to an integer starting at 1. Nulls map to 0."""
    half_width = high / 2 - low / 2 if low != high else 1
    normalized = (F.col("point")[axis] / 2 - (low or 0) / 2) / half_width
    return F.coalesce(F.floor(normalized * ((1 << COORDINATE_BITS) - 2)) + 1, F.lit(0))


def _colocate_duplicates(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Map each small duplicate group to one point, and salt the tiebreaker of oversized groups."""
    groups = df.groupBy("tie").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("weight"),
        F.min("point").alias("shared"),
    )
    df = df.join(prepare_lookup_table(groups.filter("n > 1")), "tie", "left")
    is_oversized = F.coalesce(F.col("weight") > max_group_bytes, F.lit(False))
    colocated = df.filter(~is_oversized).withColumn(
        "point", F.coalesce("shared", "point")
    )
    oversized = with_position(
        df.filter(is_oversized), ["tie", "doc_id", "point"], "number"
    )
    oversized = oversized.withColumn("tie", F.xxhash64("tie", "number")).drop("number")
    return colocated.unionByName(oversized).drop("n", "weight", "shared")


def _build_partition_tree(points: DataFrame, axes: range, n_shards: int) -> Column:
    """Build the k-d tree and return an expression that maps each point to its shard.

    Nodes are indexed by their first shard, and splits by the node's middle shard.
    """
    splits, n_leaves, depth = [{"axis": 0, "cut": 0}] * n_shards, {0: n_shards}, 0
    min_keys = F.array(*(F.min(F.col("keys")[axis]) for axis in axes))
    max_keys = F.array(*(F.max(F.col("keys")[axis]) for axis in axes))
    while n_left := {node: count // 2 for node, count in n_leaves.items() if count > 1}:
        assigned = points.withColumn("shard", _traverse_tree(splits, depth))
        searches = {}
        extents = assigned.groupBy("shard").agg(F.sum("size"), min_keys, max_keys)
        for node, weight, low, high in extents.collect():
            if node in n_left:
                axis = max(
                    axes, key=lambda i: (high[i] >> TIE_BITS) - (low[i] >> TIE_BITS)
                )
                target_weight = weight * n_left[node] // n_leaves[node]
                searches[node] = dict(
                    axis=axis, wanted=target_weight, low=low[axis], high=high[axis]
                )
        for node, split_key in _find_weighted_splits(
            assigned, searches, n_shards
        ).items():
            splits[node + n_left[node]] = {
                "axis": searches[node]["axis"],
                "cut": split_key,
            }
        n_leaves |= n_left | {
            node + count: n_leaves[node] - count for node, count in n_left.items()
        }
        depth += 1
    return _traverse_tree(splits, depth)


def _traverse_tree(splits: list[dict[str, int]], depth: int) -> Column:
    """Traverse the tree using a point's ``keys`` and return the node reached at ``depth``."""
    tree = typed_literal(splits, "array<struct<axis: int, cut: long>>")

    def select_child(bounds: Column, _: Column) -> Column:
        middle = F.shiftright(bounds[0] + bounds[1], 1)
        is_left = F.col("keys")[tree[middle]["axis"]] < tree[middle]["cut"]
        return F.when(is_left, F.array(bounds[0], middle)).otherwise(
            F.array(middle, bounds[1])
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), depth), F.lit([0, len(splits)]), select_child
    )[0]


def _find_weighted_splits(
    points: DataFrame, searches: dict[int, dict], n_shards: int
) -> dict[int, int]:
    """Find each node's split key on ``axis`` so that the weight below it is closest to ``wanted``.

    Each pass bins the keys from ``low`` to ``high``, then narrows the search to the target bin.
    """
    split_keys = {}
    while searches:
        by_node = [searches.get(node) for node in range(n_shards)]
        search = typed_literal(
            by_node, "array<struct<axis: int, wanted: long, low: long, high: long>>"
        )
        search = search[F.col("shard")]
        key = F.get("keys", search["axis"])
        n_bins = min(max(LEVEL_BINS // len(searches), MIN_BINS), MAX_BINS)
        width = search["high"] - search["low"]
        bin_index = F.width_bucket(key - search["low"], F.lit(0), width, n_bins)
        bins = points.groupBy("shard", bin_index, key > search["high"]).agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("size").alias("weight"),
        )
        weight_before = F.sum("weight").over(
            Window.partitionBy("shard").orderBy("low")
        ) - F.col("weight")
        remaining_weight = (search["wanted"] - weight_before).alias("rest")
        bins = bins.select("shard", "low", "high", "weight", remaining_weight)
        target_bins = bins.filter("0 <= rest AND rest < weight").collect()
        split_keys |= {
            row.shard: row.low + (2 * row.rest > row.weight) for row in target_bins
        }
        searches = {
            node: searches[node] | {"low": low, "high": high}
            for node, low, high, *_ in target_bins
            if low < high
        }
    return split_keys


def _with_slots(points: DataFrame, n_shards: int) -> DataFrame:
    columns = ["doc_id", "size", "text_crc32", "shard"]
    sort_columns = ["shard", "doc_id", "text_crc32", "size"]
    ordered = with_position(points.select(*columns), sort_columns, "position")
    shard_starts = dict(ordered.groupBy("shard").agg(F.min("position")).collect())
    offsets = typed_literal(
        [shard_starts.get(shard, 0) for shard in range(n_shards)], "array<long>"
    )
    return ordered.select(
        *columns, (F.col("position") - offsets[F.col("shard")]).alias("slot")
    )
