"""Tests for the planning helpers that keep jobs parallel and fault-tolerant."""

import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlore.plans.limits import BROADCAST_BLOCKS, BROADCAST_VALUES
from cartlore.plans.materialize import (
    CHECKPOINT_DIR_KEY,
    cached,
    unique_checkpoint_path,
    get_checkpoint_dir,
)
from cartlore.plans.ordering import (
    top_k_per_group,
    with_position,
    with_exclusive_prefix_sum,
)
from cartlore.plans.sizing import measured, split_oversized_groups
from cartlore.sources.tables import read_baskets
from tests.support.frames import (
    basket_frame,
    make_frame,
    explain_plan,
    collect_rows,
    disable_partition_coalescing,
)


def test_positions_and_prefix_sums_are_global_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 500)
    df = make_frame(spark, "value long", zip(values))
    sorted_values = sorted(values, reverse=True)
    with disable_partition_coalescing(spark):
        numbered_df = with_position(df, [F.desc("value")], "position", start=1)
        prefix_sum_df = with_exclusive_prefix_sum(
            df, [F.desc("value")], "value", "before"
        )
    assert collect_rows(numbered_df, "position", "value") == Counter(
        enumerate(sorted_values, 1)
    )
    assert collect_rows(prefix_sum_df) == Counter(
        zip(sorted_values, accumulate(sorted_values, initial=0))
    )
    assert "SinglePartition" not in explain_plan(numbered_df) + explain_plan(
        prefix_sum_df
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000).withColumn("key", F.expr("id % 2"))
    assert "Partial" in explain_plan(top_k_per_group(df, ["key"], ["id"], 100))


def test_table_size_includes_array_string_and_binary_lengths(spark):
    df = make_frame(
        spark, "items array<long>, note string", [([1, 2, 3], "x" * 80), (None, None)]
    )
    size = measured(df)
    assert (size.n_rows, size.n_values) == (2, 15)
    assert measured(df.selectExpr("binary(note)")).n_values == 12


def test_broadcast_respects_size_and_block_limits(spark, limits):
    size = measured(basket_frame(spark, [[1, 2, 3]] * 100))
    limits({BROADCAST_VALUES: 100})
    blocks = [block.value for block in size.broadcast_blocks()]
    assert not size.fits_broadcast
    assert len(blocks) == 4
    assert sorted(n for block in blocks for n in block["basket_id"].to_pylist()) == [
        *range(100)
    ]
    limits({BROADCAST_BLOCKS: 3})
    assert size.broadcast_blocks() == []


def test_split_oversized_groups_preserves_all_rows(spark):
    df = make_frame(spark, "key long", zip([1] * 5 + [2] * 4 + [3]))
    regular_df, oversized_df = split_oversized_groups(df, "key", F.count("*"), 4)
    assert (collect_rows(regular_df), collect_rows(oversized_df)) == (
        {(2,): 4, (3,): 1},
        {(1,): 5},
    )
    assert split_oversized_groups(df, "key", F.count("*"), 5)[1] is None


def test_checkpoint_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in unique_checkpoint_path(spark, "output")


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_cached_context_unpersists_only_on_outer_exit(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_read_baskets_supports_predicate_pushdown_and_column_pruning(
    spark, sample_data
):
    baskets_df = read_baskets(spark, str(sample_data / "sf0.001"), "store_id")
    plan = explain_plan(baskets_df.filter("store_id = 7"))
    assert "EqualTo(store_id,7)" in plan
    assert "user_id" not in plan
