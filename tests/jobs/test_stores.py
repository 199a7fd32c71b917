"""Tests for jobs that persist rules, itemsets or profiles between runs."""

from unittest.mock import patch

import pytest

from cartlore.jobs.itemset_store import ItemsetStore
from cartlore.jobs.profile_store import ProfileStore
from cartlore.jobs.resumable_run import ResumableRun
from cartlore.jobs.settings import RunSettings
from cartlore.plans.limits import MIN_SLICE_COUNT
from cartlore.sources.text import lines_from_table
from tests.support import plain
from tests.support.failures import Crash, crash_at_commit
from tests.support.frames import (
    at,
    basket_frame,
    collect_itemset_counts,
    make_frame,
    profile_frame,
    random_sets,
    collect_rows,
)


def line_frame(spark, *lines):
    rows = [("D.dat", 100 * index, line) for index, line in enumerate(lines)]
    return lines_from_table(
        make_frame(spark, "file_name string, byte_offset long, line string", rows)
    )


def change_frame(spark, *changes):
    schema = "change_id long, user_id long, item_id long, change_type string, changed_at timestamp"
    return make_frame(spark, schema, changes)


def test_restart_skips_mining_and_is_idempotent(spark, tmp_path):
    lines = line_frame(spark, "1 2", "1 2", "1 3", "1")
    profiles = profile_frame(spark, [[1], []])
    ResumableRun(spark, str(tmp_path)).train(lines)
    with patch.object(RunSettings, "mine", side_effect=AssertionError("mined again")):
        first_result = collect_rows(
            ResumableRun(spark, str(tmp_path)).finish(lines, profiles)
        )
        files_before = set(tmp_path.rglob("*"))
        second_result = collect_rows(
            ResumableRun(spark, str(tmp_path)).finish(lines, profiles)
        )
    assert first_result == second_result == {(0, 2, 0.5): 1, (1, None, None): 1}
    assert set(tmp_path.rglob("*")) == files_before


def test_retrains_after_incomplete_save_or_changed_settings_or_input(spark, tmp_path):
    lines = line_frame(spark, "1 2", "1 3")
    folder = str(tmp_path)
    with crash_at_commit("manifest"), pytest.raises(Crash):
        ResumableRun(spark, folder).train(lines)
    model_paths = {str(path) for path in tmp_path.glob("model-*")}
    model_paths.add(ResumableRun(spark, folder).train(lines))
    model_paths.add(
        ResumableRun(spark, folder, RunSettings(min_support=0.5)).train(lines)
    )
    model_paths.add(ResumableRun(spark, folder).train(line_frame(spark, "1 2", "1 4")))
    assert len(model_paths) == 4


@pytest.mark.parametrize("trusted_count", [1, 1_000], ids=["large", "small"])
def test_incremental_itemsets_match_full_recompute(
    spark, tmp_path, limits, trusted_count
):
    limits({MIN_SLICE_COUNT: trusted_count})
    first_batch = random_sets(1, 100)
    second_batch = [[10 - item for item in basket] for basket in random_sets(2, 70)]
    baskets = basket_frame(spark, first_batch + second_batch)
    store = ItemsetStore(spark, str(tmp_path), 0.1)
    store.deliver(baskets.filter("basket_id < 100"))
    overlapping_batch = baskets.filter("basket_id >= 90")
    with crash_at_commit("itemsets"), pytest.raises(Crash):
        store.deliver(overlapping_batch)
    statuses = collect_rows(store.deliver(overlapping_batch), "status")
    assert set(statuses) == {("added",), ("dropped",), ("kept",)}
    files_before = set(tmp_path.rglob("*"))
    store.deliver(overlapping_batch)
    assert set(tmp_path.rglob("*")) == files_before
    assert collect_itemset_counts(store.read()) == plain.itemsets(
        first_batch + second_batch, 0.1
    )
    with pytest.raises(ValueError, match="another support"):
        ItemsetStore(spark, str(tmp_path), 0.2).deliver(baskets)


def test_small_batch_with_long_basket_merges_without_mining(spark, tmp_path):
    first_batch = [[1, 2, 3]] * 9 + [[4]] * 91
    second_batch = [[1, 2, 3]] + [[5]] * 8
    baskets = basket_frame(spark, [*first_batch, *second_batch, list(range(1, 500))])
    store = ItemsetStore(spark, str(tmp_path), 0.099)
    store.deliver(baskets.filter("basket_id < 100"))
    with patch(
        "cartlore.jobs.itemset_store.mine_itemsets", side_effect=AssertionError("mined")
    ):
        store.deliver(baskets)
    assert collect_itemset_counts(store.read()) == plain.itemsets(
        [*first_batch, *second_batch, [1, 2, 3, 4, 5]], 0.099
    )
    assert (1, 2, 3) in collect_itemset_counts(store.read())


def test_replayed_or_stale_changes_leave_profiles_unchanged(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.start_from(profile_frame(spark, [[1, 2], [5]]))
    changes = change_frame(
        spark,
        (11, 0, 1, "add", at(5)),
        (12, 0, 1, "remove", at(5)),
        (13, 0, 3, "add", at(1)),
        (14, 1, 5, "remove ", at(1)),
        (15, 1, 6, "add", None),
        (16, 7, 4, "remove", at(1)),
    )
    expected = [(0, (2, 3), 1, 1), (1, (5,), 0, 0), (7, (), 0, 0)]
    assert sorted(collect_rows(store.apply(changes))) == expected
    files_before = set(tmp_path.rglob("*"))
    store.apply(changes)
    store.apply(change_frame(spark, (99, 0, 1, "add", at(4))))
    assert set(tmp_path.rglob("*")) == files_before
