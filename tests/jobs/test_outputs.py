"""Tests for the files that jobs write in addition to the DataFrames they return."""

from unittest.mock import patch

import pytest

from cartlore import generate_rules
from cartlore.jobs import loading, table_run
from cartlore.operators import counting
from tests.support.frames import (
    basket_frame,
    make_frame,
    itemset_frame,
    collect_rows,
    rule_frame,
    read_output_lines,
)


def read_sorted_rows(spark, path, *columns):
    return sorted(collect_rows(spark.read.parquet(str(path)), *columns))


def test_export_named_baskets_writes_text_and_dictionary(spark, tmp_path):
    product_names = enumerate(["tea", "tea", "Tea", "jam", None, "unsold"])
    line_items = [
        (30, 0),
        (4, 0),
        (4, 1),
        (4, 2),
        (10, 3),
        (11, 4),
        (12, 99),
        (13, None),
    ]
    loading.export_named_baskets(
        make_frame(spark, "basket_id long, product long", line_items),
        make_frame(spark, "product long, name string", product_names),
        str(tmp_path),
    )
    assert read_output_lines(tmp_path / "D.dat") == ["1 2", "3", "1"]
    assert read_sorted_rows(spark, tmp_path / "dictionary") == [
        (1, "tea", 2),
        (2, "Tea", 1),
        (3, "jam", 1),
    ]


def test_compact_baskets_preserves_total_weight(spark, tmp_path):
    baskets = basket_frame(spark, [[4, 8], [4, 8, 9], [8], [7], []])
    loading.compact_baskets(baskets, 0.4, str(tmp_path))
    assert read_sorted_rows(spark, tmp_path / "codes", "ranks", "weight") == [
        ((), 2),
        ((0,), 1),
        ((0, 1), 2),
    ]
    assert read_sorted_rows(spark, tmp_path / "dictionary", "rank", "item") == [
        (0, 8),
        (1, 4),
    ]


def test_publish_normalizes_valid_rules_and_quarantines_invalid_unchanged(
    spark, tmp_path
):
    rules = rule_frame(spark, [([3, 2, 3], 1, 0.5), ([3, 1], 1, 0.5)])
    loading.publish_rules(rules, str(tmp_path))
    assert read_sorted_rows(spark, tmp_path / "rules", "antecedent", "rule_no") == [
        ((2, 3), 1)
    ]
    quarantined = read_sorted_rows(
        spark, tmp_path / "quarantine", "antecedent", "status"
    )
    assert quarantined == [((3, 1), "bad_consequent")]


def test_merge_tallies_quarantines_null_or_non_positive_weights(spark, tmp_path):
    rows = [([2, 1, None], 5), ([7], 0), ([8], -1), ([9], None), (None, 2)]
    tallies = make_frame(spark, "item_ids array<long>, weight long", rows)
    loading.merge_tallies(basket_frame(spark, [[1, 2]]), tallies, str(tmp_path))
    assert read_sorted_rows(spark, tmp_path / "merged") == [((), 2), ((1, 2), 6)]
    assert read_sorted_rows(spark, tmp_path / "quarantine", "item_ids") == [
        ((7,),),
        ((8,),),
        ((9,),),
    ]


def test_export_model_text_writes_itemsets_and_rules(spark, tmp_path):
    itemsets = itemset_frame(spark, {(1,): 4, (2,): 2, (1, 2): 2})
    table_run.export_model_text(itemsets, generate_rules(itemsets), str(tmp_path))
    assert read_output_lines(tmp_path / "itemsets") == ["{1}: 4", "{2,1}: 2", "{2}: 2"]
    assert read_output_lines(tmp_path / "rules") == ["{1} => 2: 0.5", "{2} => 1: 1.0"]


def test_cross_check_reports_mismatches_between_miners(spark, tmp_path):
    miner_counts = [{(1,): 4, (2,): 3, (3,): 2}, {(1,): 4, (2,): 9}]
    mock_results = [itemset_frame(spark, counts) for counts in miner_counts]
    with patch.object(table_run, "mine_itemsets", side_effect=mock_results):
        summary = table_run.cross_check_miners(
            basket_frame(spark, [[1]]), 0.5, str(tmp_path)
        )
    assert list(collect_rows(summary)) == [(1, 3, 2, 1, 9)]
    assert read_sorted_rows(spark, tmp_path / "differences") == [
        ((2,), 3, 9),
        ((3,), 2, None),
    ]


def test_cross_check_logs_mismatch_count(spark, tmp_path, caplog):
    mock_results = [
        itemset_frame(spark, counts)
        for counts in ({(1,): 4, (2,): 3}, {(1,): 4, (3,): 3})
    ]
    with patch.object(table_run, "mine_itemsets", side_effect=mock_results):
        table_run.cross_check_miners(basket_frame(spark, [[1]]), 0.5, str(tmp_path))
    assert "2 itemsets differ" in caplog.messages


@pytest.mark.parametrize("second", ["join", "mllib"])
def test_cross_check_counts_items_once_with_nulls_and_duplicates(
    spark, tmp_path, second
):
    baskets = basket_frame(
        spark, [None, [], [None], [2, 1, 1, None], [2, 1, 1, None], [1, 3]]
    )
    with patch.object(
        counting, "summarized", wraps=counting.summarized
    ) as summarized_spy:
        summary = table_run.cross_check_miners(baskets, 0.3, str(tmp_path), second)
    assert sorted(collect_rows(summary)) == [(1, 2, 2, 2, 5), (2, 1, 1, 1, 2)]
    assert read_sorted_rows(spark, tmp_path / "differences") == []
    assert summarized_spy.call_count == 1


def test_cross_check_returns_no_rows_for_empty_input(spark, tmp_path):
    assert table_run.cross_check_miners(
        basket_frame(spark, []), 0.5, str(tmp_path)
    ).isEmpty()
    assert read_sorted_rows(spark, tmp_path / "differences") == []
