"""Tests for streaming queries with incremental, out-of-order input and mid-batch failures."""

import random
import shutil
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlore.queries import streams, streams_sql
from cartlore.streaming.items import BasketFileIngest, DailyFrequentItems
from cartlore.streaming.patterns import HeavyHitterPairs
from cartlore.streaming.weekly import WindowItemsets
from tests.support import plain
from tests.support.duck import assert_matches_sql
from tests.support.failures import crash_at_commit, no_broadcast_left
from tests.support.frames import (
    at,
    basket_frame,
    collect_itemset_counts,
    make_frame,
    random_sets,
    collect_rows,
)

N_DELIVERIES = 3
# Query name -> (streaming source tables, last table committed in each micro-batch).
STREAMS = {
    "stream_recommend_profiles": (["profiles"], "recommendations"),
    "stream_refresh_recommendations": (["profile_changes"], "recommendations"),
    "stream_next_item_in_basket": (["basket_scans"], "steps"),
    "stream_session_baskets": (["basket_scans"], "visits"),
    "stream_offer_conversions": (["offer_log", "basket_scans"], "outcomes"),
    "stream_daily_frequent_items": (["baskets"], "frequent_items"),
    "stream_window_itemsets": (["baskets"], "itemsets"),
    "stream_retrain_and_recommend": (["baskets"], "recommendations"),
    "stream_rule_confidence": (["baskets"], "rule_counts"),
}


def deliver(source_path, target_dir, batch_idx):
    """Shuffle the source rows with a fixed seed and write one of N_DELIVERIES batches."""
    table = pq.read_table(source_path)
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    target_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(shuffled_indices[batch_idx::N_DELIVERIES]),
        target_dir / f"{batch_idx}.parquet",
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_late_data_and_crash(
    spark, sample_data, tmp_path, name
):
    (source_tables, last_table), data_dir = STREAMS[name], sample_data / "sf0.001"
    for table in {"profiles", "rule_book"} - set(source_tables):
        shutil.copy(data_dir / f"{table}.parquet", tmp_path)

    def run_query():
        return getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "state"))

    for batch_idx in range(N_DELIVERIES):
        for table in source_tables:
            deliver(
                data_dir / f"{table}.parquet", tmp_path / f"{table}.parquet", batch_idx
            )
        if batch_idx == 1:
            with crash_at_commit(last_table), pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                run_query()
        result_df = run_query()
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), data_dir)


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = BasketFileIngest(
        spark, str(input_dir), str(tmp_path / "state"), min_support=0.5
    )
    # The malformed lines are synthetic test data.
    (input_dir / "b.txt").write_text("1 2\n1\n1 x\n1 3\n")
    assert list(collect_rows(job.catch_up())) == [(1, 3, 0, 3)]
    (input_dir / "a.txt").write_text("\n2\n2\n2 2\n")
    with crash_at_commit("frequent_items"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.catch_up()
    assert sorted(collect_rows(job.catch_up())) == [(1, 3, 1, 6), (2, 4, 0, 6)]
    assert job.baskets.read().count() == 6
    quarantined_rows = collect_rows(
        job.quarantine.read(), "file_name", "line_no", "reason"
    )
    assert quarantined_rows == {
        ("a.txt", 1, "blank"): 1,
        ("b.txt", 3, "not_integer"): 1,
    }


def test_heavy_hitter_pairs_stay_within_error_bound_under_drift(spark, tmp_path):
    min_support = 0.06
    max_error = 0.02
    input_dir = str(tmp_path / "inbox")
    # Pair (70, 71) starts too rare to track and becomes a heavy hitter; (80, 81) stops occurring.
    batches = [
        random_sets(n_rising, 400 - n_rising - n_falling, 60)
        + [[70, 71]] * n_rising
        + [[80, 81]] * n_falling
        for n_rising, n_falling in ((7, 20), (8, 0), (60, 0))
    ]
    for batch in batches:
        basket_frame(spark, batch).write.mode("append").parquet(input_dir)
        baskets_df = spark.readStream.schema("items array<long>").parquet(input_dir)
        job = HeavyHitterPairs(
            baskets_df, str(tmp_path / "state"), min_support, max_error
        )
        actual = collect_rows(job.catch_up())
    exact_counts = Counter(
        pair
        for batch in batches
        for basket in batch
        for pair in combinations(sorted(basket), 2)
    )
    heavy_hitters = {
        pair for pair, freq in exact_counts.items() if freq >= min_support * 1_200
    }
    assert {(70, 71)} <= heavy_hitters <= {(a, b) for a, b, _, _ in actual}
    for a, b, estimate, n_baskets in actual:
        assert n_baskets == 1_200
        assert exact_counts[a, b] >= (min_support - max_error) * n_baskets
        assert 0 <= exact_counts[a, b] - estimate <= max_error * n_baskets
    assert job.summary.read().count() < len(exact_counts) / 5


def test_heavy_hitter_state_stays_bounded_with_small_batches_and_large_baskets(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_idx in range(6):
        baskets = [[1, 2]] * 69 + [
            list(range(1_000 * batch_idx, 1_000 * (batch_idx + 1)))
        ]
        pq.write_table(pa.table({"items": baskets}), input_dir / f"{batch_idx}.parquet")
    reader = spark.readStream.schema("items array<long>").option(
        "maxFilesPerTrigger", 1
    )
    job = HeavyHitterPairs(
        reader.parquet(str(input_dir)), str(tmp_path / "state"), 0.02, 0.005
    )
    with crash_at_commit("n_baskets"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.catch_up()
    assert list(collect_rows(job.catch_up())) == [(1, 2, 6 * 69 + 1, 420)]
    for version in range(1, 7):
        assert job.summary.read(version).count() <= 1
        assert (
            sum(weight for _, weight in collect_rows(job.open_bucket.read(version)))
            < 200
        )


def deliver_receipts(spark, input_dir, rows):
    schema = "basket_id long, bought_at timestamp, item_ids array<long>"
    make_frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    return spark.readStream.schema(schema).parquet(str(input_dir))


def test_drops_duplicates_and_counts_arbitrarily_late_rows(spark, tmp_path):
    first_row = (0, at(0), [7])
    next_year_row = (1, at(600_000), [7])
    late_row = (2, at(1), [7])
    for batch in ([first_row, next_year_row], [first_row, late_row]):
        receipts_df = deliver_receipts(spark, tmp_path / "inbox", batch)
        daily_items_df = DailyFrequentItems(
            receipts_df, str(tmp_path / "state")
        ).catch_up()
    assert min(collect_rows(daily_items_df)) == (at(0).date(), 7, 2, 2, 0)


def test_week_is_rescanned_only_when_infrequent_item_becomes_frequent(spark, tmp_path):
    baskets, n_weeks_read = [], []
    for batch in ([[1, 2]] * 9 + [[1, 3]], [[1, 2]], [[3]] * 4 + [[1, 3]] * 5):
        rows = [
            (basket_id, at(basket_id), items)
            for basket_id, items in enumerate(batch, len(baskets))
        ]
        receipts_df = deliver_receipts(spark, tmp_path / "inbox", rows)
        job = WindowItemsets(
            receipts_df, str(tmp_path / "state"), 0.3, min_count=1, n_weeks=1
        )
        baskets += batch
        with patch.object(job, "received_in", wraps=job.received_in) as read_spy:
            assert collect_itemset_counts(job.catch_up()) == plain.itemsets(
                baskets, 0.3
            )
        n_weeks_read.append(read_spy.call_args.args[0].count())
    assert n_weeks_read == [0, 0, 1]


def test_stream_releases_broadcast_rules_on_stop(spark, sample_data):
    with no_broadcast_left():
        streams.stream_recommend_profiles(spark, str(sample_data / "sf0.001"))
