import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from cartlore.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns
from tests.support.frames import make_frame, collect_rows

SCHEMA = "doc_id long, text string, source string, quality double"


def document_frame(spark, rows):
    return with_clashing_columns(make_frame(spark, SCHEMA, rows))


def collect_by_shard(assignments_df):
    """Collect each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(assignments_df.collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_balances_shards_despite_skewed_source_and_duplicate_rows(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "a", "b", "c", None], [3, 1, 1, 1, 1], k=4_000)
    rows = [
        (n, f"{n % 3_000}" * (1 + n % 20), source, rng.random())
        for n, source in enumerate(sources)
    ]
    rows += [(-1, "the same row " * 4, "a", 0.5)] * 2_000
    shards = collect_by_shard(
        shard_documents(document_frame(spark, rows), ["source", "quality"], n_shards=5)
    )
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(5)]
    assert sum(shard_sizes) == sum(len(text) + 16 for _, text, *_ in rows)
    assert max(shard_sizes) - min(shard_sizes) <= 2 * 2 * 96
    shard_by_doc_id = {
        row.doc_id: shard for shard, shard_rows in shards.items() for row in shard_rows
    }
    assert all(shard_by_doc_id[n] == shard_by_doc_id[n + 3_000] for n in range(1_000))
    assert all(shard_rows == sorted(shard_rows) for shard_rows in shards.values())


def test_splits_on_widest_dimension_until_leaves_reach_target_size(spark):
    rows = [(8 * x + y, f"{x}{y}", x, 1000 * y) for x in range(8) for y in range(8)]
    docs_df = make_frame(spark, "doc_id long, text string, x int, y long", rows)
    assignments_df = shard_documents(docs_df, ["x", "y"], target_bytes=16 * 18)
    quadrants = ((doc_id, 2 * (x >= 4) + (y >= 4000)) for doc_id, _, x, y in rows)
    assert collect_rows(assignments_df, "doc_id", "shard") == Counter(quadrants)


def test_writes_edge_case_rows_to_assigned_slots(spark, tmp_path):
    quality_scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.0,
        1e308,
        -1e308,
        1.0,
        2.0,
    ]
    rows = [
        (*row, None, quality)
        for row, quality in zip(EDGE_CASE_ROWS, quality_scores, strict=True)
    ]
    docs_df = document_frame(spark, rows)
    assignments_df = shard_documents(docs_df, ["source", "quality"], n_shards=3)
    assigned_rows = [
        row
        for shard_rows in collect_by_shard(assignments_df).values()
        for row in shard_rows
    ]
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter(row[:3] for row in assigned_rows) == expected
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert collect_rows(written_df, "doc_id", "shard", "slot") == collect_rows(
        assignments_df, "doc_id", "shard", "slot"
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert not collect_rows(
        shard_documents(document_frame(spark, []), ["source"], n_shards=3)
    )
    with pytest.raises(ValueError, match="positive"):
        shard_documents(document_frame(spark, []), [], n_shards=0)
