import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cartlore.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cartlore.llm.kernels import bloom
from tests.llm.corpus import CLASHING_COLUMNS, LONG_TEXT, EDGE_CASE_ROWS, doc_frame
from tests.support.frames import explain_plan, collect_rows

ROWS = [
    *((n, "Hot" if n % 3 == 0 else f"text {n}") for n in range(300)),
    *enumerate(["hOT", "É", "é", "hot ", LONG_TEXT.upper(), LONG_TEXT + "!"], 300),
    (None, "text 1"),
    *EDGE_CASE_ROWS,
]


def group_by_digest(rows):
    """Map each text digest to its document IDs and their maximum."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(doc_id)
    return {
        digest: (ids, max(set(ids) - {None}, default=None))
        for digest, ids in groups.items()
    }


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 8], ids=["roomy filter", "full filter"]
)
def test_keeps_max_id_per_duplicate_group(spark, filter_bytes):
    assert collect_rows(
        find_exact_duplicates(doc_frame(spark, ROWS), filter_bytes)
    ) == Counter(
        (doc_id, keep_id, len(ids), doc_id == keep_id, digest)
        for digest, (ids, keep_id) in group_by_digest(ROWS).items()
        for doc_id in ids
    )


def test_deduplicates_with_partial_reduction_before_shuffle(spark):
    deduped_df = drop_exact_duplicates(doc_frame(spark, ROWS))
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert "Partial" in explain_plan(deduped_df)
    assert explain_plan(deduped_df).count(") ArrowEvalPython") == 2
    expected = {
        digest: ([keep_id], keep_id)
        for digest, (_, keep_id) in group_by_digest(ROWS).items()
    }
    assert (
        group_by_digest(collect_rows(deduped_df, "doc_id", "text").elements())
        == expected
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives():
    hashes = np.array(
        [hashlib.sha256(b"%d" % n).digest() for n in range(100_000)], object
    )
    n_words = 4 * len(hashes) + 1
    in_batch, in_task, across_tasks = np.split(hashes[:3_000], 3)
    tasks = [
        [np.append(hashes[:50_000], in_batch), in_task],
        [hashes[50_000:], across_tasks],
        [],
    ]
    batches = ([pa.record_batch({"hash": chunk}) for chunk in task] for task in tasks)
    (merged_filter,) = bloom.merge(
        sketch
        for task in batches
        for sketch in bloom.build_partial_filter(n_words, task)
    )
    assert len(merged_filter) <= 3_000
    folded_filter, (word_indices, duplicate_bits) = np.zeros(750, np.uint64), map(
        np.array, merged_filter.columns
    )
    np.bitwise_or.at(
        folded_filter, word_indices % len(folded_filter), duplicate_bits.view(np.uint64)
    )
    is_candidate = np.array(
        bloom.may_repeat(folded_filter, n_words, pa.array(hashes)).tolist()
    )
    assert is_candidate[:3_000].all()
    assert is_candidate[3_000:].mean() < 0.01


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(find_exact_duplicates(doc_frame(spark, [])))
