import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cartlore.llm import jaccard_join
from cartlore.llm.jaccard_join import JaccardJoin
from cartlore.llm.kernels import shingles
from cartlore.llm.links import compare_in_tiles
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    doc_frame,
    brute_force_components,
    generate_text,
)
from tests.support.frames import collect_rows


def number_range_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


TEXTS = [
    *(generate_text(n, 60) + " a footer that all of these share" for n in range(40)),
    *(apply_random_edits(generate_text("hot", 200), n, n % 5) for n in range(90)),
    # A transitive chain with disjoint endpoints, then a pair at Jaccard similarity 0.8 and one just below.
    *(number_range_text(n, n + 100) for n in range(0, 120, 6)),
    *(number_range_text(1000, 1000 + n) for n in (44, 54)),
    *(number_range_text(2000, 2000 + n) for n in (43, 53)),
    "A  Repeated\nROW",
    LONG_TEXT + "at all",
]
ROWS = [*zip(random.Random(1).sample(range(900), len(TEXTS)), TEXTS), *EDGE_CASE_ROWS]


def expected_components(rows):
    word_lists = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        for words in word_lists
    ]
    return brute_force_components(
        [doc_id for doc_id, _ in rows],
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )


@pytest.mark.parametrize("block_texts", [512, 7], ids=["whole groups", "split groups"])
def test_links_and_components_match_brute_force(spark, block_texts):
    result_df = JaccardJoin(block_texts=block_texts).classes(doc_frame(spark, ROWS))
    columns = "doc_id", "n_links", "class_id", "kept"
    assert collect_rows(result_df, *columns) == Counter(expected_components(ROWS))


def test_hot_bucket_with_mixed_similarity_matches_brute_force(spark):
    result_df = JaccardJoin(block_texts=7, crowd_blocks=1).classes(
        doc_frame(spark, ROWS)
    )
    columns = "doc_id", "n_links", "class_id", "kept"
    assert collect_rows(result_df, *columns) == Counter(expected_components(ROWS))


def test_keeps_one_row_per_component(spark):
    deduped_df = JaccardJoin(block_texts=7, crowd_blocks=2).drop_near_copies(
        doc_frame(spark, ROWS)
    )
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    expected = {
        row for row, (*_, is_kept) in zip(ROWS, expected_components(ROWS)) if is_kept
    }
    assert collect_rows(deduped_df, "doc_id", "text") == Counter(expected)


def test_deduplicates_hot_bucket_without_all_pairs_comparison(spark):
    near_duplicates = [(n, f"{generate_text('crowd', 200)} {n}") for n in range(900)]
    with patch.object(
        jaccard_join, "compare_in_tiles", wraps=compare_in_tiles
    ) as compare_spy:
        deduped_df = JaccardJoin(block_texts=20).drop_near_copies(
            doc_frame(spark, near_duplicates)
        )
    assert list(collect_rows(deduped_df, "doc_id")) == [(0,)]
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) <= 4 * len(
        near_duplicates
    )


def test_counts_clique_links_without_all_pairs_comparison(spark):
    near_duplicates = [
        (n, apply_random_edits(generate_text("crowd", 200), n % 800, 1))
        for n in range(900)
    ]
    with patch.object(
        jaccard_join, "compare_in_tiles", wraps=compare_in_tiles
    ) as compare_spy:
        result_df = JaccardJoin(block_texts=20).classes(
            doc_frame(spark, near_duplicates)
        )
    assert collect_rows(result_df, "class_id", "n_links") == {(0, 899): 900}
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) <= 4 * len(
        near_duplicates
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_texts_near_same_centre_form_clique(threshold):
    texts = [
        apply_random_edits(number_range_text(0, 300), n, n % 12) + " more" * (n % 3)
        for n in range(120)
    ]
    block = pa.table({"text": texts, "node": range(120), "copies": [1] * 120})
    clique = block.take(shingles.near_centre(5, threshold, block)["node"])
    assert 10 < len(clique) < len(block)
    link_stats = shingles.verify(
        5, threshold, clique, slice(0, len(clique)), slice(0, len(clique))
    )
    assert link_stats["n_links"].to_pylist() == [len(clique) - 1] * len(clique)


def test_unrelated_texts_have_no_centre():
    block = pa.table(
        {"text": ["", "one", "another"], "node": range(3), "copies": [1] * 3}
    )
    assert not len(shingles.near_centre(5, 0.8, block))


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_banding_meets_target_recall_at_threshold(recall):
    join, n_pairs = JaccardJoin(recall=recall), 3_000
    texts = [
        number_range_text(100 * pair, 100 * pair + n)
        for pair in range(n_pairs)
        for n in (44, 54)
    ]
    bands = np.array(
        shingles.sign(5, *join.banding(), pa.array(texts)).field("bands").tolist()
    )
    n_false_negatives = (bands[0::2] != bands[1::2]).all(axis=1).sum()
    assert (
        n_false_negatives
        <= (1 - recall) * n_pairs + 3 * ((1 - recall) * n_pairs) ** 0.5
    )
    assert (bands[2::2] != bands[:-2:2]).all()


def test_chunked_overlap_counts_match_single_pass(monkeypatch):
    tile = pa.table({"text": TEXTS[40:130], "node": [bytes([n]) for n in range(90)]})
    tile = tile.append_column("copies", pa.array([1] * 90))
    single_pass_result = shingles.verify(5, 0.8, tile, slice(0, 30), slice(30, 90))
    monkeypatch.setattr(shingles, "MATRIX_CELLS", 1_000)
    assert len(single_pass_result) > 50
    assert (
        shingles.verify(5, 0.8, tile, slice(0, 30), slice(30, 90)) == single_pass_result
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(JaccardJoin().classes(doc_frame(spark, [])))


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"recall": 1}, {"max_hashes": 2}], ids=str
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        JaccardJoin(**options).banding()
