from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlore.llm.kernels.windows import find_optimal_splits
from cartlore.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc_frame,
    library_ids,
    own_tokenizer,
    generate_text,
)
from tests.support.frames import collect_rows, disable_partition_coalescing

ROWS = [(n * n, generate_text(n, 3 * n)) for n in range(60)]


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=8)
)
def test_split_cost_matches_brute_force_minimum(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        return sum(
            6 - (b - a) + penalties[b] if b - a <= 6 else 1e9
            for a, b in pairwise(splits)
        )

    candidates = (
        inner for n in range(len(steps)) for inner in combinations(positions[1:-1], n)
    )
    splits = find_optimal_splits(positions, list(penalties.values()), 6)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_packs_each_token_once_in_document_order(spark):
    rows = ROWS + EDGE_CASE_ROWS + [(77, "no full stop " * 200)]
    pieces = collect_sorted_pieces(
        pack_documents(doc_frame(spark, rows), own_tokenizer(), 128, run_bytes=9_000)
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in ((doc_id, [*library_ids(text), 1]) for doc_id, text in rows)
        for token in enumerate(ids)
    ]
    assert expected == [
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ]
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= 128


def test_splits_at_sentence_boundaries_with_little_padding(spark):
    rows = [(n, "It rains. " * n + "Does it? It does!") for n in range(150)]
    pieces = collect_sorted_pieces(
        pack_documents(doc_frame(spark, rows), own_tokenizer(), 256)
    )
    assert {unpack_token_ids(piece.ids)[-1] for piece in pieces} <= {
        1,
        *(library_ids(char)[0] for char in ".?!"),
    }
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * 256 * n_sequences


def test_packing_is_independent_of_partitioning_with_skewed_ids(spark):
    rows = ROWS + [(5, "The same row.")] * 500
    with disable_partition_coalescing(spark):
        first, second = (
            collect_rows(pack_documents(docs_df, own_tokenizer(), 64, run_bytes=2_000))
            for docs_df in (
                doc_frame(spark, rows),
                doc_frame(spark, rows[::-1]).coalesce(1),
            )
        )
    assert first == second
    assert len({piece[-2:] for piece in first}) == first.total()


def test_pads_sequence_unless_length_is_power_of_two(spark):
    docs_df = doc_frame(
        spark, [(1, "a b c"), (2, "a b c d e f g h i j k l m"), (3, None)]
    )
    sequences_df = assemble_sequences(
        pack_documents(docs_df, own_tokenizer(), 16), 16, pad_id=9
    )
    assert [
        (n_tokens, unpack_token_ids(ids))
        for _, n_tokens, ids in sorted(collect_rows(sequences_df))
    ] == [
        (4, [*library_ids("a b c"), 1]),
        (15, [*library_ids("a b c d e f g h i j k l m"), 1, 1, 9]),
    ]


def test_handles_empty_input_and_rejects_zero_width(spark):
    assert not collect_rows(pack_documents(doc_frame(spark, []), own_tokenizer()))
    with pytest.raises(ValueError, match="width"):
        pack_documents(doc_frame(spark, []), own_tokenizer(), width=0)
