import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlore.llm.bpe import BytePairTokenizer
from cartlore.llm.columns import BATCH_BYTES
from cartlore.llm.kernels import merges, tokens
from cartlore.llm.kernels.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc_frame,
    library_ids,
    library_tokenizer,
    own_tokenizer,
)
from tests.support.frames import make_frame, explain_plan, collect_rows

FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd ' 'S r l e the 12 . <|endoftext|> <|end oftext|> é ² 字".split(),
    *" \n\t\x1c\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
    "  ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)


def encode_texts(texts, encoder=None):
    return (encoder or Encoder(own_tokenizer().vocabulary))(
        pa.array(texts, pa.string())
    ).tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_tokenizers_library(texts):
    assert encode_texts(texts) == [library_ids(text) for text in texts]


def test_unicode_character_classes_match_library():
    code_points = (
        code_point
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode_texts([text]) == [library_ids(text)]


@pytest.mark.parametrize("side_by_side", [1, 10**9], ids=["side by side", "one by one"])
def test_merges_leftmost_pair_first_on_ties(monkeypatch, side_by_side):
    monkeypatch.setattr(merges, "MIN_SIDE_BY_SIDE", side_by_side)
    rng = random.Random(1)
    texts = [char * n for char in "a0.=" for n in range(1, 70)]
    texts += ["".join(rng.choices("abest", k=n)) for n in range(1, 140)]
    assert encode_texts(texts) == [library_ids(text) for text in texts]


def test_encodes_very_long_word_without_chunking():
    word = "".join(random.Random(2).choices("etaoinshr", k=100_000))
    assert encode_texts([word]) == [library_ids(word)]


def test_encoder_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 200)
    encoder = Encoder(own_tokenizer().vocabulary)
    for n in range(100):
        text = f"the {n} <|endoftext|>"
        assert encode_texts([text], encoder) == [library_ids(text)]
    assert len(encoder.words) < 25


def test_edge_case_rows_round_trip_without_shuffle(spark):
    tokenizer = own_tokenizer()
    result_df = doc_frame(spark, EDGE_CASE_ROWS).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    result_df = result_df.withColumn("decoded", tokenizer.decode("ids"))
    assert "Exchange" not in explain_plan(result_df)
    expected = Counter(
        (doc_id, tuple(library_ids(text)), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_rows(result_df) == expected
    assert not collect_rows(doc_frame(spark, []).select(tokenizer.round_trip("text")))


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(spark):
    rng = random.Random(3)
    id_lists = [[rng.randrange(256) for _ in range(9)] for _ in range(50)] + [
        [50256, 60000, 13],
        [],
    ]
    ids_df = make_frame(spark, "ids array<int>", zip([*id_lists, None, [None, -1, 13]]))
    decoded = [
        text for (text,) in ids_df.select(own_tokenizer().decode("ids")).collect()
    ]
    assert decoded == [
        *library_tokenizer().decode_batch(id_lists, skip_special_tokens=False),
        "",
        ".",
    ]


def test_encodes_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    result = invalid_df.select(own_tokenizer().round_trip("text")).first()[0]
    assert result.decoded == "a\N{REPLACEMENT CHARACTER}b"


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"n_bytes": [batch.nbytes for batch in batches]})

    own_tokenizer().encode("text")
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat(id, 50000) AS text")
    assert max(
        collect_rows(texts_df.mapInArrow(measure_batch_sizes, "n_bytes long"))
    ) < (2 * BATCH_BYTES,)
