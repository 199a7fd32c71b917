"""Validate the corpus queries on the sample tables against their reference SQL or specifications."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlore.llm import queries, queries_sql
from tests.llm.corpus import library_ids
from tests.llm.test_jaccard_join import expected_components
from tests.llm.test_pii import REFERENCE_PATTERNS, certain_spans
from tests.support.duck import assert_matches_sql
from tests.support.frames import make_frame, collect_rows


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_exact_duplicate_groups_match_reference_sql(spark, data_dir):
    result_df = queries.exact_copy_groups(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_COPY_GROUPS, data_dir)


def test_embedding_components_match_reference_sql(spark, tmp_path):
    vectors = [
        *np.random.default_rng(1).normal(size=(200, 6)).tolist(),
        None,
        [0.0] * 6,
    ]
    embeddings_df = make_frame(
        spark, "vec_id long, embedding array<float>", enumerate(vectors * 2)
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.embedding_components(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.EMBEDDING_COMPONENTS, tmp_path)


def test_token_digests_match_tokenizers_library(spark, data_dir):
    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == Counter(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in read_column_by_id(data_dir, "documents", "text").items()
        for ids in [library_ids(text)]
    )


def test_piece_checksums_match_token_ids(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    token_ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_near_duplicate_components_match_brute_force(spark, data_dir):
    rows = list(read_column_by_id(data_dir, "documents", "text").items())
    result_df = queries.near_copy_classes(spark, data_dir)
    columns = "doc_id", "n_links", "class_id", "kept"
    assert collect_rows(result_df, *columns) == Counter(expected_components(rows))


def test_pii_counts_and_digests_match_reference(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in certain_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(spans.split(","))


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    langs = read_column_by_id(data_dir, "documents", "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in langs
    }
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )


def test_detects_held_out_toxic_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.predicted) for row in rows)
    assert (
        max(confusion_matrix[0, 1], confusion_matrix[1, 0])
        <= 0.1 * confusion_matrix[1, 1]
    )


def test_url_filter_classifies_every_page(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(data_dir, "pages", "url")
    )
    verdict_by_rule = {
        rule["host"] + rule["path"]: rule["verdict"]
        for rule in queries.LISTED_URL_RULES
    }
    assert all(row.verdict == verdict_by_rule[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}


def test_shard_skew_is_bounded_by_largest_document(spark, data_dir):
    assignments_pdf = queries.document_shards(spark, data_dir, n_shards=3).toPandas()
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == [0, 1, 2]
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments_pdf[
        "size"
    ].max()
