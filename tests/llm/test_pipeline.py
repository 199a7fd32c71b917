"""End-to-end tests of the document-to-sequence pipeline. The insult and email address are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, doc_frame, library_ids, generate_text
from tests.support.frames import make_frame, collect_rows

CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(100)]
TOXIC_DOCS = [(n, f"{generate_text(n, 120)} dimwit") for n in range(100, 130)]
EXACT_DUPLICATE = (-5, CLEAN_DOCS[0][1].upper())
NEAR_DUPLICATE = (200, CLEAN_DOCS[1][1] + " the end")
PERSONAL = (201, "Write to ann@mail.example.org today")
REDACTED = (201, "Write to [EMAIL] today")


def write_tables(spark, data_dir, rows):
    docs_df = doc_frame(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n >= 100)) for n in range(20, 125) if rows]
    make_frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs_df.dtypes


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
        PERSONAL,
        *EDGE_CASE_ROWS,
    ]
    input_dtypes = write_tables(spark, tmp_path, rows)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    changes_by_stage = {
        "toxicity": (TOXIC_DOCS, []),
        "exact_dedup": ([EXACT_DUPLICATE, (9001, None), (9004, "a repeated row")], []),
        "ngram_jaccard_join": ([NEAR_DUPLICATE, (9003, " \n\t")], []),
        "pii": ([PERSONAL], [REDACTED]),
    }
    expected = Counter(rows)
    for stage, (removed, added) in changes_by_stage.items():
        expected = expected - Counter(removed) + Counter(added)
        docs_df = spark.read.parquet(str(tmp_path / "out" / f"{stage}.parquet"))
        assert docs_df.dtypes == input_dtypes
        assert collect_rows(docs_df, "doc_id", "text") == expected, stage
    assert list(collect_rows(docs_df.select("doc_id", "n_chars").dropna())) == [
        (201, len(REDACTED[1]))
    ]
    n_tokens = sum(len(library_ids(text)) + 1 for _, text in expected.elements())
    assert pieces_df.agg(F.sum("length")).first()[0] == n_tokens


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert not collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
