"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.

Null text is treated as empty, and nulls in other columns pass through. Rows with null or duplicate
ids are evaluated individually. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.bpe import BytePairTokenizer
from cartlore.llm.exact_dedup import drop_exact_duplicates
from cartlore.llm.jaccard_join import JaccardJoin
from cartlore.llm.packing import pack_documents
from cartlore.llm.pii.model import train_pii_model
from cartlore.llm.pii.starter import generate_synthetic_annotations
from cartlore.llm.queries import TOXICITY_THRESHOLD, toxicity_model
from cartlore.plans.materialize import unique_checkpoint_path
from cartlore.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates."""
    return JaccardJoin().drop_near_copies(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` to match, keeping all rows."""
    redacted_text = train_pii_model(generate_synthetic_annotations(spark)).redacted()
    redacted_df = docs.select(F.struct("*").alias("row"), redacted_text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(text != row.text, length(text), row.n_chars)")
        )
    return redacted_df.select(F.inline(F.array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return chunks with token ids and a checksum."""
    chunks = pack_documents(docs, BytePairTokenizer.from_file())
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet under ``output``, which the next stage reads back. ``output``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or unique_checkpoint_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}.parquet")
        docs = read_table(spark, output, name)
    return docs
