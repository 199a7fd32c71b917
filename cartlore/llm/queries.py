"""Queries that run the corpus operators on a data directory. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.functions.sets import join_items
from cartlore.llm.bpe import BytePairTokenizer
from cartlore.llm.columns import typed_literal
from cartlore.llm.embedding_dedup import find_near_duplicate_vectors
from cartlore.llm.exact_dedup import find_exact_duplicates
from cartlore.llm.jaccard_join import JaccardJoin
from cartlore.llm.language import train_language_model
from cartlore.llm.packing import pack_documents
from cartlore.llm.pii.model import train_pii_model
from cartlore.llm.pii.patterns import STRICT_PATTERNS
from cartlore.llm.pii.starter import generate_synthetic_annotations
from cartlore.llm.sharding import shard_documents
from cartlore.llm.toxicity import ToxicityModel, train_toxicity_model
from cartlore.llm.url_filter import ALLOW, BLOCK, filter_urls
from cartlore.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
LISTED_URL_RULES = [
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    round_trip = BytePairTokenizer.from_file(tokenizer).round_trip("text").alias("trip")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            F.size("trip.ids").cast("long").alias("n_tokens"),
            F.sha2(join_items("trip.ids", ","), 256).alias("ids_sha256"),
            F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Pages matching a listed rule are training data for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = typed_literal(
        LISTED_URL_RULES, "array<struct<host: string, path: string, verdict: string>>"
    )
    listed_rules = spark.range(0, 1, 1, 1).select(F.inline(rules))
    verdicts = filter_urls(pages, listed_rules)
    mined_rule = join_items("mined_tokens").alias("mined_rule")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule, "confidence"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by byte size and clustered by source and language."""
    docs = read_table(spark, data_dir, "documents")
    assignments = shard_documents(docs, ["source", "lang"], n_shards=n_shards)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, BytePairTokenizer.from_file(tokenizer))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree (Jaccard 0.8, 5-word shingles)."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    prediction = (
        train_language_model(docs.filter(~is_held_out())).identify().alias("found")
    )
    return docs.select("doc_id", is_held_out(), prediction).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its strict matches."""
    model = train_pii_model(generate_synthetic_annotations(spark))
    detected = read_table(spark, data_dir, "documents").select(
        "doc_id", model.spans().alias("spans")
    )
    detected = detected.withColumn(
        "base", F.expr("filter(spans, span -> span.certain)")
    )
    counts = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in STRICT_PATTERNS
    )
    base_digest = F.sha2(_format_spans("base"), 256).alias("base_sha256")
    return detected.select(
        "doc_id", *counts, base_digest, _format_spans("spans").alias("spans")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def is_held_out() -> Column:
    """Flag rows in the 25% holdout set excluded from training. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def _format_spans(spans_col: str) -> Column:
    span_expr = "concat_ws(':', span.kind, span.place.start, span.place.end)"
    return F.expr(f"array_join(transform({spans_col}, span -> {span_expr}), ',')")
