"""Pack documents into fixed-width training sequences, preserving document order.

The corpus is range-partitioned by ``doc_id`` into shards (the ``run`` column) of roughly equal byte
size, and each text is shuffled once. Dynamic programming then finds the optimal splits for each
shard. Shards depend only on the data, so the sequences are independent of input partitioning.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.llm.bpe import BytePairTokenizer
from cartlore.llm.columns import use_small_batches, sanitize_text
from cartlore.llm.kernels.tokens import Encoder
from cartlore.llm.kernels.windows import SequencePacker
from cartlore.plans.materialize import summarized
from cartlore.plans.ordering import with_exclusive_prefix_sum

SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)
# Cap on shards, as each shard's first id is sent to every task. Larger corpora get larger shards.
MAX_RUNS = 1 << 20
MIN_ID = -(1 << 63)

# LINE_END tokens always end a sentence; SENTENCE_END tokens only do so before whitespace.
LINE_END = re.compile(r"[\n。！？]\Z")
SENTENCE_END = re.compile(r"""[.!?…]["')\]”’»]*\Z""")
LEADING_WHITESPACE = re.compile(r"\A\s")


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    width: int = 2048,
    end_id: int = 1,
    sentence_penalty: int = 8,
    truncation_penalty: int = 128,
    run_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning segments with ``SEGMENT_SCHEMA``.

    Every token, including the ``end_id`` appended to each document, is in exactly one segment.
    A segment stores its document's ``ids`` from ``start`` as little-endian 32-bit integers, and
    begins at ``offset`` in its sequence. Sequence ids increase with ``doc_id`` but have gaps.

    For each ``run_bytes`` of text, the splits minimize the padding tokens plus a penalty per
    split: zero between documents, ``sentence_penalty`` between sentences, and
    ``truncation_penalty`` within a sentence longer than that penalty or than a sequence.

    A null or empty text yields only ``end_id``. Null ids sort first, and rows with duplicate ids
    are all packed, ordered by text. Other columns are ignored; empty input yields no segments.
    """
    if min(width, run_bytes) < 1 or min(sentence_penalty, truncation_penalty) < 0:
        raise ValueError(
            "width and run_bytes must be positive, and penalties not negative"
        )
    tokens = [
        token.decode(errors="replace")
        for token in tokenizer.vocabulary.spellings.tolist()
    ]
    ends_line, ends_sentence, starts_with_whitespace = (
        np.array([pattern.search(token) is not None for token in tokens])
        for pattern in (LINE_END, SENTENCE_END, LEADING_WHITESPACE)
    )
    packer = SequencePacker(
        Encoder(tokenizer.vocabulary),
        ends_line,
        ends_sentence,
        starts_with_whitespace,
        width,
        end_id,
        sentence_penalty,
        truncation_penalty,
        run_bytes,
    )
    use_small_batches(docs.sparkSession)
    clean_docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sharded = clean_docs.withColumn(
        "run", _compute_run_id(clean_docs, run_bytes)
    ).repartition("run")
    return sharded.sortWithinPartitions("run", "doc_id", "text").mapInArrow(
        packer, SEGMENT_SCHEMA
    )


def assemble_sequences(
    segments: DataFrame, width: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad each sequence's segments, returning ``[sequence_id, n_tokens, ids]``.

    A sequence whose length is a power of two already fits a batch of that width and is not padded.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    pad_bytes = pad_id.to_bytes(4, "little")
    padded = F.rpad("ids", len(pad_bytes) * width, F.lit(pad_bytes))
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def _compute_run_id(docs: DataFrame, run_bytes: int) -> Column:
    """Compute each row's shard id from a prefix sum, using only document ids and text sizes."""
    key = F.coalesce("doc_id", F.lit(MIN_ID))
    sizes = docs.groupBy(key.alias("key")).agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    sizes, total = summarized(sizes, size=F.sum("size"))
    run_bytes *= 1 + (total.size or 0) // (run_bytes * MAX_RUNS)
    offsets = with_exclusive_prefix_sum(sizes, ["key"], "size", "before")
    shard_starts = offsets.groupBy(F.expr(f"before div {run_bytes}")).agg(
        F.min("key").alias("key")
    )
    lower_bounds = np.sort(shard_starts.select("key").toArrow()["key"].to_numpy())

    def lookup_shard_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(lower_bounds, keys.to_numpy(), side="right") - 1
        )

    return F.arrow_udf(lookup_shard_id, "long")(key)
