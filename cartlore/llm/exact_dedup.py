"""Two-pass exact deduplication with a Bloom prefilter.

In the first pass, each task builds a partial filter from its hashes. These are merged slice by
slice into a filter of possible duplicates. In the second pass, only rows that match the filter are
shuffled and compared by SHA-256. All other rows are guaranteed unique and skip the shuffle.

Only filter words that indicate a duplicate are collected to the driver. They are folded down to
two bytes per duplicated text, capped at ``max_filter_bytes``. A more saturated filter sends more
false positives through the shuffle, but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.llm.columns import (
    Kernel,
    first_row_per_group,
    make_chunked_udf,
    use_small_batches,
)
from cartlore.llm.kernels.bloom import (
    digests_of,
    may_repeat,
    merge,
    build_partial_filter,
)
from cartlore.plans.materialize import summarized
from cartlore.plans.sizing import prepare_lookup_table, measured

# Filter sizing: words per row in the distributed filter, and duplicates per word after folding.
WORDS_PER_ROW, REPEATS_PER_WORD = 4, 4
MAX_FILTER_BYTES = 256 << 20


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``[doc_id, keep_id, group_size, kept, digest]`` for every row.

    Texts are compared ignoring ASCII case, with null treated as empty. The largest ``doc_id`` in
    each duplicate group is kept; a null id is kept only if the group has no other id. Duplicate
    rows all count towards ``group_size`` and get the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    digest = make_chunked_udf(digests_of, "binary")(_text_as_binary()).alias("digest")
    hashed, stats = summarized(docs.select("doc_id", digest), rows=F.count("*"))
    prefilter = _build_duplicate_prefilter(
        hashed.select("digest"), stats.rows, max_filter_bytes
    )
    is_candidate = make_chunked_udf(prefilter, "boolean")("digest")
    unique = hashed.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = hashed.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    annotated = unique.unionByName(
        candidates.join(prepare_lookup_table(groups), "digest")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return annotated.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_exact_duplicates``.

    The row with the largest ``doc_id`` is kept. If several rows share that id, only one is kept.
    """
    prefilter = _build_duplicate_prefilter(
        docs.select(_text_as_binary()), docs.count(), max_filter_bytes, digests_of
    )

    def compute_candidate_digests(texts: pa.Array) -> pa.Array:
        digests = digests_of(texts)
        return pc.if_else(prefilter(digests), digests, None)

    # The explode blocks predicate pushdown, which would otherwise hash each text twice.
    digest = F.explode(
        F.array(
            make_chunked_udf(compute_candidate_digests, "binary")(_text_as_binary())
        )
    )
    hashed = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    deduped = first_row_per_group(
        hashed.filter("digest IS NOT NULL"), "digest", F.desc("row.doc_id")
    )
    return hashed.filter("digest IS NULL").select("row.*").union(deduped)


def _text_as_binary() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _build_duplicate_prefilter(
    df: DataFrame, n_rows: int, max_filter_bytes: int, to_digests: Kernel = lambda x: x
) -> Kernel:
    """Build a predicate that matches the duplicate digests of a single-column DataFrame.

    The predicate has no false negatives and few false positives.
    """
    n_words = WORDS_PER_ROW * n_rows + 1

    def build_partition_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return build_partial_filter(
            n_words, (pa.record_batch({"digest": to_digests(b[0])}) for b in batches)
        )

    use_small_batches(df.sparkSession)
    partial_filters = df.mapInArrow(build_partition_filter, "slice long, words binary")
    duplicate_words = measured(
        partial_filters.groupBy("slice").applyInArrow(merge, "number long, again long")
    )
    folded = np.zeros(
        min(duplicate_words.n_rows // REPEATS_PER_WORD + 1, max_filter_bytes // 8),
        np.uint64,
    )
    words = (
        duplicate_words.rows.groupBy(F.col("number") % len(folded))
        .agg(F.bit_or("again"))
        .toArrow()
    )
    folded[words[0].to_numpy()] = words[1].to_numpy().view(np.uint64)
    return partial(may_repeat, folded, n_words)
