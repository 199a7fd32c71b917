"""Column expressions and UDF helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.llm.kernels.text import iter_chunks
from cartlore.plans.ordering import top_k_per_group

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The default batch size is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_chunked_udf(kernel: Kernel, return_type: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to texts or lists in bounded-size chunks."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_chunks(batch))
        pa.default_memory_pool().release_unused()

    use_small_batches(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), body)[0]


def first_row_per_group(df: DataFrame, group_col: str, order_by: Column) -> DataFrame:
    """Return the fields of the first ``row`` struct in each group, breaking ties by hash.

    Each task shuffles only one row per group, so hot keys do not cause skew.
    """
    tie_breaker = F.xxhash64(F.col("row").cast("string"))
    return top_k_per_group(df, [group_col], [order_by, tie_breaker], 1).select("row.*")
