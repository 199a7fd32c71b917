"""Read and parse basket and profile text, which has one set of integer items per line.

Lines come from text files or from a table. In both cases a line has a ``file_name`` and belongs
to a ``block`` of bounded size within that file. Within a block, lines from a file are ordered by
a consecutive ``seq``, and lines from a table by ``byte_offset``.

Spark strips a leading byte order mark (BOM). For uncompressed files, the BOM is detected from the
file size and restored, so it counts towards byte offsets and makes its line invalid.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlore.functions.parsing import first_line_error, parse_line_tokens
from cartlore.functions.sets import join_items
from cartlore.kernels.lines import add_block_offsets
from cartlore.plans.materialize import cached, summarized
from cartlore.plans.ordering import with_exclusive_prefix_sum
from cartlore.plans.sizing import broadcast_if_small, row_value_count
from cartlore.plans.tasks import build_task_schema
from cartlore.sources.filesystem import resolve_base_dir
from cartlore.sources.tables import read_repartitioned

# Block size for lines read from a table. Each block is numbered by a single task.
BLOCK_BYTES = 8 << 20
_BLOCK_KEYS = ["file_name", "block"]
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# File extensions that Spark decompresses on read.
COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory tree, with file names relative to the base directory."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return with_seq(as_lines(text_df, resolve_base_dir(spark, path)))


def as_lines(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Select lines and their sizes from a text scan of ``base_dir``; a block is an input split."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    prefix_pattern = rf"\A.*?\Q{base_dir.rstrip('/')}/\E"
    is_uncompressed = ~F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
    return text_df.select(
        F.regexp_replace(path, prefix_pattern, "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        (F.octet_length("value") + 1).alias("n_bytes"),
        F.when(is_uncompressed, F.col("_metadata.file_size")).alias("file_bytes"),
    )


def with_seq(lines: DataFrame) -> DataFrame:
    """Add the sequence number ``seq``. The lines must still be in their original read order."""
    return lines.withColumn("seq", F.monotonically_increasing_id())


def lines_from_table(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a ``block`` column to a table of ``[file_name, byte_offset, line]``."""
    return df.withColumn("block", F.floor(F.col("byte_offset") / block_bytes))


def read_stored_lines(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read lines from a table in the data directory."""
    return lines_from_table(read_repartitioned(spark, folder, table_name))


def read_line_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid lines of the ``basket_lines`` table as ``[items]``."""
    return line_baskets(read_repartitioned(spark, folder, "basket_lines"))


def line_baskets(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column and return ``[items]`` for the valid rows."""
    return parse_lines(lines).filter("items IS NOT NULL").select("items")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and the deduplicated ``items`` array, which is null for invalid lines.

    The raw text in ``line`` is retained only for invalid lines.
    """
    is_invalid = "exists(_tokens, token -> token IS NULL)"
    items = f"if({is_invalid}, NULL, cast(array_distinct(_tokens) AS array<long>))"
    # Use a generator to block predicate pushdown, which would parse each line again.
    fields = F.expr(
        f"inline(array(struct({items} AS items, size(_tokens) AS n_tokens)))"
    )
    parsed = lines.withColumn("_tokens", parse_line_tokens("line")).select(
        *lines.columns, fields
    )
    return parsed.withColumn("line", F.expr("if(items IS NULL, line, NULL)"))


class ParsedLines:
    """Parsed lines with valid and invalid counts, and methods to compute line positions.

    A position is the line count of the preceding blocks plus the index within the block, so lines
    from files are numbered without a shuffle.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._is_stored = "byte_offset" in rows.columns
        blocks = (
            _summarize_table_blocks(rows)
            if self._is_stored
            else _summarize_file_blocks(rows)
        )
        sums = {"lines": "_n_lines", "invalid": "_n_invalid", "marks": "_n_marks"}
        sums["values"] = row_value_count(blocks)
        self._blocks, totals = summarized(
            blocks, **{name: F.sum(c) for name, c in sums.items()}
        )
        self._block_values = totals.values or 0
        self.n_invalid = totals.invalid or 0
        self.n_valid = (totals.lines or 0) - self.n_invalid
        if totals.marks:
            self.rows = self._with_marks()

    @property
    def sets(self) -> DataFrame:
        """``[items]`` of the valid lines."""
        return self.rows.filter("items IS NOT NULL").select("items")

    @property
    def place(self) -> list[str]:
        """The columns that locate a line; ``line_no`` is 1-based within each file."""
        return ["file_name", *(["byte_offset"] if self._is_stored else []), "line_no"]

    def indexed(self) -> DataFrame:
        """Return all rows with their location and a global 0-based ``idx`` in file name order."""
        return self._indexed(self.rows)

    def located(self) -> DataFrame:
        """Return the ``indexed`` rows with each line's starting ``byte_offset`` in its file."""
        if self._is_stored:
            return self.indexed()
        rows = self.rows.mapInArrow(
            add_block_offsets, build_task_schema(self.rows, _offset="long")
        )
        return self._indexed(rows).withColumn(
            "byte_offset", F.expr("_block_offset + _offset")
        )

    def invalid(self) -> DataFrame:
        """Return ``[*place, reason, token_no, line]`` for the invalid lines."""
        invalid = self._numbered(self.rows, self._blocks).filter("line IS NOT NULL")
        return invalid.select(
            *self.place, F.inline(F.array(first_line_error("line"))), "line"
        )

    def _with_marks(self) -> DataFrame:
        """Restore stripped BOMs, rebuilding the text of previously valid lines from ``items``."""
        # Safe to collect: at most one value per file, and Spark lists all files in memory anyway.
        bom_seqs = self._blocks.filter("_n_marks > 0").select("_first").collect()
        has_bom = F.expr(f"seq IN ({', '.join(str(seq) for (seq,) in bom_seqs)})")
        restored = {
            "line": F.concat(
                F.lit(BYTE_ORDER_MARK), F.coalesce("line", join_items("items"))
            ),
            "items": None,
            "n_bytes": F.col("n_bytes") + len(BYTE_ORDER_MARK.encode()),
        }
        return self.rows.withColumns(
            {
                name: F.when(has_bom, expr).otherwise(F.col(name))
                for name, expr in restored.items()
            }
        )

    def _indexed(self, rows: DataFrame) -> DataFrame:
        blocks = with_exclusive_prefix_sum(self._blocks, _BLOCK_KEYS, "_n_lines", "idx")
        return self._numbered(rows, blocks, "idx")

    def _numbered(
        self, rows: DataFrame, blocks: DataFrame, *counters: str
    ) -> DataFrame:
        """Compute ``line_no`` and ``counters`` as the block's start value plus the row index."""
        running_total = F.sum("_n_lines").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        first_line = (running_total - F.col("_n_lines") + 1).alias("line_no")
        starts = blocks.select(
            *_BLOCK_KEYS, "_first", "_block_offset", first_line, *counters
        )
        if self._is_stored:
            row_idx = (
                F.row_number().over(
                    Window.partitionBy(*_BLOCK_KEYS).orderBy("byte_offset")
                )
                - 1
            )
        else:
            row_idx = F.col("seq") - F.col("_first")
        rows = rows.join(broadcast_if_small(starts, self._block_values), _BLOCK_KEYS)
        return rows.withColumns(
            {name: F.col(name) + row_idx for name in ("line_no", *counters)}
        )


def _summarize_table_blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_BLOCK_KEYS).agg(
        F.min("byte_offset").alias("_first"),
        F.min("byte_offset").alias("_block_offset"),
        F.count("*").alias("_n_lines"),
        F.count("line").alias("_n_invalid"),
        F.lit(0).alias("_n_marks"),
    )


def _summarize_file_blocks(rows: DataFrame) -> DataFrame:
    blocks = rows.groupBy(*_BLOCK_KEYS, "file_bytes").agg(
        F.min("seq").alias("_first"),
        F.count("*").alias("_n_lines"),
        F.count("line").alias("n_invalid"),
        F.min_by(F.isnull("line").cast("int"), "seq").alias("starts_valid"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    file_window = Window.partitionBy("file_name")
    bom_bytes = len(BYTE_ORDER_MARK.encode())
    # n_bytes assumes a trailing newline, which the last line may lack.
    unread_bytes = F.col("file_bytes") - F.sum("n_bytes").over(file_window)
    file_has_bom = F.zeroifnull(
        unread_bytes.between(bom_bytes - 1, bom_bytes).cast("int")
    )
    block_has_bom = file_has_bom * (F.col("block") == 0).cast("int")
    preceding_bytes = F.sum("n_bytes").over(file_window.orderBy("block")) - F.col(
        "n_bytes"
    )
    return blocks.select(
        *_BLOCK_KEYS,
        "_first",
        (preceding_bytes + bom_bytes * (file_has_bom - block_has_bom)).alias(
            "_block_offset"
        ),
        "_n_lines",
        (F.col("n_invalid") + block_has_bom * F.col("starts_valid")).alias(
            "_n_invalid"
        ),
        block_has_bom.alias("_n_marks"),
    )


@contextmanager
def parsed_lines(lines: DataFrame) -> Iterator[ParsedLines]:
    """Parse lines and cache the result for the duration of the context.

    Caching also pins the input splits, which could otherwise differ between reads. A lost
    partition is recomputed from the same splits and gets the same ``seq`` values.
    """
    with cached(parse_lines(lines)) as rows:
        yield ParsedLines(rows)
