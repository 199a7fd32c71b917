"""Tests for reading and parsing basket text files. The malformed lines are synthetic test data."""

import gzip
import random
from collections import Counter
from itertools import accumulate

import pytest

from cartlore.sources.text import parsed_lines, read_text_lines, lines_from_table
from tests.support.failures import evict_cached_blocks
from tests.support.frames import make_frame, collect_rows, shuffled_columns

VALID_LINES = {
    "3 1 2": (1, 2, 3),
    "\x01\t 7 +7 007 \r": (7,),
    "-0 0 -5": (-5, 0),
    "2147483647 -2147483648": (-(2**31), 2**31 - 1),
    "0" * 40 + "9": (9,),
    " ".join(map(str, range(30_000))): tuple(range(30_000)),
}
INVALID_LINES = {
    "": ("blank", None),
    " \t\x00": ("blank", None),
    "1  x": ("empty_token", 2),
    "1\t2": ("not_integer", 1),
    "1 \t2": ("not_integer", 2),
    "1 2\r3": ("not_integer", 2),
    "1 2.0": ("not_integer", 2),
    "1,2": ("not_integer", 1),
    "1e3": ("not_integer", 1),
    "1 - 2": ("not_integer", 2),
    "+-1": ("not_integer", 1),
    "4 5\N{NO-BREAK SPACE}": ("not_integer", 2),
    "4 5\N{LINE SEPARATOR}": ("not_integer", 2),
    "\N{ARABIC-INDIC DIGIT THREE}": ("not_integer", 1),
    "1 2147483648 x": ("out_of_range", 2),
    "-" + "9" * 50: ("out_of_range", 1),
}


def test_parses_valid_lines_and_reports_first_error_per_invalid_line(spark, tmp_path):
    path = tmp_path / "D.dat"
    path.write_bytes("\n".join([*VALID_LINES, *INVALID_LINES]).encode())
    with parsed_lines(read_text_lines(spark, str(path))) as parsed:
        assert (parsed.n_valid, parsed.n_invalid) == (
            len(VALID_LINES),
            len(INVALID_LINES),
        )
        assert collect_rows(parsed.sets.selectExpr("sort_array(items)")) == Counter(
            zip(VALID_LINES.values())
        )
        assert collect_rows(parsed.invalid()) == Counter(
            ("D.dat", line_no, *error, line)
            for line_no, (line, error) in enumerate(
                INVALID_LINES.items(), len(VALID_LINES) + 1
            )
        )


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_order_is_preserved_across_splits_and_cache_eviction(
    spark, tmp_path, small_splits
):
    line_counts = {
        "B 1+%41.txt": 40,
        "a.txt": 900,
        "b/nested.txt": 0,
        "b/z.txt.gz": 300,
        "c.txt": 500,
    }
    expected = list(
        enumerate(name for name, n_lines in line_counts.items() for _ in range(n_lines))
    )
    (tmp_path / "b").mkdir()
    for name in line_counts:
        content = "".join(
            f"{idx}\n" for idx, source_file in expected if source_file == name
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    with parsed_lines(read_text_lines(spark, str(tmp_path))) as parsed:
        indexed_df = parsed.indexed()
        assert shuffled_columns(indexed_df) & {"block", "seq", "items"} == {"block"}
        evict_cached_blocks(spark)
        actual = collect_rows(indexed_df, "idx", "file_name", "items")
    assert actual == Counter((idx, name, (idx,)) for idx, name in expected)


@pytest.mark.parametrize("mark", ["", "\N{BYTE ORDER MARK}"], ids=["plain", "marked"])
def test_byte_offsets_are_correct_across_splits_and_include_bom(
    spark, tmp_path, small_splits, mark
):
    lines = [f"{mark}1 2", *["7 8\r", "", "\N{EURO SIGN} 5", "9 " * 400] * 8]
    (tmp_path / "ended").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "open").write_bytes("\n".join(lines[:-1]).encode())
    offsets = list(accumulate((len(line.encode()) + 1 for line in lines), initial=0))
    with parsed_lines(read_text_lines(spark, str(tmp_path))) as parsed:
        actual = collect_rows(
            parsed.located().selectExpr("file_name", "byte_offset", "items IS NULL")
        )
        assert (
            parsed.n_invalid
            == parsed.invalid().count()
            == sum(row[2] for row in actual)
        )
    assert actual == Counter(
        (name, offset, not line[:1].isdigit())
        for name, file_lines in {"ended": lines, "open": lines[:-1]}.items()
        for offset, line in zip(offsets, file_lines)
    )


def test_table_lines_are_numbered_by_offset_regardless_of_row_order(spark):
    rows = [
        (name, 7 * n, "1" if n % 9 else "x") for name in ("a", "b") for n in range(50)
    ]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    lines_df = make_frame(
        spark, "file_name string, byte_offset long, line string", shuffled_rows
    )
    with parsed_lines(lines_from_table(lines_df, block_bytes=64)) as parsed:
        indexed_rows = collect_rows(parsed.indexed(), "idx", "file_name", "byte_offset")
        invalid_rows = collect_rows(
            parsed.invalid(), "file_name", "byte_offset", "line_no"
        )
    assert sorted(indexed_rows) == [
        (idx, name, offset) for idx, (name, offset, _) in enumerate(rows)
    ]
    assert sorted(invalid_rows) == [
        (name, offset, offset // 7 + 1) for name, offset, line in rows if line == "x"
    ]
