"""Parsing of the basket and profile text format: 32-bit integers separated by single spaces.

Characters up to U+0020 are trimmed from both ends of a line. A token may have a sign and leading
zeros. Anything else makes the whole line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIM_CHARS = "".join(map(chr, range(0x21)))


def _trim_line(line: Column | str) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def parse_line_tokens(line: Column | str) -> Column:
    """Parse a line into integers, preserving order and duplicates. Invalid tokens become null."""
    # The cast accepts a tab next to a number, so replace disallowed characters to force a null.
    text = F.regexp_replace(_trim_line(line), "[^0-9 +-]", "?")
    return F.split(text, " ").try_cast("array<int>")


def _token_error(token: Column) -> Column:
    return (
        F.when(token == "", "empty_token")
        .when(~token.rlike(r"\A[+-]?[0-9]+\z"), "not_integer")
        .when(token.try_cast("int").isNull(), "out_of_range")
    )


def first_line_error(line: Column | str) -> Column:
    """Return the first error as a struct of ``reason`` and 1-based ``token_no``; null if valid."""

    def make_error(reason: Column, token_no: Column) -> Column:
        return F.struct(reason.alias("reason"), token_no.cast("int").alias("token_no"))

    text = _trim_line(line)
    checks = F.transform(
        F.split(text, " "), lambda token, i: make_error(_token_error(token), i + 1)
    )
    first_error = F.get(F.filter(checks, lambda check: check["reason"].isNotNull()), 0)
    return F.when(text == "", make_error(F.lit("blank"), F.lit(None))).otherwise(
        first_error
    )
