"""Locate and redact regex matches within a row in near-linear time.

Spark has no function that returns the offsets of all matches, so they are derived from the lengths
of the matches and the gaps between them. The gaps also provide each match's context.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlore.llm.columns import let
from cartlore.llm.pii.patterns import CONTEXT_CHARACTERS

# Offsets are packed into one long: code points in the low 32 bits, bytes in the high 32 bits.
_BYTE_OFFSET_MULTIPLIER = 1 << 32


def located(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return a ``[kind, value, lead_in, sequel, place]`` struct for every match of each pattern.

    ``place`` holds the ``start`` and exclusive ``end`` offsets, in both code points and bytes.
    """

    def split_on_pattern(kind: str, pattern: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
        parts = F.struct(
            F.lit(kind).alias("kind"), values, F.split(text, pattern).alias("gaps")
        )
        return F.when(text.rlike(pattern), parts)

    matched_parts = F.array_compact(
        F.array(*(split_on_pattern(*item) for item in patterns.items()))
    )
    return F.flatten(F.transform(matched_parts, _locate_matches))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` tag. Overlapping spans merge and use the first one's tag.

    ``spans`` must be ``[kind, place]`` structs sorted by start offset.
    """

    def replace_spans(data: Column, ends: Column) -> Column:
        def format_segment(span: Column, i: Column) -> Column:
            gap_length = span["place"]["start_byte"] - ends[i]
            gap = F.substring(data, ends[i] + 1, gap_length).cast("string")
            return F.when(gap_length >= 0, F.format_string("%s[%S]", gap, span["kind"]))

        suffix = F.substring(data, F.element_at(ends, -1) + 1, F.length(data)).cast(
            "string"
        )
        return F.concat_ws("", F.transform(spans, format_segment), suffix)

    max_ends = prefix_scan(F.array_prepend(spans["place"]["end_byte"], 0), F.greatest)
    return let(
        text.cast("binary"),
        lambda data: let(max_ends, lambda ends: replace_spans(data, ends)),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) by doubling the stride (Hillis-Steele)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        max_power = F.floor(F.log2(F.greatest(F.size(array) - 1, F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_power), array, scan_step)

    return let(values, scan)


def _locate_matches(parts: Column) -> Column:
    values = parts["values"]
    gaps = parts["gaps"]
    context_width = F.lit(CONTEXT_CHARACTERS)

    def build_match(end: Column, i: Column) -> Column:
        start = end - _packed_length(values[i])
        left_context = F.concat_ws(
            "", F.get(gaps, i - 1), F.get(values, i - 1), gaps[i]
        )
        right_context = F.concat_ws(
            "", F.left(gaps[i + 1], context_width), F.get(values, i + 1)
        )
        offsets = F.struct(
            (start % _BYTE_OFFSET_MULTIPLIER).cast("int").alias("start"),
            (end % _BYTE_OFFSET_MULTIPLIER).cast("int").alias("end"),
            F.shiftright(start, 32).cast("int").alias("start_byte"),
            F.shiftright(end, 32).cast("int").alias("end_byte"),
        )
        return F.struct(
            parts["kind"].alias("kind"),
            values[i].alias("value"),
            F.right(left_context, context_width).alias("lead_in"),
            F.left(right_context, context_width).alias("sequel"),
            offsets.alias("place"),
        )

    offset_deltas = F.transform(
        values, lambda value, i: _packed_length(gaps[i]) + _packed_length(value)
    )
    return F.transform(prefix_scan(offset_deltas, operator.add), build_match)


def _packed_length(text: Column) -> Column:
    return F.octet_length(text) * F.lit(_BYTE_OFFSET_MULTIPLIER) + F.length(text)
