"""Column expressions for item sets, represented as arrays without nulls or duplicates."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# Inclusive upper bounds of size bands 0 to 3; larger sets are in band 4.
SIZE_BAND_BOUNDS = (25, 50, 100, 500)


def distinct_items(items: Column | str) -> Column:
    """Remove nulls and duplicates from an array. A null array becomes an empty array."""
    return F.coalesce(F.array_except(items, F.expr("array(NULL)")), F.array())


def item_set(items: Column | str) -> Column:
    """Return the distinct non-null items in ascending order, so equal sets compare equal."""
    return F.sort_array(distinct_items(items))


def members(items: str) -> Column:
    """Explode an item set into one row per item.

    With a plain ``explode``, Spark infers filters that evaluate the set expression two more times.
    """
    return F.explode(F.when(F.size(items) > 0, F.col(items)))


def collect_item_set(item: Column | str) -> Column:
    """Aggregate a group's distinct non-null items into an array in ascending order."""
    return F.sort_array(F.collect_set(item))


def join_items(items: Column | str, separator: str = " ") -> Column:
    """Join array elements into a delimited string, preserving their order."""
    items_col = F.col(items) if isinstance(items, str) else items
    return F.array_join(items_col.cast("array<string>"), separator)


def size_band(n_items: Column, bounds: Sequence[int] = SIZE_BAND_BOUNDS) -> Column:
    """Return the 0-based size band, which is the number of bounds that ``n_items`` exceeds."""
    return sum(((n_items > bound).cast("int") for bound in bounds), F.lit(0))


def array_literal(values: Sequence[object], element_type: DataType) -> Column:
    """Build an array literal, passing it to Spark in one call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))
