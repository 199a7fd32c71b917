"""Support and confidence thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds used when a run does not specify its own.
DEFAULT_MIN_SUPPORT = 0.092
DEFAULT_MIN_CONFIDENCE = 0.0


def validate_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` if a support or confidence is NaN or outside [0, 1]."""
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"{name} must lie in [0, 1], not {value}")


def validate_positive(name: str, value: int | None) -> None:
    """Raise ``ValueError`` if a count is below 1. ``None`` means unset and is allowed."""
    if value is not None and value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def min_support_count(min_support: Column | float, n_baskets: Column) -> Column:
    """Return the minimum number of baskets needed to meet ``min_support``.

    Uses double-precision arithmetic, so a support of 0.07 over 100 baskets requires 8.
    """
    return F.ceil(F.lit(min_support).cast("double") * n_baskets)
