"""Discovery of the built-in queries and parsing of their parameters from strings."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from cartlore.queries import inputs, itemsets, learned, recommendations, rules, streams


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in (inputs, itemsets, rules, recommendations, streams, learned)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_optional_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def parse_parameters(
    query: Callable[..., DataFrame], args: Iterable[str]
) -> dict[str, object]:
    """Parse arguments like ``min_support=0.05``, casting each value to the type of its default."""
    defaults = get_optional_parameters(query)
    parsed = {}
    for arg in args:
        name, _, value = arg.partition("=")
        if name not in defaults or not value:
            raise ValueError(f"{arg!r} sets none of the parameters {list(defaults)}")
        parsed[name] = _parse_as_default_type(defaults[name], value)
    return parsed


def _parse_as_default_type(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_default_type(default[0], part) for part in text.split(",")
        )
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return text if default is None else type(default)(text)
