"""Text input validation: quarantine invalid lines, or fail on them in strict mode."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cartlore.sources.text import ParsedLines, parsed_lines

log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode when the input contains an invalid line."""


def fail_on_invalid_lines(parsed: ParsedLines) -> None:
    """Raise if any lines are invalid, reporting their count and the location of the first."""
    if parsed.n_invalid:
        first = parsed.invalid().drop("line").orderBy("file_name", "line_no").first()
        detail = f"{first.file_name} line {first.line_no}: {first.reason}"
        raise MalformedInputError(
            f"{parsed.n_invalid} invalid line(s), the first at {detail}"
        )


@contextmanager
def screened(
    lines: DataFrame, quarantine: str, strict: bool = False
) -> Iterator[ParsedLines]:
    """Parse and validate lines, caching the result for the duration of the context.

    Invalid lines are written with their locations and error reasons to a new ``run=...`` partition
    under ``quarantine``, preserving earlier runs. In ``strict`` mode they raise an error instead.
    """
    with parsed_lines(lines) as parsed:
        if strict:
            fail_on_invalid_lines(parsed)
        if parsed.n_invalid:
            run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
            parsed.invalid().write.parquet(f"{quarantine}/run={run_id}")
            log.warning(
                "%d invalid line(s) set aside in %s", parsed.n_invalid, quarantine
            )
        yield parsed
