"""Column functions for metric cells stored as decimal text.

The key-value store keeps every metric as text.  A count is usable only when
its text is ASCII digits with an optional leading minus and nothing else;
``" 17"``, ``"17.0"``, ``"17 "`` and ``""`` are not numbers and are never
guessed at.  Counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text match; \A and \z so a trailing newline cannot slip through.
COUNT_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_count_text(value: Column | str) -> Column:
    return _col(value).rlike(COUNT_PATTERN)


def count_value(value: Column | str) -> Column:
    """The count as BIGINT, or null when the text is not a valid count."""
    v = _col(value)
    return F.when(is_count_text(v), v.try_cast("bigint"))


def count_text(n: Column | str) -> Column:
    """A BIGINT count back to decimal text, no leading zeros or plus sign."""
    return _col(n).cast("string")
