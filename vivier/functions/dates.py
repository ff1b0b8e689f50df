"""Timezone-naive date and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivier.functions.text import to_column, trim_spaces

_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_PUBLICATION_DATE_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?{_OFFSET_PATTERN}?)?)?\z"
)
_STAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def time_literal(timestamp: datetime | None) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def parse_publication_date(text: Column | str) -> Column:
    """Parse an ISO date with an optional time, dropping the UTC offset; return null if invalid."""
    trimmed = trim_spaces(text)
    local_time = F.regexp_replace(trimmed, rf"{_OFFSET_PATTERN}\z", "")
    return F.when(
        trimmed.rlike(_PUBLICATION_DATE_PATTERN), local_time.try_cast("timestamp_ntz")
    )


def to_stamp(timestamp: Column | str) -> Column:
    """Format as a sortable ``yyyyMMdd_HHmmss`` folder name, keeping any fractional seconds."""
    return F.translate(to_column(timestamp).cast("string"), " -:", "_")


def from_stamp(text: Column | str) -> Column:
    """Parse a timestamp formatted by :func:`to_stamp`; return null if invalid."""
    return F.regexp_replace(text, _STAMP_PATTERN, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )


def day_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return to_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")
