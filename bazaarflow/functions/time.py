"""Timestamp parsing and duration expressions.

All timestamps are zone-less (``timestamp_ntz``) so results never depend on
the session time zone.  Durations are computed from whole microseconds, so
they are exact integers until the final division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a date, optionally followed by a space or 'T' and a time of
# day with minutes, optional seconds and an optional fraction of a second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Parse export text into ``timestamp_ntz``; anything unparseable is NULL.

    The regex admits only the documented layouts, and ``try_cast`` then turns
    impossible calendar values (such as February 30th) into NULL instead of
    raising under ANSI mode.
    """
    c = _c(col)
    return F.when(
        c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz")
    ).cast("timestamp_ntz")


def month_label(ts: Column | str) -> Column:
    """The 'yyyy-MM' label of a timestamp, NULL for NULL."""
    return F.date_format(_c(ts), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` as a double; negative allowed."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero (-6.9 gives -6).

    The remainder keeps the sign of the dividend, so subtracting it leaves an
    exact multiple of a day and the division below is exact.
    """
    m = micros_between(start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((m - m % day) / day).cast("int")
