"""Date and time expressions.

Delivery delays count calendar midnights, not 24-hour periods: the time of day
is dropped from both sides before subtracting, with no time-zone shift (the
inputs are wall-clock ``timestamp_ntz`` values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c: ColumnOrName, strict: bool = True) -> Column:
    """Timestamp or text to its calendar date.

    Malformed text fails the job with ``strict=True`` (in either ANSI mode) and
    becomes NULL with ``strict=False``.
    """
    c = _col(c)
    parsed = F.try_to_date(c)
    if not strict:
        return parsed
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a date: "), c.cast("string")))).otherwise(parsed)


def days_between(end: ColumnOrName, start: ColumnOrName, strict: bool = True) -> Column:
    """Signed whole calendar days ``date(end) - date(start)``; NULL if either is NULL."""
    return F.datediff(as_date(end, strict), as_date(start, strict))


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_start(c: ColumnOrName) -> Column:
    """Start of the wall-clock hour of a ``timestamp_ntz``, with no time-zone round trip."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _micros_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    # Wall-clock difference: on timestamp_ntz values no session time zone (and
    # so no daylight-saving shift) takes part.
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Fractional hours from ``start`` to ``end``, to the microsecond; negative allowed."""
    return _micros_between(end, start) / F.lit(3_600_000_000.0)


def fractional_days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Fractional days from ``start`` to ``end``, to the microsecond; negative allowed."""
    return _micros_between(end, start) / F.lit(86_400_000_000.0)
