"""Calendar months as dates, numbers and labels. A month is represented by its first day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from comove.functions.numeric import ColumnLike

DateLike = date | str

MONTH_FORMAT = "yyyy-MM"


def to_month(value: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(value, "month")


def month_end(value: ColumnLike) -> Column:
    """Return the last calendar day of the month, whether or not it is a trading day."""
    return F.last_day(value)


def month_label(value: ColumnLike) -> Column:
    return F.date_format(value, MONTH_FORMAT)


def parse_month(label: ColumnLike) -> Column:
    return F.to_date(label, MONTH_FORMAT)


def month_number(value: ColumnLike) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(value) * 12 + F.month(value)


def months_apart(end: ColumnLike, start: ColumnLike) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_number(end) - month_number(start)


def date_literal(value: DateLike) -> Column:
    """Create a date literal. A string may be a full date, or ``yyyy-MM`` for the first day of a month."""
    return F.lit(str(value)).cast("date")


def clock_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")
