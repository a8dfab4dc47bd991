"""Numeric helpers that represent missing values as null and never raise on division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

PUBLISHED_DIGITS = 4

# Doubles this large have no fractional part to round, and scaling them could overflow.
_FLOAT_INTEGER_THRESHOLD = 2**52


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Any character is allowed; dots are not read as struct field access.

    Expressions repeated across many columns are written as SQL strings, which take a single JVM call to build.
    """
    return "`" + name.replace("`", "``") + "`"


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def percent_change(current: ColumnLike, previous: ColumnLike) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is zero."""
    return (F.try_divide(current, previous) - 1) * 100


def range_pct(high: ColumnLike, low: ColumnLike) -> Column:
    """Return the high-low range as a percentage of the low, or null if the low is zero."""
    return F.try_divide(as_column(high) - as_column(low), low) * 100


def round_half_even(column: str, digits: int = PUBLISHED_DIGITS) -> Column:
    """Round as NumPy does: scale, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the decimal representation instead and give different results near ties.
    Adding zero normalizes negative zero, so equal results are serialized identically.
    """
    value, scale = quoted(column), f"1e{digits}"
    return F.expr(
        f"if(abs({value}) < {_FLOAT_INTEGER_THRESHOLD}D, rint({value} * {scale}) / {scale} + 0D, {value})"
    )


def clip(value: ColumnLike, limit: float) -> Column:
    """Clip the value to the range ``[-limit, limit]``. Nulls are preserved."""
    value = as_column(value)
    return (
        F.when(value > limit, float(limit))
        .when(value < -limit, float(-limit))
        .otherwise(value)
    )
