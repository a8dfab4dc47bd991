"""Display formatting for metrics and correlation band labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comove.functions.numeric import ColumnLike, as_column

CORRELATION_THRESHOLD = 0.5
CORRELATION_BANDS = ("positive", "decoupled", "inverse")


def correlation_band(
    correlation: ColumnLike, threshold: float = CORRELATION_THRESHOLD
) -> Column:
    """Classify a correlation as positive, decoupled or inverse. Values at a threshold fall in the outer bands."""
    correlation = as_column(correlation)
    return (
        F.when(correlation >= threshold, "positive")
        .when(correlation <= -threshold, "inverse")
        .when(correlation.isNotNull(), "decoupled")
    )


def format_metric(
    value: ColumnLike, decimals: int, suffix: str = "", thousands: bool = False
) -> Column:
    """Format a number like Python's ``format``, rounding the binary value half to even. Nulls are preserved."""
    formatted = F.format_number(as_column(value) + 0.0, decimals)
    return F.concat(
        formatted if thousands else F.translate(formatted, ",", ""), F.lit(suffix)
    )
