"""Window functions for time series. Lags and frames are measured in rows, not calendar months.

Each window partition holds one series with one row per day or month, so its size is bounded by the date range.
Raw downloads are deduplicated first (see :mod:`comove.operators.downloads`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from comove.functions.numeric import percent_change
from comove.functions.statistics import pearson, z_score

ROLLING_ROWS = 12
ROLLING_MIN_PAIRS = 6


def ordered_window(keys: Sequence[str], order_by: str = "period") -> WindowSpec:
    """Return a window partitioned by series and ordered by time. The frames below build on it to share one sort."""
    return Window.partitionBy(*keys).orderBy(order_by)


def unbounded_window(keys: Sequence[str], order_by: str = "period") -> WindowSpec:
    """Return a window over the entire series. Rows are still ordered so that sums are deterministic."""
    return ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def expanding_window(keys: Sequence[str], order_by: str = "period") -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def before(
    keys: Sequence[str], order_by: str = "period", rows: int | None = None
) -> WindowSpec:
    """Return a window over the preceding ``rows`` rows (all by default), excluding the current row."""
    return ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding if rows is None else -rows, -1
    )


def trailing_window(
    keys: Sequence[str], rows: int, order_by: str = "period"
) -> WindowSpec:
    """Return a window over the last ``rows`` rows, including the current row."""
    return ordered_window(keys, order_by).rowsBetween(1 - rows, Window.currentRow)


def change_from_previous(
    column: str, keys: Sequence[str], order_by: str = "period"
) -> Column:
    """Return the percent change from the previous row of the series."""
    return percent_change(column, F.lag(column).over(ordered_window(keys, order_by)))


def fill_gaps(
    df: DataFrame, column: str, output_col: str, keys: Sequence[str], fill: str | None
) -> DataFrame:
    """Copy ``column`` to ``output_col``, forward-filling nulls if ``fill="pad"``."""
    if fill not in (None, "pad"):
        raise ValueError(f"fill must be None or 'pad', not {fill!r}")
    return df.withColumn(
        output_col,
        (
            F.last(column, ignorenulls=True).over(expanding_window(keys))
            if fill
            else F.col(column)
        ),
    )


def pct_change(
    df: DataFrame,
    column: str,
    output_col: str,
    keys: Sequence[str] = (),
    fill: str | None = None,
) -> DataFrame:
    """Add the percent change from the previous row.

    By default the result is null if either value is null. With ``fill="pad"`` nulls are forward-filled, so the
    change is zero within a gap and the first row after it gets the cumulative change.
    """
    return fill_gaps(df, column, output_col, keys, fill).withColumn(
        output_col, change_from_previous(output_col, keys)
    )


def diff(
    df: DataFrame, column: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the difference from the previous row."""
    return df.withColumn(
        output_col, F.col(column) - F.lag(column).over(ordered_window(keys))
    )


def zscore(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    expanding: bool = False,
) -> DataFrame:
    """Add z-scores as ``<column>_z``, computed over the entire series or, if ``expanding``, up to the current row."""
    window = expanding_window(keys) if expanding else unbounded_window(keys)
    return df.withColumns(
        {f"{column}_z": z_score(column, window) for column in columns}
    )


def rolling_corr(
    df: DataFrame,
    x: str,
    y: str,
    output_col: str,
    keys: Sequence[str] = (),
    window: int = ROLLING_ROWS,
    min_periods: int = ROLLING_MIN_PAIRS,
) -> DataFrame:
    """Add the correlation over the last ``window`` rows, requiring ``min_periods`` rows with both values non-null."""
    return df.withColumn(
        output_col, pearson(x, y, min_periods, trailing_window(keys, window))
    )
