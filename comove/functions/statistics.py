"""Aggregates that ignore nulls, for use in ``agg`` or over a window."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from comove.functions.numeric import ColumnLike, as_column, quoted

# Multiplying by 2**27 + 1 splits a double's 53-bit significand into two halves (Dekker, 1971).
_SPLITTER = 2**27 + 1


def first_present(value: ColumnLike, order: ColumnLike) -> Column:
    """Return the first non-null value by ``order``. ``min_by`` alone would not skip a leading null."""
    return F.min_by(value, F.when(F.isnotnull(value), as_column(order)))


def last_present(value: ColumnLike, order: ColumnLike) -> Column:
    """Return the last non-null value by ``order``."""
    return F.max_by(value, F.when(F.isnotnull(value), as_column(order)))


def stable_mean(column: str) -> Column:
    """Compute a mean that is bit-for-bit reproducible regardless of row order.

    Means of quoted prices often fall exactly on a rounding tie, where floating-point error in ``avg`` would make
    an unchanged month look revised. To avoid this, the high and low bits of the values are summed separately.
    Both sums are exact for a month of values within a factor of a million of each other, so the result is
    order-independent. If all values are equal, that value is returned, so a constant series stays constant.
    """
    value = f"double({quoted(column)})"
    scaled = f"({value} * {_SPLITTER})"
    high_part = f"nanvl({scaled} - ({scaled} - {value}), {value})"
    total = f"sum({high_part}) + sum({value} - {high_part})"
    return F.expr(
        f"if(min({value}) = max({value}), min({value}), try_divide({total}, count({value})))"
    )


def pearson(
    x: ColumnLike, y: ColumnLike, min_pairs: int = 2, window: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if there are fewer than ``min_pairs`` such rows, or if an input is constant (``corr`` would raise).
    """
    aggregates = [
        F.regr_count(y, x),
        F.regr_sxy(y, x),
        F.regr_sxx(y, x),
        F.regr_syy(y, x),
    ]
    n_pairs, sxy, sxx, syy = (
        aggregates if window is None else [agg.over(window) for agg in aggregates]
    )
    return F.when(n_pairs >= min_pairs, F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy)))


def z_score(value: ColumnLike, window: WindowSpec) -> Column:
    """Compute the z-score over a window using the sample standard deviation; null if the values are constant."""
    return F.try_divide(
        as_column(value) - F.avg(value).over(window), F.stddev_samp(value).over(window)
    )
