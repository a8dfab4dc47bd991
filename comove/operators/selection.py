"""Operators that filter rows by date or by rank within a series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.calendar import DateLike, date_literal, to_month
from comove.functions.numeric import finite

MAX_PUSHED_VALUES = 10_000


def as_series(
    df: DataFrame,
    ts_col: str,
    value_col: str,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select the keys, timestamp and one measure aliased as ``output_col``, replacing NaN and infinities with null."""
    return df.select(
        *keys, ts_col, finite(F.col(value_col).cast("double")).alias(output_col)
    )


def filter_since(df: DataFrame, ts_col: str, start: DateLike | None) -> DataFrame:
    """Keep rows on or after ``start``. The column is compared directly to allow predicate pushdown."""
    return df if start is None else df.where(F.col(ts_col) >= date_literal(start))


def build_pushdown_filter(lookup_df: DataFrame, column: str) -> Column:
    """Build a literal ``IN`` predicate from a column of ``lookup_df`` that can be pushed down to a file scan.

    This is only a pre-filter for an exact join. Above ``MAX_PUSHED_VALUES`` distinct values, it matches every row.
    """
    as_hex = F.hex(F.col(column).cast("string"))
    values = (
        lookup_df.where(F.isnotnull(column))
        .select(as_hex)
        .distinct()
        .take(MAX_PUSHED_VALUES + 1)
    )
    if not 0 < len(values) <= MAX_PUSHED_VALUES:
        return F.lit(bool(values))
    # One SQL expression is much faster to build than thousands of literal Columns, and hex needs no escaping.
    dtype = dict(lookup_df.dtypes)[column]
    literals = ", ".join(f"CAST(string(X'{value}') AS {dtype})" for (value,) in values)
    return F.expr(f"{column} IN ({literals})")


def filter_period_range(
    df: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Keep periods from the month of ``start`` to the month of ``end``, inclusive. ``None`` means unbounded."""
    if start is not None:
        df = df.where(F.col("period") >= to_month(date_literal(start)))
    if end is not None:
        df = df.where(F.col("period") <= date_literal(end))
    return df


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per key in the given order, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def top_n_per_ordering(
    df: DataFrame,
    n: int,
    orderings: Mapping[str, Sequence[Column]],
    keys: Sequence[str],
    label: str = "side",
) -> DataFrame:
    """Return the top ``n`` rows per key for several orderings in one pass. Assumes groups of bounded size.

    ``orderings`` maps a name, returned in the ``label`` column, to its sort expressions. A row appears once for
    each ordering in which it is in the top ``n``, with its rank in ``place``.
    """
    ranks = [
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        for order_by in orderings.values()
    ]
    ranked = df.withColumn("_places", F.array(*ranks)).where(
        F.array_min("_places") <= n
    )
    ordering_names = F.array(*map(F.lit, orderings))
    exploded = ranked.select(*df.columns, F.posexplode("_places").alias(label, "place"))
    return exploded.where(F.col("place") <= n).withColumn(
        label, F.get(ordering_names, label)
    )


def earliest_n(
    df: DataFrame, n: int, order_by: str = "period", keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each series, oldest first."""
    return (
        top_n(df, n, [F.asc(order_by)], keys)
        .drop("place")
        .sortWithinPartitions(*keys, order_by)
    )


def latest(
    df: DataFrame, n: int, order_by: str = "period", keys: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``n`` rows of each series, oldest first."""
    return (
        top_n(df, n, [F.desc(order_by)], keys)
        .drop("place")
        .sortWithinPartitions(*keys, order_by)
    )


def nth_latest(
    df: DataFrame, n: int, order_by: str = "period", keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n``-th latest row of each series, omitting series with fewer than ``n`` rows."""
    return (
        top_n(df, n, [F.desc(order_by)], keys).where(F.col("place") == n).drop("place")
    )


def distinct_periods(
    df: DataFrame, keys: Sequence[str] = (), n: int | None = None
) -> DataFrame:
    """Return each series' distinct periods in ascending order, optionally limited to the first ``n``."""
    periods = df.select(*keys, "period").distinct()
    return (
        periods.orderBy(*keys, "period")
        if n is None
        else earliest_n(periods, n, keys=keys)
    )
