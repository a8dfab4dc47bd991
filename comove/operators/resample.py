"""Resampling of time series to calendar periods, each labelled by its start date in the ``period`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.calendar import months_apart
from comove.functions.statistics import first_present, last_present, stable_mean
from comove.operators.windows import ordered_window

Aggregate = Column | tuple[str, str]

_MONTHS_IN = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("week", *_MONTHS_IN)

_POSITIONAL_AGGREGATES = {"first": first_present, "last": last_present}
_VALUE_AGGREGATES = {
    "min": F.min,
    "max": F.max,
    "mean": stable_mean,
    "sum": F.sum,
    "count": F.count,
}


def resample(
    df: DataFrame,
    ts_col: str,
    aggs: Mapping[str, Aggregate],
    keys: Sequence[str] = (),
    grain: str = "month",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key and non-empty calendar period. Weeks start on Monday.

    ``aggs`` maps each output name to an aggregate column, or to ``(column, how)`` with ``how`` one of first,
    last, min, max, mean, sum and count. All of these skip nulls. ``tiebreak`` orders rows with equal ``ts_col``.
    """
    _check_grain(grain)
    sort_key = F.struct(ts_col, *tiebreak) if tiebreak else F.col(ts_col)
    measures = [_aggregate(spec, sort_key).alias(name) for name, spec in aggs.items()]
    return df.groupBy(*keys, F.trunc(ts_col, grain).alias("period")).agg(*measures)


def _aggregate(spec: Aggregate, sort_key: Column) -> Column:
    if isinstance(spec, Column):
        return spec
    column, how = spec
    if how in _POSITIONAL_AGGREGATES:
        return _POSITIONAL_AGGREGATES[how](column, sort_key)
    if how in _VALUE_AGGREGATES:
        return _VALUE_AGGREGATES[how](column)
    raise ValueError(
        f"Unknown aggregate {how!r}; choose from {', '.join([*_POSITIONAL_AGGREGATES, *_VALUE_AGGREGATES])}"
    )


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")


def forward_fill_periods(
    df: DataFrame, keys: Sequence[str] = (), grain: str = "month"
) -> DataFrame:
    """Forward-fill each row into the missing periods that follow it.

    ``step`` is the offset from the original row, starting at 0; ``steps`` is the number of periods to the next row.
    Periods are generated from the rows themselves, which avoids a second scan and a join to a calendar table.
    """
    _check_grain(grain)
    next_period = F.lead("period").over(ordered_window(keys))
    if grain == "week":
        steps = F.datediff(next_period, "period") / 7
        period = F.date_add("period", F.col("step") * 7)
    else:
        steps = months_apart(next_period, "period") / _MONTHS_IN[grain]
        period = F.add_months("period", F.col("step") * _MONTHS_IN[grain])
    return (
        df.withColumn("steps", F.coalesce(steps.cast("int"), F.lit(1)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .withColumn("period", period)
    )


def fill_periods(
    df: DataFrame, keys: Sequence[str] = (), grain: str = "month"
) -> DataFrame:
    """Add a row of nulls for every missing period between a series' first and last.

    Without these rows, a change over several months would be mistaken for a one-month return.
    """
    is_original = F.col("step") == 0
    columns = [
        (
            F.col(name)
            if name in (*keys, "period")
            else F.when(is_original, F.col(name)).alias(name)
        )
        for name in df.columns
    ]
    return forward_fill_periods(df, keys, grain).select(*columns)
