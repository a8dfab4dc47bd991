"""Resampling of indicators from any frequency to monthly levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike
from comove.operators.resample import forward_fill_periods, resample
from comove.operators.windows import diff, ordered_window, pct_change
from comove.plans.history import START_DATE, get_latest_observations
from comove.sources.landing import LandingZone

SERIES = ("series_id",)


def build_monthly_levels(
    observations: DataFrame,
    keys: Sequence[str] = SERIES,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the monthly mean as ``indicator``, plus any ``extra_aggs``. Missing months are not filled."""
    base_aggs = {"n_values": ("value", "count"), "indicator": ("value", "mean")}
    return resample(observations, "ts", {**base_aggs, **(extra_aggs or {})}, keys)


def build_levels_from_downloads(
    indicators: DataFrame, start: DateLike | None = START_DATE
) -> DataFrame:
    """Build monthly levels from the latest download of each observation."""
    return build_monthly_levels(get_latest_observations(indicators, start))


def with_changes(levels: DataFrame) -> DataFrame:
    """Add ``diff`` and ``change_pct`` relative to the series' previous row, regardless of gaps between months."""
    return pct_change(
        diff(levels, "indicator", "diff", SERIES), "indicator", "change_pct", SERIES
    )


def interpolate_gaps(levels: DataFrame) -> DataFrame:
    """Fill missing monthly levels by linear interpolation between the nearest observed values."""
    observed = levels.where(F.isnotnull("indicator"))
    filled = forward_fill_periods(
        observed.withColumn("_next", F.lead("indicator").over(ordered_window(SERIES))),
        SERIES,
    )
    level = F.col("indicator")
    is_filled = F.col("step") > 0
    interpolated = level + (F.col("_next") - level) * F.col("step") / F.col("steps")
    return filled.select(
        "series_id",
        "period",
        F.when(is_filled, interpolated).otherwise(level).alias("indicator"),
        is_filled.alias("is_filled"),
        F.when(is_filled, F.col("steps") - 1).otherwise(0).alias("gap_months"),
    )


@query
def monthly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's monthly level, with its difference and percent change."""
    return with_changes(
        build_levels_from_downloads(LandingZone(spark, data_dir).indicators())
    )


@query
def indicator_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in each indicator's full history, making quarterly and irregular early data usable."""
    return interpolate_gaps(
        build_levels_from_downloads(
            LandingZone(spark, data_dir).indicators(), start=None
        )
    )
