"""Aggregate daily prices into OHLC bars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, month_end, months_apart
from comove.functions.numeric import range_pct
from comove.operators.downloads import MONTH, deduplicate_by_month
from comove.operators.partitioning import is_large, repartition_by_size
from comove.operators.resample import fill_periods, resample
from comove.operators.reshape import union_with_label
from comove.operators.selection import filter_since
from comove.operators.windows import (
    fill_gaps,
    ordered_window,
    pct_change,
    expanding_window,
)
from comove.plans.history import START_DATE, get_latest_prices
from comove.sources.landing import LandingZone
from comove.sources.schemas import BAR_MEASURES, BARS_WEIGHT

SYMBOL = ("symbol",)


def roll_up(
    days: DataFrame,
    keys: Sequence[str] = SYMBOL,
    grain: str = "month",
    tiebreak: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate daily prices into each bar's intra-period measures and any ``extra`` aggregates, ignoring nulls."""
    aggregations = {
        "n_days": F.count("*"),
        "px_open": ("open", "first"),
        "px_high": ("high", "max"),
        "px_low": ("low", "min"),
        "px_close": ("close", "last"),
        "px_avg_close": ("close", "mean"),
        "px_avg_volume": ("volume", "mean"),
    }
    bars = resample(
        days, "ts", {**aggregations, **(extra or {})}, keys, grain, tiebreak
    )
    return bars.withColumn("px_range_pct", range_pct("px_high", "px_low"))


def fill_bars_and_add_returns(
    bars: DataFrame,
    keys: Sequence[str] = SYMBOL,
    grain: str = "month",
    fill: str | None = None,
) -> DataFrame:
    """Insert empty bars for missing periods, then add returns. Returns span gaps only if ``fill`` is set."""
    dense_bars = fill_periods(bars, keys, grain).withColumn(
        "n_days", F.coalesce("n_days", F.lit(0))
    )
    return pct_change(dense_bars, "px_close", "px_return_pct", keys, fill)


def build_bars(
    days: DataFrame,
    keys: Sequence[str] = SYMBOL,
    grain: str = "month",
    tiebreak: Sequence[str] = (),
    fill: str | None = None,
) -> DataFrame:
    """Build one bar per key for every period from its first to its last, including empty and incomplete periods."""
    bars = fill_bars_and_add_returns(
        roll_up(days, keys, grain, tiebreak), keys, grain, fill
    )
    return bars.select(*keys, "period", "n_days", *BAR_MEASURES)


def build_bars_from_downloads(
    prices: DataFrame, start: DateLike | None = START_DATE, fill: str | None = None
) -> DataFrame:
    """Build monthly bars from the latest download of each daily price.

    Large inputs are deduplicated and aggregated in the same partitions, so only bars are shuffled by symbol.
    """
    if not is_large(prices):
        return build_bars(get_latest_prices(prices, start), fill=fill)
    aggregated = roll_up(
        deduplicate_by_month(filter_since(prices, "ts", start), SYMBOL),
        [*SYMBOL, MONTH],
    )
    bars = fill_bars_and_add_returns(
        repartition_by_size(aggregated, *SYMBOL, weight=BARS_WEIGHT), fill=fill
    )
    return bars.select(*SYMBOL, "period", "n_days", *BAR_MEASURES)


def with_next_return(bars: DataFrame) -> DataFrame:
    """Add ``next_return_pct``, the return of the following month."""
    return bars.withColumn(
        "next_return_pct", F.lead("px_return_pct").over(ordered_window(SYMBOL))
    )


def pad_returns(bars: DataFrame) -> DataFrame:
    """Add the forward-filled close, its age in months, and the resulting return across trading halts and gaps."""
    last_quoted = F.max(F.when(F.isnotnull("px_close"), F.col("period"))).over(
        expanding_window(SYMBOL)
    )
    filled = fill_gaps(bars, "px_close", "padded_close", SYMBOL, "pad").withColumn(
        "_last_quoted", last_quoted
    )
    with_staleness = filled.withColumn(
        "months_stale", months_apart("period", "_last_quoted")
    ).drop("_last_quoted")
    return pct_change(with_staleness, "padded_close", "padded_return_pct", SYMBOL)


@query
def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's monthly bars with return and intra-month range, including empty months."""
    bars = build_bars_from_downloads(LandingZone(spark, data_dir).prices())
    return bars.select(
        "symbol",
        "period",
        month_end("period").alias("month_end"),
        "n_days",
        *BAR_MEASURES,
    )


@query
def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly, quarterly and yearly bars to match non-monthly indicators. Shuffles are reused across grains."""
    days = get_latest_prices(LandingZone(spark, data_dir).prices())
    bars = union_with_label(
        {grain: build_bars(days, grain=grain) for grain in ("week", "quarter", "year")},
        "grain",
    )
    return bars.select("symbol", "grain", "period", "n_days", *BAR_MEASURES)


@query
def monthly_returns_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns with and without forward-filling the close across trading halts and gaps."""
    filled = pad_returns(
        build_bars_from_downloads(LandingZone(spark, data_dir).prices())
    )
    return filled.select(
        "symbol",
        "period",
        "px_close",
        "px_return_pct",
        "padded_close",
        "months_stale",
        "padded_return_pct",
    )
