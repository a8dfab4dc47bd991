"""Join each pair's indicator levels and price bars on calendar month.

Bars and levels are computed once per symbol and series, then joined to the pairs that use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, months_apart, to_month
from comove.operators.downloads import get_latest_records
from comove.operators.joins import HotKeys, salted_join
from comove.operators.partitioning import partition_by, repartition_by_size
from comove.operators.selection import filter_since
from comove.operators.windows import pct_change, expanding_window
from comove.plans.bars import build_bars_from_downloads
from comove.plans.history import START_DATE
from comove.plans.indicators import build_levels_from_downloads
from comove.sources.landing import LandingZone
from comove.sources.schemas import BAR_MEASURES, PANEL_WEIGHT

PAIR_KEYS = ("pair_id",)

# A pair's indicator and price columns, as levels and as monthly percent changes.
LEVEL_COLUMNS = ("indicator", "px_close")
CHANGE_COLUMNS = ("indicator_change_pct", "px_return_pct")


def join_pairs(
    pairs: DataFrame,
    levels: DataFrame,
    bars: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    where: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per pair and month present on both sides, even if values are null, partitioned by ``keys``.

    ``keys`` uniquely identifies a row of ``pairs``; ``where`` lists additional join conditions. Both joins are
    salted to handle skew, since a major index or headline series appears in a large share of all pairs.
    """
    pair_bars = salted_join(pairs, bars, HotKeys(pairs, "symbol"), keys)
    joined = salted_join(
        pair_bars, levels, HotKeys(pairs, "series_id"), keys, on=["period"], where=where
    )
    return repartition_by_size(joined, *keys, weight=PANEL_WEIGHT)


def align_pairs(
    pairs: DataFrame,
    levels: DataFrame,
    bars: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Join each pair's levels and bars by month and add ``indicator_change_pct``.

    The indicator change is relative to the previous joined row. The price return is computed before the join,
    so it may be relative to a month that the join drops.
    """
    return pct_change(
        join_pairs(pairs, levels, bars, keys), "indicator", "indicator_change_pct", keys
    )


def load_aligned_pairs(landing: LandingZone) -> DataFrame:
    """Load all pairs from the landing zone and align their indicators and bars by month."""
    levels = build_levels_from_downloads(landing.indicators())
    bars = build_bars_from_downloads(landing.prices())
    return align_pairs(landing.pairs(), levels, bars)


def get_point_in_time_readings(
    indicators: DataFrame, start: DateLike | None = START_DATE
) -> DataFrame:
    """Return, per series and month, the latest ``reading`` among those that became available in that month.

    A reading becomes available on the later of its observation date and download date. Null values are ignored.
    """
    readings = filter_since(indicators, "ts", start).where(F.isnotnull("value"))
    with_period = readings.withColumn(
        "period", to_month(F.greatest("ts", F.to_date("fetched_at")))
    )
    deduplicated = get_latest_records(with_period, ["series_id", "period", "ts"])
    return deduplicated.groupBy("series_id", "period").agg(
        F.max(F.struct("ts", "fetched_at", "value")).alias("reading")
    )


def align_point_in_time(
    pairs: DataFrame, readings: DataFrame, bars: DataFrame
) -> DataFrame:
    """Join each of a pair's bars to the latest reading available at month end.

    This as-of join unions the pair's bars and readings into one timeline and forward-fills the latest reading.
    """
    closes = bars.select("symbol", "period", "px_close", F.lit(True).alias("is_bar"))
    pair_closes = salted_join(
        pairs.select("pair_id", "symbol"), closes, HotKeys(pairs, "symbol"), PAIR_KEYS
    )
    pair_readings = salted_join(
        pairs.select("pair_id", "series_id"),
        readings,
        HotKeys(pairs, "series_id"),
        PAIR_KEYS,
    )
    timeline = pair_closes.unionByName(pair_readings, allowMissingColumns=True)
    readings_first_window = expanding_window(PAIR_KEYS).orderBy(
        "period", F.asc_nulls_first("is_bar")
    )
    filled = partition_by(timeline, *PAIR_KEYS).withColumn(
        "reading", F.max("reading").over(readings_first_window)
    )
    return filled.where(F.col("is_bar") & F.isnotnull("reading")).select(
        "pair_id",
        "period",
        "px_close",
        F.col("reading.ts").alias("known_ts"),
        F.col("reading.value").alias("known_value"),
        F.col("reading.fetched_at").alias("known_at"),
        months_apart("period", "reading.ts").alias("age_months"),
    )


@query
def aligned_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's indicator and bar joined by month, the unrounded input to all comparisons."""
    aligned = load_aligned_pairs(LandingZone(spark, data_dir))
    measures = ["indicator", *BAR_MEASURES, "indicator_change_pct"]
    return aligned.select("pair_id", "period", "series_id", "symbol", *measures)


@query
def point_in_time_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly close with the indicator reading available at the time, to avoid look-ahead bias."""
    landing = LandingZone(spark, data_dir)
    readings = get_point_in_time_readings(landing.indicators())
    bars = build_bars_from_downloads(landing.prices())
    return align_point_in_time(landing.pairs(), readings, bars)
