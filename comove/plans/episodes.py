"""Detection of correlation regimes, divergences, drawdowns and extreme months in each pair's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.labels import correlation_band
from comove.functions.numeric import percent_change, round_half_even
from comove.operators.selection import top_n_per_ordering
from comove.operators.spells import find_streaks
from comove.operators.windows import ordered_window, expanding_window
from comove.plans.alignment import PAIR_KEYS, load_aligned_pairs
from comove.plans.panel import build_panel_from_landing
from comove.plans.swings import TIE_DIGITS
from comove.sources.landing import LandingZone

DIVERGENCE_GAP = 2
DRAWDOWN_PCT = 10
EXTREME_MONTHS = 3


def find_regimes(panel: DataFrame) -> DataFrame:
    """Find streaks in which a pair's correlation stays in one band, with the min and max correlation of each."""
    with_band = panel.withColumn("band", correlation_band("rolling_corr"))
    aggregations = [
        F.min("rolling_corr").alias("min_corr"),
        F.max("rolling_corr").alias("max_corr"),
    ]
    return find_streaks(with_band, "band", PAIR_KEYS, aggregations)


def find_divergences(panel: DataFrame, min_gap: float = DIVERGENCE_GAP) -> DataFrame:
    """Find streaks in which one z-score exceeds the other by at least ``min_gap``, with the earliest peak of each."""
    gap = F.col("gap")
    with_direction = (
        panel.withColumn("gap", F.col("px_close_z") - F.col("indicator_z"))
        .withColumn("gap", round_half_even("gap"))
        .withColumn(
            "direction",
            F.when(gap >= min_gap, "price_above").when(
                gap <= -min_gap, "indicator_above"
            ),
        )
    )
    peak = F.min(F.struct((-F.abs(gap)).alias("narrowness"), "period", "gap"))
    return find_streaks(
        with_direction,
        "direction",
        PAIR_KEYS,
        [peak["gap"].alias("peak_gap"), peak["period"].alias("peak_period")],
    )


def find_drawdowns(
    aligned: DataFrame, min_depth_pct: float = DRAWDOWN_PCT
) -> DataFrame:
    """Find drawdowns of at least ``min_depth_pct``, from a record high close to the lowest close before recovery."""
    with_running_max = aligned.where(F.col("px_close") > 0).withColumn(
        "record", F.max("px_close").over(expanding_window(PAIR_KEYS))
    )
    last_peak = F.max(
        F.when(F.col("px_close") == F.col("record"), F.col("period"))
    ).over(expanding_window(PAIR_KEYS))
    drawdowns = (
        with_running_max.withColumn("peak_period", last_peak)
        .groupBy("pair_id", "peak_period")
        .agg(
            F.min(F.struct("period", "px_close", "indicator")).alias("peak"),
            F.min(F.struct("px_close", "period", "indicator")).alias("trough"),
        )
    )
    return drawdowns.select(
        "pair_id",
        "peak_period",
        F.col("trough.period").alias("trough_period"),
        F.lead("peak_period")
        .over(ordered_window(PAIR_KEYS, "peak_period"))
        .alias("recovery_period"),
        percent_change("trough.px_close", "peak.px_close").alias("depth_pct"),
        percent_change("trough.indicator", "peak.indicator").alias(
            "indicator_move_pct"
        ),
    ).where(round_half_even("depth_pct") <= -min_depth_pct)


def find_extreme_ranges(aligned: DataFrame, n: int = EXTREME_MONTHS) -> DataFrame:
    """Find each pair's ``n`` widest ('volatile') and narrowest ('calm') monthly ranges, breaking ties by earliest month."""
    range_pct = round_half_even("px_range_pct", TIE_DIGITS)
    orderings = {
        "volatile": [range_pct.desc(), F.asc("period")],
        "calm": [range_pct.asc(), F.asc("period")],
    }
    return top_n_per_ordering(
        aligned.where(F.isnotnull("px_range_pct")), n, orderings, PAIR_KEYS
    ).select(
        "pair_id",
        "side",
        "place",
        "period",
        "px_range_pct",
        "px_return_pct",
        "indicator",
        "indicator_change_pct",
    )


@query
def correlation_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each pair's rolling correlation into date ranges of positive, decoupled and inverse regimes."""
    return find_regimes(build_panel_from_landing(LandingZone(spark, data_dir)))


@query
def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes in which the price and indicator z-scores differ by two or more."""
    return find_divergences(build_panel_from_landing(LandingZone(spark, data_dir)))


@query
def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's price drawdowns of 10% or more, with the indicator's change from peak to trough."""
    return find_drawdowns(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def extreme_range_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's three most and three least volatile months, with the indicator's level and change."""
    return find_extreme_ranges(load_aligned_pairs(LandingZone(spark, data_dir)))
