"""Correlation analyses of each pair's indicator and price levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.labels import correlation_band
from comove.functions.numeric import percent_change, round_half_even
from comove.functions.statistics import pearson
from comove.operators.changes import round_measures
from comove.operators.long_frames import RollingFrame, rolling_correlations
from comove.operators.profiling import moments
from comove.operators.windows import ROLLING_MIN_PAIRS, diff, expanding_window, zscore
from comove.plans.alignment import LEVEL_COLUMNS, PAIR_KEYS, load_aligned_pairs
from comove.plans.dashboard import effective_range, months_in_range
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone
from comove.sources.schemas import BAR_MEASURES

SWEEP_WINDOW_SIZES = (12, 24, 60, 120)

# Round to this many decimals before ranking so that floating-point noise does not break ties.
RANK_DIGITS = 6


def label_bands(panel: DataFrame) -> DataFrame:
    """Return each month's published correlation with its band and its difference from the previous row."""
    return diff(panel, "rolling_corr", "corr_diff", PAIR_KEYS).select(
        "pair_id",
        "period",
        "rolling_corr",
        correlation_band("rolling_corr").alias("band"),
        round_half_even("corr_diff").alias("corr_diff"),
    )


def sweep_windows(
    aligned: DataFrame, window_sizes: Sequence[int] = SWEEP_WINDOW_SIZES
) -> DataFrame:
    """Compute rolling correlations of the levels for each window size, requiring half a window of non-null pairs."""
    frames = {
        f"corr_{size}": RollingFrame(size, min_pairs=size // 2) for size in window_sizes
    }
    return rolling_correlations(aligned, *LEVEL_COLUMNS, frames, PAIR_KEYS).select(
        "pair_id", "period", *frames
    )


def compute_expanding_z_scores(aligned: DataFrame) -> DataFrame:
    """Compute rounded expanding-window z-scores of both levels per pair, with the sample size of each."""
    counts = {
        "n_indicator": F.count("indicator").over(expanding_window(PAIR_KEYS)),
        "n_close": F.count("px_close").over(expanding_window(PAIR_KEYS)),
    }
    z_scores = zscore(
        aligned.withColumns(counts), LEVEL_COLUMNS, PAIR_KEYS, expanding=True
    )
    return round_measures(
        z_scores.select("pair_id", "period", *counts, "indicator_z", "px_close_z")
    )


def correlate_measures(aligned: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between each pair's indicator and each bar measure.

    Only months in which both values are non-null are used.
    """
    keys = ["pair_id", "measure"]
    measures = [
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
        for name in BAR_MEASURES
    ]
    unpivoted = aligned.select("pair_id", "indicator", F.inline(F.array(*measures)))
    is_complete = F.isnotnull("indicator") & F.isnotnull("value")

    def compute_average_rank(column: str) -> Column:
        rank_window = Window.partitionBy(*keys).orderBy(
            F.when(is_complete, round_half_even(column, RANK_DIGITS)).asc_nulls_last()
        )
        # For tied rows, rank() gives the first position and count() over the ordered window gives the last.
        return F.when(
            is_complete,
            (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2,
        )

    ranked = unpivoted.withColumns(
        {
            "indicator_rank": compute_average_rank("indicator"),
            "value_rank": compute_average_rank("value"),
        }
    )
    return ranked.groupBy(*keys).agg(
        F.count_if(is_complete).alias("n_months"),
        pearson("indicator", "value", ROLLING_MIN_PAIRS).alias("pearson"),
        pearson("indicator_rank", "value_rank", ROLLING_MIN_PAIRS).alias("spearman"),
    )


def summarise_ranges(aligned: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute both levels' total percent change and their correlation over each request's z-score chart range.

    Months in which either level is missing are excluded.
    """
    ranges = requests.withColumn("range", effective_range("z_range")).select(
        "request_id", "pair_id", "range.*"
    )
    months = months_in_range(
        requests, ranges, aligned.dropna(subset=LEVEL_COLUMNS), how="left"
    )

    def compute_total_change(column: str) -> Column:
        return percent_change(F.max_by(column, "period"), F.min_by(column, "period"))

    return months.groupBy("request_id").agg(
        F.count("period").alias("n_months"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        compute_total_change("indicator").alias("indicator_move_pct"),
        compute_total_change("px_close").alias("px_move_pct"),
        pearson(*LEVEL_COLUMNS, ROLLING_MIN_PAIRS).alias("level_corr"),
    )


@query
def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation needed to convert each pair's z-scores back to levels."""
    return moments(
        load_aligned_pairs(LandingZone(spark, data_dir)), LEVEL_COLUMNS, PAIR_KEYS
    )


@query
def correlation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair's months as positively coupled, decoupled or inverse using the chart's thresholds."""
    return label_bands(build_panel_from_landing(LandingZone(spark, data_dir)))


@query
def correlation_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling correlations over one, two, five and ten years to show sensitivity to window size."""
    return sweep_windows(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def expanding_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expanding-window z-scores, which avoid look-ahead bias and do not change when new months arrive."""
    return compute_expanding_z_scores(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson and Spearman correlations of each pair's indicator with all eight bar measures."""
    return correlate_measures(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def request_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dashboard request's z-score chart range with total percent changes and level correlation."""
    landing = LandingZone(spark, data_dir)
    return summarise_ranges(load_aligned_pairs(landing), landing.read("view_requests"))
