"""Time series similarity per pair: exponentially weighted correlation, detrended correlation and dynamic time warping."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.models.histories import fit_vectorized
from comove.operators.reshape import pack_histories
from comove.operators.windows import ROLLING_MIN_PAIRS, ROLLING_ROWS
from comove.plans.alignment import LEVEL_COLUMNS, PAIR_KEYS, load_aligned_pairs
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone

# The standard Hodrick-Prescott smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600
MIN_TREND_MONTHS = 24

# A cycle with less than this fraction of its series' standard deviation is treated as numerical noise.
FLAT_CYCLE_TOLERANCE = 1e-6

MAX_SHIFT_MONTHS = 6
MIN_WARP_MONTHS = 12


def compute_ewm_correlation(aligned: DataFrame, span: int = ROLLING_ROWS) -> DataFrame:
    """Compute expanding, exponentially weighted means and correlation for each month where both levels are present."""
    packed = pack_histories(
        aligned.dropna(subset=LEVEL_COLUMNS), PAIR_KEYS, LEVEL_COLUMNS
    )
    result_columns = ("indicator_mean", "px_close_mean", "weighted_corr")
    result_schema = ", ".join(f"{name} array<double>" for name in result_columns)
    fitted = packed.withColumn(
        "fit",
        fit_vectorized(
            partial(_compute_ewm_stats, decay=(span - 1) / (span + 1)),
            LEVEL_COLUMNS,
            result_schema,
        ),
    )
    return fitted.select("pair_id", "period", "fit.*").select(
        "pair_id", F.inline(F.arrays_zip("period", *result_columns))
    )


def _compute_ewm_stats(
    _: np.ndarray, x: np.ndarray, y: np.ndarray, decay: float
) -> tuple[np.ndarray, ...]:
    """Apply West's weighted update (1979) to deviations from the mean, avoiding precision loss on constant prices."""
    levels = np.stack([x, y], axis=1)
    deviations = np.zeros_like(levels)
    sum_squares = np.zeros_like(levels)
    sum_products = np.zeros_like(x)
    weight_sum = 1.0
    for t in range(1, len(levels)):
        delta = deviations[t - 1] + (levels[t] - levels[t - 1])
        weight_sum = decay * weight_sum + 1
        deviations[t] = delta * (1 - 1 / weight_sum)
        sum_squares[t] = decay * sum_squares[t - 1] + delta * deviations[t]
        sum_products[t] = decay * sum_products[t - 1] + delta[0] * deviations[t, 1]
    denominator = np.sqrt(sum_squares).prod(axis=1)
    correlation = sum_products / np.where(denominator > 0, denominator, np.nan)
    correlation[: ROLLING_MIN_PAIRS - 1] = np.nan
    means = levels - deviations
    return means[:, 0], means[:, 1], correlation


def correlate_cycles(
    aligned: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Compute the standard deviations and correlation of each pair's Hodrick-Prescott indicator and log close cycles."""
    value_columns = ["indicator", "log_close"]
    valid_rows = aligned.where(
        F.isnotnull("indicator") & (F.col("px_close") > 0)
    ).withColumn("log_close", F.log("px_close"))
    packed = pack_histories(valid_rows, PAIR_KEYS, value_columns).where(
        F.col("n_months") >= MIN_TREND_MONTHS
    )
    result_schema = "indicator_cycle_std double, px_cycle_std double, cycle_corr double"
    fit = fit_vectorized(
        partial(_compute_cycle_stats, smoothing=smoothing), value_columns, result_schema
    )
    return packed.withColumn("fit", fit).select("pair_id", "n_months", "fit.*")


def _compute_cycle_stats(
    lengths: np.ndarray, x: np.ndarray, y: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    series = np.stack([x, y], axis=1)
    cycles = _extract_hp_cycles(series, smoothing)
    cycle_std = np.sqrt((cycles**2).sum(axis=0) / (lengths - 1))
    cycle_std[cycle_std < FLAT_CYCLE_TOLERANCE * np.nanstd(series, axis=0, ddof=1)] = 0
    denominator = cycle_std.prod(axis=0) * (lengths - 1)
    return (
        cycle_std[0],
        cycle_std[1],
        cycles.prod(axis=1).sum(axis=0)
        / np.where(denominator > 0, denominator, np.nan),
    )


def _extract_hp_cycles(series: np.ndarray, smoothing: float) -> np.ndarray:
    """Subtract each series' Hodrick-Prescott trend. The resulting cycle has zero mean and is zero in the padding.

    With D the second-difference operator, the cycle is D'z where (DD' + I/smoothing) z = D series. The matrix is
    pentadiagonal with the same bands for every length, so one banded elimination solves all pairs in linear time.
    """
    second_diffs = np.diff(series, 2, axis=0)
    size = len(second_diffs)
    pivot = np.ones(size + 4)
    subdiag1 = np.zeros(size + 4)
    subdiag2 = np.zeros(size + 4)
    z = np.zeros((size + 4, *series.shape[1:]))
    for t in range(2, size + 2):
        pivot[t] = (
            6 + 1 / smoothing - subdiag1[t - 1] ** 2 * pivot[t - 1] - subdiag2[t - 2]
        )
        subdiag1[t], subdiag2[t] = (-4 - subdiag1[t - 1]) / pivot[t], 1 / pivot[t]
        z[t] = (
            second_diffs[t - 2]
            - subdiag1[t - 1] * z[t - 1]
            - subdiag2[t - 2] * z[t - 2]
        )
    z = np.nan_to_num(z)
    for t in range(size + 1, 1, -1):
        z[t] = z[t] / pivot[t] - subdiag1[t] * z[t + 1] - subdiag2[t] * z[t + 2]
    return np.diff(z, 2, axis=0)


def compute_dtw_distance(
    panel: DataFrame, max_shift: int = MAX_SHIFT_MONTHS
) -> DataFrame:
    """Compute the mean absolute distance between each pair's z-score series, with and without dynamic time warping."""
    z_columns = ["indicator_z", "px_close_z"]
    packed = pack_histories(panel.dropna(subset=z_columns), PAIR_KEYS, z_columns).where(
        F.col("n_months") >= MIN_WARP_MONTHS
    )
    fit = fit_vectorized(
        partial(_compute_dtw, max_shift=max_shift),
        z_columns,
        "warped_distance double, plain_distance double",
    )
    return packed.withColumn("fit", fit).select("pair_id", "n_months", "fit.*")


def _compute_dtw(
    lengths: np.ndarray, x: np.ndarray, y: np.ndarray, max_shift: int
) -> tuple[np.ndarray, ...]:
    """Return the banded DTW distance and the unwarped distance, both divided by series length.

    ``min_cost[k]`` is the minimum cost of aligning x up to month t with y up to month t + k - max_shift.
    """
    band_width = 2 * max_shift + 1
    padded_y = np.pad(y, ((max_shift, max_shift), (0, 0)), constant_values=np.nan)
    min_cost = np.full((band_width + 1, len(lengths)), np.inf)
    min_cost[max_shift] = 0
    diagonal_cost = np.empty_like(x)
    for t in range(len(x)):
        distances = np.fmin(np.abs(x[t] - padded_y[t : t + band_width]), np.inf)
        min_cost[:band_width] = distances + np.minimum(min_cost[:-1], min_cost[1:])
        for k in range(1, band_width):
            np.minimum(min_cost[k], min_cost[k - 1] + distances[k], out=min_cost[k])
        diagonal_cost[t] = min_cost[max_shift]
    last_indices = lengths - 1, np.arange(len(lengths))
    return (
        diagonal_cost[last_indices] / lengths,
        np.abs(x - y).cumsum(axis=0)[last_indices] / lengths,
    )


@query
def weighted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exponentially weighted correlation, a smoother alternative to a rolling window."""
    return compute_ewm_correlation(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def detrended_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's correlation after detrending, to avoid spurious correlation from long-run growth."""
    return correlate_cycles(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def warped_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DTW distance between each pair's normalised series, allowing a lead or lag of up to six months."""
    return compute_dtw_distance(build_panel_from_landing(LandingZone(spark, data_dir)))
