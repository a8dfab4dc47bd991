"""Per-pair statistical inference: bootstrap intervals, robust regression, Granger causality and cointegration."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import months_apart
from comove.models.histories import fit_per_pair, fit_vectorized
from comove.operators.reshape import pack_histories, is_non_constant
from comove.operators.windows import ordered_window, unbounded_window
from comove.plans.alignment import PAIR_KEYS, CHANGE_COLUMNS, load_aligned_pairs
from comove.sources.landing import LandingZone

CHANGE, RETURN = CHANGE_COLUMNS

MIN_TEST_MONTHS = 24
MIN_FIT_MONTHS = 12

RESAMPLES = 1000
CI_QUANTILES = (0.025, 0.975)

GRANGER_LAGS = 2

# Sums of squares below these tolerances indicate an exact fit, for which the test statistics are not meaningful.
GRANGER_EXACT_FIT_TOLERANCE = 1e-9
RESIDUAL_EXACT_FIT_TOLERANCE = 1e-12

_NOISE_TOLERANCE = 1e-12
_COLLINEARITY_TOLERANCE = 1e-10


def _pack_change_histories(aligned_df: DataFrame, min_months: int) -> DataFrame:
    return pack_histories(
        aligned_df.dropna(subset=CHANGE_COLUMNS), PAIR_KEYS, CHANGE_COLUMNS
    ).where(F.col("n_months") >= min_months)


def bootstrap_correlations(
    aligned_df: DataFrame, resamples: int = RESAMPLES
) -> DataFrame:
    """Compute each pair's correlation of monthly changes with a 95% percentile bootstrap confidence interval."""
    packed_df = _pack_change_histories(aligned_df, MIN_TEST_MONTHS).where(
        is_non_constant(CHANGE) & is_non_constant(RETURN)
    )
    schema_ddl = "swing_corr double, corr_low double, corr_high double"
    fit = fit_vectorized(
        partial(_bootstrap, resamples=resamples), CHANGE_COLUMNS, schema_ddl
    )
    return packed_df.withColumn("fit", fit).select("pair_id", "n_months", "fit.*")


def _bootstrap(
    lengths: np.ndarray, x: np.ndarray, y: np.ndarray, resamples: int
) -> tuple[np.ndarray, ...]:
    """Bootstrap each pair, seeding by history length so equal-length pairs share resamples and runs are repeatable."""
    results = np.empty((len(lengths), 3))
    for n in np.unique(lengths):
        sample_indices = (
            np.random.default_rng(n).integers(n, size=(resamples, n))
            + n * np.arange(resamples)[:, None]
        )
        weights = (
            np.bincount(sample_indices.ravel(), minlength=resamples * n).reshape(
                resamples, n
            )
            / n
        )
        for pair_idx in np.flatnonzero(lengths == n):
            results[pair_idx] = _compute_confidence_interval(
                x[:n, pair_idx], y[:n, pair_idx], weights
            )
    return tuple(results.T)


def _compute_confidence_interval(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Return the correlation and the bounds of its bootstrap confidence interval.

    ``weights`` holds each month's weight in each resample, so one matrix product gives the moments of all resamples.
    """
    x, y = x - np.median(x), y - np.median(y)
    mean_x, mean_y, mean_xx, mean_yy, mean_xy = (
        np.stack([x, y, x * x, y * y, x * y]) @ weights.T
    )
    var_x = mean_xx - mean_x**2
    var_y = mean_yy - mean_y**2
    has_variance = (var_x > _NOISE_TOLERANCE * mean_xx) & (
        var_y > _NOISE_TOLERANCE * mean_yy
    )
    correlations = (mean_xy - mean_x * mean_y)[has_variance] / np.sqrt(
        var_x[has_variance] * var_y[has_variance]
    )
    return np.corrcoef(x, y)[0, 1], *np.quantile(correlations.clip(-1, 1), CI_QUANTILES)


def fit_robust_regressions(aligned_df: DataFrame) -> DataFrame:
    """Fit a least absolute deviations (LAD) regression of returns on indicator changes for each pair."""
    packed_df = _pack_change_histories(aligned_df, MIN_FIT_MONTHS).where(
        is_non_constant(CHANGE)
    )
    fit = fit_per_pair(
        _fit_lad_regression,
        CHANGE_COLUMNS,
        "slope double, intercept double, mean_abs_error double",
    )
    return packed_df.withColumn("fit", fit).select("pair_id", "n_months", "fit.*")


def _fit_lad_regression(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Fit a LAD regression by applying Kelley's cutting-plane method (1960) to the slope.

    For a given slope, the optimal intercept is the median residual, and the loss is the sum of the upper half of the
    residuals minus that of the lower half. The loss is convex and piecewise linear in the slope. Two tangents with
    gradients of opposite sign bracket the minimum. Each iteration replaces one with the tangent at their
    intersection, until the loss there no longer exceeds their lower bound.
    """
    half = len(x) // 2

    def compute_tangent(residuals: np.ndarray) -> tuple[float, float]:
        order = np.argsort(residuals, kind="stable")
        lower, upper = order[:half], order[-half:]
        return (y[upper] - y[lower]).sum(), (x[lower] - x[upper]).sum()

    left_cut = compute_tangent(x)
    right_cut = compute_tangent(-x)
    seen_slopes = set()
    while (
        slope := (left_cut[0] - right_cut[0]) / (right_cut[1] - left_cut[1])
    ) not in seen_slopes:
        seen_slopes.add(slope)
        offset, gradient = compute_tangent(y - slope * x)
        if gradient == 0 or offset + gradient * slope <= (
            right_cut[0] + right_cut[1] * slope
        ) * (1 + _NOISE_TOLERANCE):
            break
        left_cut, right_cut = (
            ((offset, gradient), right_cut)
            if gradient < 0
            else (left_cut, (offset, gradient))
        )
    intercept = np.median(y - slope * x)
    return slope, intercept, np.abs(y - slope * x - intercept).mean()


def run_granger_tests(aligned_df: DataFrame) -> DataFrame:
    """Run a two-lag Granger causality F-test on each pair's monthly changes, in both directions."""
    schema_ddl = "n_months bigint, rss_own array<double>, rss_full array<double>"
    fit = fit_per_pair(
        _compute_granger_rss, ["period", *CHANGE_COLUMNS], schema_ddl
    ).alias("fit")
    rss_df = (
        _pack_change_histories(aligned_df, MIN_TEST_MONTHS + GRANGER_LAGS)
        .select("pair_id", fit)
        .select("pair_id", "fit.*")
    )
    directions = F.lit(["indicator_to_price", "price_to_indicator"]).alias("direction")
    tests_df = rss_df.where(F.col("n_months") >= MIN_TEST_MONTHS).select(
        "pair_id", "n_months", F.inline(F.arrays_zip(directions, "rss_own", "rss_full"))
    )
    rss_restricted = F.col("rss_own")
    rss_full = F.col("rss_full")
    f_stat = (
        (rss_restricted - rss_full)
        / GRANGER_LAGS
        / (rss_full / (F.col("n_months") - 2 * GRANGER_LAGS - 1))
    )
    result_df = tests_df.select(
        "pair_id", "direction", "n_months", rss_restricted, rss_full
    )
    return result_df.withColumn(
        "f_stat", F.when(rss_full >= GRANGER_EXACT_FIT_TOLERANCE, f_stat)
    )


def _compute_granger_rss(
    periods: np.ndarray, changes: np.ndarray, returns: np.ndarray
) -> tuple[int, list, list]:
    months = periods.astype("datetime64[M]").astype(int)
    sample_idx = (
        np.flatnonzero(months[GRANGER_LAGS:] - months[:-GRANGER_LAGS] == GRANGER_LAGS)
        + GRANGER_LAGS
    )
    if len(sample_idx) < MIN_TEST_MONTHS:
        return len(sample_idx), [], []
    lag_idx = sample_idx[:, None] - np.arange(1, GRANGER_LAGS + 1)
    rss_restricted, rss_full = [], []
    for target, predictor in ((returns, changes), (changes, returns)):
        rss_restricted.append(
            _residual_sum_of_squares(target[lag_idx], target[sample_idx])
        )
        rss_full.append(
            min(
                rss_restricted[-1],
                _residual_sum_of_squares(
                    np.hstack([target[lag_idx], predictor[lag_idx]]), target[sample_idx]
                ),
            )
        )
    return len(sample_idx), rss_restricted, rss_full


def _residual_sum_of_squares(features: np.ndarray, target: np.ndarray) -> float:
    """Return the RSS of an OLS fit with an intercept. Features are scaled first, so only collinear ones are ignored."""
    features = features - features.mean(axis=0)
    target = target - target.mean()
    norms = np.linalg.norm(features, axis=0)
    features = features / np.where(norms > 0, norms, 1)
    residuals = (
        target
        - features @ np.linalg.lstsq(features, target, rcond=_COLLINEARITY_TOLERANCE)[0]
    )
    return float(residuals @ residuals)


def run_cointegration_tests(aligned_df: DataFrame) -> DataFrame:
    """Run the Engle-Granger test per pair: regress log close on the indicator, then test residuals for a unit root.

    ``adjustment`` is the monthly change in the residual as a fraction of its previous value, negative under mean
    reversion. A more negative ``t_stat`` is stronger evidence of cointegration.
    """
    pair_window = unbounded_window(PAIR_KEYS)
    lag_window = ordered_window(PAIR_KEYS)
    valid_df = aligned_df.where(F.isnotnull("indicator") & (F.col("px_close") > 0))
    x, y = F.col("indicator"), F.log("px_close")
    fitted_df = valid_df.withColumns(
        {
            "slope": F.regr_slope(y, x).over(pair_window),
            "mean_x": F.avg(x).over(pair_window),
            "mean_y": F.avg(y).over(pair_window),
        }
    ).withColumn(
        "residual", y - F.col("mean_y") - F.col("slope") * (x - F.col("mean_x"))
    )
    is_consecutive = months_apart("period", F.lag("period").over(lag_window)) == 1
    lagged_df = fitted_df.withColumn(
        "previous", F.when(is_consecutive, F.lag("residual").over(lag_window))
    )
    resid_lag = F.col("previous")
    resid_diff = F.col("residual") - F.col("previous")
    adjustment = F.try_divide(
        F.sum(resid_diff * resid_lag).over(pair_window),
        F.sum(resid_lag * resid_lag).over(pair_window),
    )
    stats_df = (
        lagged_df.withColumn("pull", adjustment)
        .groupBy("pair_id")
        .agg(
            F.count("*").alias("n_months"),
            (F.min("px_close") < F.max("px_close")).alias("close_varies"),
            F.max("slope").alias("slope"),
            F.max(F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias(
                "intercept"
            ),
            F.count(resid_lag).alias("n_steps"),
            F.max("pull").alias("pull"),
            F.sum(resid_lag * resid_lag).alias("spread"),
            F.sum((resid_diff - F.col("pull") * resid_lag) ** 2).alias("rss"),
        )
        .where(
            (F.col("n_months") >= MIN_TEST_MONTHS)
            & F.isnotnull("slope")
            & F.col("close_varies")
        )
    )
    is_testable = (F.col("n_steps") >= MIN_FIT_MONTHS) & (
        F.least("spread", "rss") >= RESIDUAL_EXACT_FIT_TOLERANCE
    )
    standard_error = F.sqrt(F.col("rss") / (F.col("n_steps") - 1) / F.col("spread"))
    return stats_df.select(
        "pair_id",
        "n_months",
        "slope",
        "intercept",
        "n_steps",
        F.when(is_testable, F.col("pull")).alias("adjustment"),
        F.when(is_testable, F.col("pull") / standard_error).alias("t_stat"),
    )


@query
def correlation_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each pair's correlation of monthly changes to assess its significance."""
    return bootstrap_correlations(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def robust_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's sensitivity of returns to indicator changes, robust to market crashes and bad quotes."""
    return fit_robust_regressions(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def granger_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each pair's lagged indicator changes help predict its returns, and vice versa."""
    return run_granger_tests(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def cointegration_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each pair's levels are cointegrated or only spuriously correlated through unrelated trends."""
    return run_cointegration_tests(load_aligned_pairs(LandingZone(spark, data_dir)))
