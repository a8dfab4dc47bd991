"""Detect calm and stressed regimes with a two-state hidden Markov model (HMM) fitted to each pair.

Given the regime, a month's return, log range and indicator change are independent Gaussians. Missing features are
omitted from that month's likelihood. Weak priors regularize short histories by favouring persistent regimes and
preventing either regime from collapsing onto a single observation.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.models.histories import fit_vectorized
from comove.operators.reshape import pack_histories
from comove.plans.alignment import PAIR_KEYS, load_aligned_pairs
from comove.sources.landing import LandingZone

# A pair has converged once an EM iteration changes none of its smoothed probabilities by more than this.
TOLERANCE = 1e-6

# Clip robust z-scores to this magnitude so that a single bad quote cannot form its own regime.
OUTLIER_Z_LIMIT = 4

# Priors expressed as pseudo-counts: months per regime, and transitions within and between regimes.
PRIOR_MONTHS = 2.0
PRIOR_TRANSITION_COUNTS = ((8.0, 1.0), (1.0, 8.0))

_STANDARD_NORMAL_IQR = 1.349


def fit_regime_model(aligned_df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the most likely ``regime`` and the smoothed (full-history) regime probabilities per pair and month.

    ``p_stressed_filtered`` uses the same fitted model but conditions only on the current and earlier months. The
    stressed regime is the one with wider ranges and larger absolute returns.
    """
    features = {
        "return": F.col("px_return_pct"),
        "log_range": F.when(F.col("px_range_pct") > 0, F.log("px_range_pct")),
        "change": F.col("indicator_change_pct"),
    }
    packed_df = pack_histories(
        aligned_df.withColumns(features), PAIR_KEYS, list(features)
    )
    schema_ddl = "smoothed array<double>, filtered array<double>"
    fit = fit_vectorized(
        partial(_fit_baum_welch, tolerance=tolerance), list(features), schema_ddl
    )
    fitted_df = packed_df.withColumn("fit", fit).select("pair_id", "period", "fit.*")
    return fitted_df.select(
        "pair_id", F.inline(F.arrays_zip("period", "smoothed", "filtered"))
    ).select(
        "pair_id",
        "period",
        F.when(F.col("smoothed") > 0.5, "stressed").otherwise("calm").alias("regime"),
        (1 - F.col("smoothed")).alias("p_calm"),
        F.col("smoothed").alias("p_stressed"),
        F.col("filtered").alias("p_stressed_filtered"),
    )


def _robust_z_scores(features: np.ndarray) -> np.ndarray:
    """Compute clipped z-scores from each history's median and IQR. Zero-IQR features become NaN and are ignored."""
    last_valid_idx = (~np.isnan(features)).sum(axis=0) - 1
    quartile_indices = np.rint(
        np.multiply.outer([0.25, 0.5, 0.75], last_valid_idx)
    ).astype(int)
    q1, median, q3 = np.take_along_axis(
        np.sort(features, axis=0), quartile_indices, axis=0
    )
    robust_std = np.where(q3 > q1, q3 - q1, np.nan) / _STANDARD_NORMAL_IQR
    return ((features - median) / robust_std).clip(-OUTLIER_Z_LIMIT, OUTLIER_Z_LIMIT)


def _fit_baum_welch(
    lengths: np.ndarray, *features: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Baum-Welch until all pairs converge, dropping converged pairs so that later iterations skip them.

    Axis labels are t for months, f for features, r for regimes and p for pairs.
    """
    z_scores = _robust_z_scores(np.stack(features, axis=1))
    values = np.nan_to_num(z_scores)
    sufficient_stats = np.stack([~np.isnan(z_scores), values, values**2], axis=1)
    initial_p_stressed = 1 / (1 + np.exp(1 - np.abs(values[:, 0]) - 2 * values[:, 1]))
    smoothed = np.stack([1 - initial_p_stressed, initial_p_stressed], axis=1)
    transition_counts = np.zeros((2, 2, len(lengths)))
    active_pairs = np.arange(len(lengths))
    results = np.zeros((2, *initial_p_stressed.shape))
    while len(active_pairs):
        n_months = lengths.max()
        sufficient_stats = sufficient_stats[:n_months]
        prev_smoothed = smoothed[:n_months]
        filtered, smoothed, transition_counts, second_is_stressed = _run_em_step(
            sufficient_stats, prev_smoothed, transition_counts, lengths
        )
        posteriors = np.stack([smoothed, filtered])
        results[:, :n_months, active_pairs] = np.where(
            second_is_stressed, posteriors[:, :, 1], posteriors[:, :, 0]
        )
        delta = np.abs(smoothed - prev_smoothed)[:, 0] * (
            np.arange(n_months)[:, None] < lengths
        )
        not_converged = delta.max(axis=0) > tolerance
        state = (active_pairs, lengths, sufficient_stats, smoothed, transition_counts)
        active_pairs, lengths, sufficient_stats, smoothed, transition_counts = (
            array.compress(not_converged, axis=-1) for array in state
        )
    return tuple(results.clip(0, 1))


def _run_em_step(
    sufficient_stats: np.ndarray,
    smoothed: np.ndarray,
    transition_counts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Update the parameters (M-step), recompute the posteriors (E-step) and identify the stressed regime."""
    count, total, sum_squares = np.einsum("trp,tkfp->krfp", smoothed, sufficient_stats)
    mean = total / (count + PRIOR_MONTHS)
    variance = (sum_squares + PRIOR_MONTHS) / (count + PRIOR_MONTHS) - mean**2
    coefficients = np.stack(
        [np.log(variance) + mean**2 / variance, -2 * mean / variance, 1 / variance]
    )
    log_likelihood = -0.5 * np.einsum("tkfp,krfp->trp", sufficient_stats, coefficients)
    transition_probs = transition_counts + np.array(PRIOR_TRANSITION_COUNTS)[:, :, None]
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    stress_score = mean[:, 1] + np.sqrt(variance[:, 0] + mean[:, 0] ** 2)
    return (
        *_forward_backward(likelihood, transition_probs, lengths),
        stress_score[1] >= stress_score[0],
    )


def _forward_backward(
    likelihood: np.ndarray, transition_probs: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the filtered and smoothed regime probabilities and the expected transition counts."""
    predicted = np.empty_like(likelihood)
    filtered = np.empty_like(likelihood)
    prior = np.full(likelihood.shape[1:], 0.5)
    for t, emission in enumerate(likelihood):
        predicted[t] = prior
        joint = prior * emission
        filtered[t] = posterior = joint / (joint[0] + joint[1])
        prior = posterior[0] * transition_probs[0] + posterior[1] * transition_probs[1]
    smoothed = filtered.copy()
    for t in range(len(likelihood) - 1, 0, -1):
        ratio = smoothed[t] / predicted[t]
        smoothed[t - 1] *= (
            transition_probs[:, 0] * ratio[0] + transition_probs[:, 1] * ratio[1]
        )
    non_padding_mask = np.arange(1, len(likelihood))[:, None, None] < lengths
    transition_counts = transition_probs * np.einsum(
        "trp,tsp->rsp", filtered[:-1], non_padding_mask * smoothed[1:] / predicted[1:]
    )
    return filtered, smoothed, transition_counts


@query
def hidden_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly calm and stressed probabilities from each pair's returns, ranges and indicator changes."""
    return fit_regime_model(load_aligned_pairs(LandingZone(spark, data_dir)))
