"""Change point detection on each pair's rolling correlation, using optimal partitioning (Jackson et al., 2005)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.models.histories import fit_per_pair
from comove.operators.reshape import pack_histories
from comove.plans.alignment import PAIR_KEYS
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone

MIN_SEGMENT_MONTHS = 12
SEGMENT_PENALTY = 2.0

# Segmentations with costs within this tolerance are tied. Ties go to the earliest breakpoint.
_TIE_TOLERANCE = 1e-9


def segment_correlations(
    panel: DataFrame,
    min_months: int = MIN_SEGMENT_MONTHS,
    penalty: float = SEGMENT_PENALTY,
) -> DataFrame:
    """Split each pair's rolling correlation into constant-mean segments of at least ``min_months`` rows.

    The segmentation minimises the sum of squared deviations from the segment means plus ``penalty`` per segment.
    """
    with_corr = panel.where(F.isnotnull("rolling_corr"))
    packed = pack_histories(with_corr, PAIR_KEYS, ["rolling_corr"]).where(
        F.col("n_months") >= min_months
    )
    result_schema = "starts array<int>, ends array<int>, means array<double>"
    fit = fit_per_pair(
        partial(_find_optimal_segments, shortest=min_months, penalty=penalty),
        ["rolling_corr"],
        result_schema,
    )
    fitted = packed.withColumn("fit", fit).select("pair_id", "period", "fit.*")
    segment_structs = F.arrays_zip("starts", "ends", "means")
    segments = fitted.select(
        "pair_id", "period", F.posexplode(segment_structs).alias("at", "cut")
    )
    start = F.col("cut.starts")
    end = F.col("cut.ends")
    return segments.select(
        "pair_id",
        (F.col("at") + 1).alias("segment_no"),
        F.get("period", start).alias("first_period"),
        F.get("period", end - 1).alias("last_period"),
        (end - start).cast("long").alias("n_months"),
        F.col("cut.means").alias("mean_corr"),
    )


def _find_optimal_segments(
    values: np.ndarray, shortest: int, penalty: float
) -> tuple[list[int], list[int], list[float]]:
    """Find the starts, ends and means of the optimal segments by dynamic programming.

    ``min_cost[i]`` is the minimum cost of ``values[i:]``, omitting the sum of squares common to all segmentations.
    """
    n = len(values)
    prefix_sums = np.concatenate([[0.0], values.cumsum()])
    min_cost = np.append(np.full(n, np.inf), 0.0)

    def compute_costs(starts: np.ndarray) -> np.ndarray:
        """Return the segment cost plus the optimal remaining cost for each start and candidate end."""
        lengths = np.arange(n + 1) - starts[:, None]
        explained = (prefix_sums - prefix_sums[starts, None]) ** 2 / np.maximum(
            lengths, 1
        )
        return np.where(lengths >= shortest, penalty - explained + min_cost, np.inf)

    # Starts closer together than the minimum segment length are independent, so compute them in one batch.
    for last_start in range(n - shortest, -1, -shortest):
        starts = np.arange(max(last_start - shortest + 1, 0), last_start + 1)
        min_cost[starts] = compute_costs(starts).min(axis=1)

    boundaries, slack = [0], _TIE_TOLERANCE
    while boundaries[-1] < n:
        excess_cost = (
            compute_costs(np.array(boundaries[-1:]))[0] - min_cost[boundaries[-1]]
        )
        boundaries.append(int(np.argmax(excess_cost <= slack)))
        slack -= excess_cost[boundaries[-1]]
    return (
        boundaries[:-1],
        boundaries[1:],
        [segment.mean() for segment in np.split(values, boundaries[1:-1])],
    )


@query
def correlation_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each pair's rolling correlation and return the segments between them."""
    return segment_correlations(build_panel_from_landing(LandingZone(spark, data_dir)))
