"""Analyses of daily price moves that monthly bars do not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import to_month
from comove.functions.numeric import round_half_even
from comove.operators.partitioning import is_large, repartition_by_size, tasks_for
from comove.operators.resample import resample
from comove.operators.windows import before, change_from_previous, ordered_window
from comove.plans.bars import SYMBOL
from comove.plans.history import get_latest_prices
from comove.sources.landing import LandingZone

BIG_MOVE_PCT = 2
HIGH_VOLUME_FACTOR = 1.5
VOLUME_BASELINE_DAYS = 20

MOVE_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Returns are streamed into quantile sketches, so a task can process more of them than daily price rows.
_MOVES_WEIGHT = 1 / 4
_TASKS_PER_SKETCH = 8


def count_big_moves_by_volume(daily_prices: DataFrame) -> DataFrame:
    """Count large daily moves per symbol and month: up on high volume, down on high volume, and without high volume.

    Volume is high if it exceeds ``HIGH_VOLUME_FACTOR`` times the average of the preceding days, so each symbol's
    first ``VOLUME_BASELINE_DAYS`` days are excluded.
    """
    valid_prices = daily_prices.where((F.col("close") > 0) & (F.col("volume") >= 0))
    baseline_volume = F.avg("volume").over(before(SYMBOL, "ts", VOLUME_BASELINE_DAYS))
    flagged = valid_prices.withColumns(
        {
            "day_no": F.row_number().over(ordered_window(SYMBOL, "ts")),
            "move": change_from_previous("close", SYMBOL, "ts"),
            "is_heavy": F.col("volume") > HIGH_VOLUME_FACTOR * baseline_volume,
        }
    ).where(F.col("day_no") > VOLUME_BASELINE_DAYS)
    return_pct = round_half_even("move")
    is_high_volume = F.col("is_heavy")
    counts = {
        "n_rated": F.count("*"),
        "n_strong_up": F.count_if(is_high_volume & (return_pct >= BIG_MOVE_PCT)),
        "n_strong_down": F.count_if(is_high_volume & (return_pct <= -BIG_MOVE_PCT)),
        "n_weak": F.count_if(~is_high_volume & (F.abs(return_pct) >= BIG_MOVE_PCT)),
    }
    return resample(flagged, "ts", counts, SYMBOL)


def estimate_daily_move_quantiles(daily_prices: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of daily returns per month across all symbols.

    The aggregation shuffles only small quantile sketches.
    """
    returns = daily_prices.where(F.col("close") > 0).withColumn(
        "move", change_from_previous("close", SYMBOL, "ts")
    )
    aggregations = {
        "n_moves": F.count("*"),
        "estimates": F.percentile_approx(
            "move", list(MOVE_QUANTILES.values()), QUANTILE_ACCURACY
        ),
    }
    quantile_cols = [
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(MOVE_QUANTILES)
    ]
    colocated = _colocate_months(returns.where(F.isnotnull("move")))
    return resample(colocated, "ts", aggregations).select(
        "period", "n_moves", *quantile_cols
    )


def _colocate_months(returns: DataFrame) -> DataFrame:
    """Repartition a large input so that each month is confined to a small subset of the partitions.

    When partitioned by symbol, each task has only a few returns per month. Its sketches would retain them all
    uncompressed, sending every return of a month to the single task that merges them.
    """
    if not is_large(returns):
        return returns
    n_salt_buckets = max(tasks_for(returns, _MOVES_WEIGHT) // _TASKS_PER_SKETCH, 1)
    salted = returns.select(
        to_month("ts").alias("ts"),
        F.pmod(F.xxhash64(*SYMBOL), F.lit(n_salt_buckets)).alias("_part"),
        "move",
    )
    return repartition_by_size(salted, "ts", "_part", weight=_MOVES_WEIGHT)


@query
def volume_conviction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's large daily moves with and without high volume, which signals conviction."""
    return count_big_moves_by_volume(
        get_latest_prices(LandingZone(spark, data_dir).prices())
    )


@query
def approx_daily_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's distribution of daily returns across all symbols as a measure of market-wide stress."""
    return estimate_daily_move_quantiles(
        get_latest_prices(LandingZone(spark, data_dir).prices())
    )
