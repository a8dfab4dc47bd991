"""Analyses of whether indicator changes correlate with, lead or predict returns.

Trending levels are spuriously correlated. Using their monthly changes ("swings") avoids this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import months_apart
from comove.functions.numeric import percent_change, round_half_even
from comove.functions.statistics import pearson
from comove.operators.medians import exact_median
from comove.operators.resample import fill_periods
from comove.operators.windows import (
    ROLLING_MIN_PAIRS,
    ROLLING_ROWS,
    before,
    ordered_window,
    trailing_window,
    unbounded_window,
)
from comove.plans.alignment import (
    PAIR_KEYS,
    CHANGE_COLUMNS,
    align_pairs,
    load_aligned_pairs,
)
from comove.plans.bars import SYMBOL, build_bars_from_downloads, with_next_return
from comove.plans.coupling import RANK_DIGITS
from comove.plans.indicators import build_levels_from_downloads
from comove.sources.landing import LandingZone
from comove.workspace import materialize

CHANGE, RETURN = CHANGE_COLUMNS

MAX_LAG_MONTHS = 12
MIN_HISTORY_MONTHS = 12
SHOCK_PCT = 5
SHOCK_HORIZONS = (1, 3, 6, 12)

# Round derived values to this many decimals before ranking, so that floating-point noise does not break ties.
TIE_DIGITS = 9


def count_direction_agreement(aligned: DataFrame) -> DataFrame:
    """Count each pair's months where indicator and price moved together, moved oppositely, or either was flat."""
    indicator_sign, price_sign = (
        F.signum(round_half_even(column)) for column in CHANGE_COLUMNS
    )
    return (
        aligned.dropna(subset=CHANGE_COLUMNS)
        .groupBy("pair_id")
        .agg(
            F.count("*").alias("n_months"),
            F.count_if((indicator_sign > 0) & (price_sign > 0)).alias("n_both_up"),
            F.count_if((indicator_sign < 0) & (price_sign < 0)).alias("n_both_down"),
            F.count_if((indicator_sign > 0) & (price_sign < 0)).alias("n_indicator_up"),
            F.count_if((indicator_sign < 0) & (price_sign > 0)).alias("n_price_up"),
            F.count_if(indicator_sign * price_sign == 0).alias("n_flat"),
            F.try_divide(
                F.count_if(indicator_sign * price_sign > 0),
                F.count_if(indicator_sign * price_sign != 0),
            ).alias("agreement"),
            pearson(*CHANGE_COLUMNS, ROLLING_MIN_PAIRS).alias("swing_corr"),
        )
    )


def correlate_lags(aligned: DataFrame, max_lag: int = MAX_LAG_MONTHS) -> DataFrame:
    """For each pair and lag, correlate the indicator's change with the return that many months later.

    Filling in missing months makes a calendar lag a row offset, so all lags are computed in one pass without a join.
    """
    filled = fill_periods(
        aligned.select("pair_id", "period", *CHANGE_COLUMNS), PAIR_KEYS
    )
    shifted_returns = F.array(
        *(
            F.lead(RETURN, lag).over(ordered_window(PAIR_KEYS))
            for lag in range(-max_lag, max_lag + 1)
        )
    )
    exploded = (
        filled.select("pair_id", CHANGE, shifted_returns.alias("nearby"))
        .where(F.isnotnull(CHANGE))
        .select("pair_id", CHANGE, F.posexplode("nearby").alias("offset", RETURN))
    )
    correlations = (
        exploded.groupBy("pair_id", (F.col("offset") - max_lag).alias("lag_months"))
        .agg(
            F.count(RETURN).alias("n_months"),
            pearson(*CHANGE_COLUMNS, ROLLING_MIN_PAIRS).alias("lag_corr"),
        )
        .where(F.isnotnull("lag_corr"))
    )
    abs_corr = F.abs(round_half_even("lag_corr", TIE_DIGITS))
    rank_window = Window.partitionBy("pair_id").orderBy(
        abs_corr.desc(), F.abs("lag_months"), "lag_months"
    )
    return correlations.withColumn(
        "is_strongest", F.row_number().over(rank_window) == 1
    )


def fit_rolling_regression(
    aligned: DataFrame,
    window_size: int = ROLLING_ROWS,
    min_rows: int = ROLLING_MIN_PAIRS,
) -> DataFrame:
    """Fit a least-squares regression of return on indicator change over each month's trailing window."""
    window = trailing_window(PAIR_KEYS, window_size)
    fits = aligned.select(
        "pair_id",
        "period",
        F.regr_count(RETURN, CHANGE).over(window).alias("n_months"),
        F.regr_slope(RETURN, CHANGE).over(window).alias("slope"),
        F.regr_intercept(RETURN, CHANGE).over(window).alias("intercept"),
        pearson(*CHANGE_COLUMNS, min_rows, window).alias("swing_corr"),
    )
    has_min_rows = F.col("n_months") >= min_rows
    return fits.withColumns(
        {name: F.when(has_min_rows, F.col(name)) for name in ("slope", "intercept")}
    )


def forecast_walk_forward(
    aligned: DataFrame, min_history: int = MIN_HISTORY_MONTHS
) -> DataFrame:
    """Forecast each return from the previous month's indicator change, using a regression fitted on past data only.

    The fit is an expanding-window aggregate, so monthly refitting takes a single pass. The baseline is the mean return.
    """
    pair_window = ordered_window(PAIR_KEYS)
    is_consecutive = months_apart("period", F.lag("period").over(pair_window)) == 1
    predictor = F.when(is_consecutive, F.lag(CHANGE).over(pair_window))
    samples = aligned.withColumn("predictor", predictor).dropna(
        subset=["predictor", RETURN]
    )
    training_window = before(PAIR_KEYS)
    baseline = F.avg(RETURN).over(training_window)
    slope = F.zeroifnull(F.regr_slope(RETURN, "predictor").over(training_window))
    return samples.select(
        "pair_id",
        "period",
        F.count("*").over(training_window).alias("n_history"),
        F.col(RETURN).alias("actual_return_pct"),
        baseline.alias("baseline_return_pct"),
        (
            baseline
            + slope * (F.col("predictor") - F.avg("predictor").over(training_window))
        ).alias("predicted_return_pct"),
    ).where(F.col("n_history") >= min_history)


def returns_by_quintile(
    aligned: DataFrame, min_months: int = MIN_HISTORY_MONTHS
) -> DataFrame:
    """Summarize ``next_return_pct`` by pair and indicator level quintile. Tied levels share a quintile."""
    non_null = aligned.dropna(subset=["indicator", "next_return_pct"])
    ranked = non_null.withColumn(
        "level", round_half_even("indicator", RANK_DIGITS)
    ).withColumns(
        {
            "n_lower": F.rank().over(ordered_window(PAIR_KEYS, "level")) - 1,
            "n": F.count("*").over(unbounded_window(PAIR_KEYS, "level")),
        }
    )
    quintile = (
        (1 + F.floor(5 * F.col("n_lower") / F.col("n"))).cast("int").alias("quintile")
    )
    return (
        ranked.where(F.col("n") >= min_months)
        .groupBy("pair_id", quintile)
        .agg(
            F.count("*").alias("n_months"),
            F.avg("indicator").alias("mean_indicator"),
            F.avg("next_return_pct").alias("mean_next_return_pct"),
            F.avg((F.col("next_return_pct") > 0).cast("int")).alias("share_up"),
        )
    )


def run_shock_event_study(
    pairs: DataFrame,
    levels: DataFrame,
    bars: DataFrame,
    horizons: Sequence[int] = SHOCK_HORIZONS,
) -> DataFrame:
    """Summarize the paired symbols' forward returns after indicator shocks, by series, direction and horizon.

    A headline series is paired with a large share of all symbols, so a distributed median is used to handle the skew.
    """
    pair_keys = ["series_id", "symbol"]
    forward_returns = [
        F.struct(
            F.lit(horizon).alias("horizon_months"),
            percent_change(
                F.lead("px_close", horizon).over(ordered_window(SYMBOL)), "px_close"
            ).alias("outcome"),
        )
        for horizon in horizons
    ]
    with_forward_returns = bars.withColumn("outcomes", F.array(*forward_returns))
    aligned = align_pairs(
        pairs.select(*pair_keys).distinct(), levels, with_forward_returns, pair_keys
    )
    change = round_half_even(CHANGE)
    direction = (
        F.when(change >= SHOCK_PCT, "rise")
        .when(change <= -SHOCK_PCT, "fall")
        .alias("direction")
    )
    outcomes = aligned.select(
        *pair_keys, "period", direction, F.inline("outcomes")
    ).dropna()
    group_keys = ["series_id", "direction", "horizon_months"]
    is_first_for_symbol = (
        F.row_number().over(ordered_window([*group_keys, "symbol"])) == 1
    )
    flagged = materialize(
        outcomes.select(
            *group_keys, "outcome", is_first_for_symbol.cast("int").alias("is_first")
        ),
        "shocks",
    )
    sums = {
        "n_symbols": F.col("is_first"),
        "total": F.col("outcome"),
        "n_up": (F.col("outcome") > 0).cast("int"),
    }
    return exact_median(flagged, group_keys, "outcome", sums).select(
        *group_keys,
        F.col("n_rows").alias("n_outcomes"),
        "n_symbols",
        (F.col("total") / F.col("n_rows")).alias("mean_return_pct"),
        F.col("median").alias("median_return_pct"),
        (F.col("n_up") / F.col("n_rows")).alias("share_up"),
    )


def load_aligned_pairs_with_next_return(landing: LandingZone) -> DataFrame:
    """Load all pairs' aligned months with the symbol's next return, even if the join drops that next month."""
    bars = with_next_return(build_bars_from_downloads(landing.prices()))
    return align_pairs(
        landing.pairs(), build_levels_from_downloads(landing.indicators()), bars
    )


@query
def swing_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pair's directional agreement and correlation between indicator changes and returns."""
    return count_direction_agreement(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each pair's monthly changes at lags of up to a year. A positive lag means the indicator leads."""
    return correlate_lags(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def rolling_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each pair's returns to indicator changes over a rolling one-year window."""
    return fit_rolling_regression(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether last month's indicator change predicts this month's return, refitting every month."""
    return forecast_walk_forward(load_aligned_pairs(LandingZone(spark, data_dir)))


@query
def returns_by_indicator_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-month returns by indicator quintile to show whether low or high levels precede better returns."""
    return returns_by_quintile(
        load_aligned_pairs_with_next_return(LandingZone(spark, data_dir))
    )


@query
def indicator_shock_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the paired symbols' returns 1 to 12 months after an indicator moves by 5% or more."""
    landing = LandingZone(spark, data_dir)
    return run_shock_event_study(
        landing.pairs(),
        build_levels_from_downloads(landing.indicators()),
        build_bars_from_downloads(landing.prices()),
    )
