"""Backtest an indicator-based timing strategy using point-in-time data at each month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.numeric import percent_change
from comove.operators.windows import ordered_window, expanding_window
from comove.plans.alignment import PAIR_KEYS, point_in_time_alignment


def backtest_timing(point_in_time_df: DataFrame) -> DataFrame:
    """Compare buy-and-hold with a strategy that buys when ``known_value`` rises and sells when it next falls.

    Both portfolios start at 1 in the pair's first month with a positive close. Assumes no interest on cash and
    no transaction costs.
    """
    window = ordered_window(PAIR_KEYS)
    cumulative_window = expanding_window(PAIR_KEYS)
    value = F.col("known_value")
    close = F.col("px_close")

    def compute_drawdown(column: str) -> Column:
        return percent_change(column, F.max(column).over(cumulative_window))

    previous = F.lag(value).over(window)
    signals = point_in_time_df.where(close > 0).withColumn(
        "has_risen", F.when(value != previous, value > previous)
    )
    is_invested = F.coalesce(
        F.last("has_risen", ignorenulls=True).over(cumulative_window), F.lit(False)
    )
    positions = signals.withColumn("is_invested", is_invested)
    was_invested = F.lag("is_invested", default=False).over(window)
    monthly_growth = positions.withColumns(
        {
            "is_trade": F.col("is_invested") != was_invested,
            "growth": F.when(was_invested, close / F.lag(close).over(window)).otherwise(
                1.0
            ),
        }
    )
    equity_curves = monthly_growth.select(
        "pair_id",
        "period",
        "is_invested",
        F.count_if("is_trade").over(cumulative_window).alias("n_trades"),
        F.product("growth").over(cumulative_window).alias("strategy_value"),
        (close / F.first(close).over(cumulative_window)).alias("hold_value"),
    )
    return equity_curves.withColumns(
        {
            f"{name}_drawdown_pct": compute_drawdown(f"{name}_value")
            for name in ("strategy", "hold")
        }
    )


@query
def indicator_timing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each pair's symbol only while its point-in-time indicator is rising, versus buy-and-hold."""
    return backtest_timing(point_in_time_alignment(spark, data_dir))
