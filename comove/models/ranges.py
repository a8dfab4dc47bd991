"""Forecast a symbol's intra-month price range one month ahead.

Ranges show volatility clustering and mean reversion, so the log range is regressed on its trailing averages over
several horizons, as in Corsi's heterogeneous autoregressive (HAR) model (2009). One model is pooled across all symbols.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, date_literal
from comove.models.linear import Evaluation, LinearModel, evaluate
from comove.operators.windows import before, ordered_window
from comove.plans.bars import SYMBOL, build_bars_from_downloads
from comove.sources.landing import LandingZone, check_setup
from comove.workspace import materialize, make_work_path

HOLDOUT_START = date(2024, 1, 1)

# Lookback window in months for each trailing-average feature; None means all preceding months.
HORIZONS = {"last_month": 1, "last_quarter": 3, "last_year": 12, "all_months": None}


def range_examples(bars_df: DataFrame) -> DataFrame:
    """Build examples for months whose current and previous ranges are positive. Features use earlier months only."""
    range_pct = F.col("px_range_pct")
    log_ranges_df = bars_df.withColumn(
        "log_range", F.when(range_pct > 0, F.log(range_pct))
    )
    return log_ranges_df.select(
        "symbol",
        "period",
        range_pct.alias("actual_range_pct"),
        F.lag(range_pct).over(ordered_window(SYMBOL)).alias("previous_range_pct"),
        "log_range",
        *(
            F.avg("log_range").over(before(SYMBOL, rows=months)).alias(name)
            for name, months in HORIZONS.items()
        ),
    ).where((F.col("actual_range_pct") > 0) & (F.col("previous_range_pct") > 0))


def train_range_model(train_df: DataFrame, model_path: str) -> None:
    """Train the range model and save it to ``model_path``."""
    model = LinearModel(None)
    if not train_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=0.001)
        model = LinearModel.train(
            estimator, train_df, list(HORIZONS), F.col("log_range")
        )
    model.save(train_df.sparkSession, model_path)


def forecast_ranges(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Forecast with the saved model, falling back to the previous month's range if the model is untrained."""
    forecast = F.coalesce(
        F.exp(LinearModel.load(examples_df.sparkSession, model_path).score()),
        "previous_range_pct",
    )
    forecasts_df = examples_df.withColumn("predicted_range_pct", forecast)
    return forecasts_df.select(
        "symbol",
        "period",
        "actual_range_pct",
        "previous_range_pct",
        "predicted_range_pct",
    )


def _log_error(forecast_col: str) -> Column:
    return F.abs(F.log(F.col("actual_range_pct") / F.col(forecast_col)))


def run_range_forecast(
    landing: LandingZone, model_path: str, hold_out_from: DateLike = HOLDOUT_START
) -> Evaluation:
    """Train on the months before ``hold_out_from`` and compare holdout error against a last-value baseline."""
    check_setup(landing, model_path, "prices")
    examples_df = materialize(
        range_examples(build_bars_from_downloads(landing.prices())), "range-examples"
    )
    is_train = F.col("period") < date_literal(hold_out_from)
    train_range_model(examples_df.where(is_train), model_path)
    forecasts_df = forecast_ranges(examples_df.where(~is_train), model_path)
    error = _log_error("predicted_range_pct")
    baseline_error = _log_error("previous_range_pct")
    return evaluate("Mean absolute log error", forecasts_df, error, baseline_error)


@query
def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's intra-month ranges since 2024 with forecasts from a model trained on earlier years."""
    return run_range_forecast(
        LandingZone(spark, data_dir), make_work_path(spark, "range-model")
    ).predictions
