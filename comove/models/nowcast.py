"""Nowcast an indicator's monthly change from prices, which are available weeks before the indicator is released.

A pooled regression is trained across all pairs. Each pair then gets a correction to the price signal's weight. Shorter
histories are shrunk more strongly towards zero correction, and unseen pairs fall back to the pooled model.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, date_literal
from comove.functions.numeric import clip
from comove.models.linear import Evaluation, LinearModel, evaluate
from comove.operators.windows import before, ordered_window, expanding_window
from comove.plans.alignment import PAIR_KEYS, load_aligned_pairs
from comove.sources.landing import PANEL_INPUTS, LandingZone, check_setup
from comove.sources.table import Table
from comove.workspace import materialize, make_work_path

HOLDOUT_START = date(2024, 1, 1)

# Clip changes and returns to this magnitude, since an indicator near zero can change by thousands of percent.
MOVE_LIMIT_PCT = 25

# Volatility prior for pairs with little history, and its weight in months of pseudo-observations.
PRIOR_VOLATILITY_PCT = 5.0
PRIOR_VOLATILITY_MONTHS = 2

# Number of training months at which a pair's correction is shrunk by half.
SHRINKAGE_MONTHS = 18

FEATURES = ("price_signal", "previous_price_signal", "previous_change")


def _estimate_volatility(change_col: str, window: WindowSpec) -> Column:
    sum_squares = (
        F.zeroifnull(F.sum(F.col(change_col) ** 2).over(window))
        + PRIOR_VOLATILITY_MONTHS * PRIOR_VOLATILITY_PCT**2
    )
    return F.sqrt(
        sum_squares / (F.count(change_col).over(window) + PRIOR_VOLATILITY_MONTHS)
    )


def nowcast_examples(aligned_df: DataFrame) -> DataFrame:
    """Build features for each month that has a return, with the label ``actual_change_pct`` where available.

    ``price_signal`` is the return scaled by the ratio of indicator volatility to price volatility. To avoid leakage,
    no feature uses the current month's indicator value or any later data.
    """
    changes_df = aligned_df.select(
        "pair_id",
        "period",
        clip("indicator_change_pct", MOVE_LIMIT_PCT).alias("actual_change_pct"),
        clip("px_return_pct", MOVE_LIMIT_PCT).alias("price_move"),
    )
    volatility_ratio = _estimate_volatility(
        "actual_change_pct", before(PAIR_KEYS)
    ) / _estimate_volatility("price_move", expanding_window(PAIR_KEYS))
    signals_df = changes_df.withColumn(
        "price_signal", F.col("price_move") * volatility_ratio
    )
    examples_df = signals_df.withColumns(
        {
            "previous_price_signal": F.zeroifnull(
                F.lag("price_signal").over(ordered_window(PAIR_KEYS))
            ),
            "previous_change": F.zeroifnull(
                F.lag("actual_change_pct").over(ordered_window(PAIR_KEYS))
            ),
        }
    )
    return examples_df.where(F.isnotnull("price_signal")).select(
        "pair_id", "period", "actual_change_pct", *FEATURES
    )


def _pair_model_table(spark: SparkSession, model_path: str) -> Table:
    """Return the table of per-pair models.

    Each row stores a complete model, so a prediction never mixes two training runs, even if the job fails between
    writing the per-pair and pooled models.
    """
    return Table(
        spark,
        f"{model_path}/pairs",
        "pair_id bigint, intercept double, weights array<double>",
        key=PAIR_KEYS,
    )


def train_nowcast(train_df: DataFrame, model_path: str) -> None:
    """Train on labelled examples and save the model. With no training data, the model predicts zero change."""
    spark = train_df.sparkSession
    actual = F.col("actual_change_pct")
    signal = F.col("price_signal")
    pooled_model = LinearModel(0.0, dict.fromkeys(FEATURES, 0.0))
    if not train_df.isEmpty():
        pooled_model = LinearModel.train(
            LinearRegression(solver="normal", regParam=0.01), train_df, FEATURES, actual
        )
    correction = F.try_divide(
        F.sum((actual - pooled_model.score()) * signal), F.sum(signal * signal)
    )
    shrinkage_factor = F.count("*") / (F.count("*") + SHRINKAGE_MONTHS)
    weights = {
        feature: F.lit(weight) for feature, weight in pooled_model.weights.items()
    }
    weights["price_signal"] += F.zeroifnull(correction) * shrinkage_factor
    pair_models_df = train_df.groupBy("pair_id").agg(
        F.array(*weights.values()).alias("weights")
    )
    _pair_model_table(spark, model_path).replace(
        pair_models_df.withColumn("intercept", F.lit(pooled_model.intercept))
    )
    pooled_model.save(spark, f"{model_path}/common")


def predict_changes(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Compute ``predicted_change_pct`` for each example using the saved model."""
    spark = examples_df.sparkSession
    terms = (F.get("weights", i) * F.col(feature) for i, feature in enumerate(FEATURES))
    prediction = F.coalesce(
        sum(terms, F.col("intercept")),
        LinearModel.load(spark, f"{model_path}/common").score(),
    )
    return examples_df.join(
        _pair_model_table(spark, model_path).read(), "pair_id", "left"
    ).select(
        "pair_id",
        "period",
        "actual_change_pct",
        clip(prediction, MOVE_LIMIT_PCT).alias("predicted_change_pct"),
    )


def run_nowcast(
    landing: LandingZone, model_path: str, hold_out_from: DateLike = HOLDOUT_START
) -> Evaluation:
    """Train on the months before ``hold_out_from`` and compare holdout MSE against a zero-change baseline."""
    check_setup(landing, model_path, *PANEL_INPUTS)
    examples_df = materialize(
        nowcast_examples(load_aligned_pairs(landing)).dropna(), "nowcast-examples"
    )
    is_train = F.col("period") < date_literal(hold_out_from)
    train_nowcast(examples_df.where(is_train), model_path)
    predictions_df = predict_changes(examples_df.where(~is_train), model_path)
    actual = F.col("actual_change_pct")
    return evaluate(
        "Mean squared error",
        predictions_df,
        (actual - F.col("predicted_change_pct")) ** 2,
        actual**2,
    )


@query
def indicator_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly indicator changes since 2024 with price-based nowcasts from a model trained on earlier years."""
    return run_nowcast(
        LandingZone(spark, data_dir), make_work_path(spark, "nowcast-model")
    ).predictions
