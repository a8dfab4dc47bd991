"""Predict the probability of a price increase next month with one logistic regression across all pairs."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, date_literal
from comove.functions.numeric import clip
from comove.models.linear import Evaluation, LinearModel, evaluate
from comove.plans.swings import load_aligned_pairs_with_next_return
from comove.sources.landing import PANEL_INPUTS, LandingZone, check_setup
from comove.workspace import materialize, make_work_path

# December's label is January's return, so the holdout starts here to avoid leaking 2024 data into training.
HOLDOUT_START = date(2023, 12, 1)

FEATURES = ("indicator_change_pct", "px_return_pct", "px_range_pct")
FEATURE_LIMIT_PCT = 50
FEATURE_UNIT_PCT = 10

# L2 regularisation strength: adds RIDGE / 2 times the sum of squared weights to the mean log loss.
RIDGE = 0.01


def direction_examples(aligned: DataFrame) -> DataFrame:
    """Build examples from months with all features. The ``went_up`` label is null if ``next_return_pct`` is null."""
    features = [
        (clip(name, FEATURE_LIMIT_PCT) / FEATURE_UNIT_PCT).alias(name)
        for name in FEATURES
    ]
    label = (F.col("next_return_pct") > 0).alias("went_up")
    return aligned.dropna(subset=FEATURES).select("pair_id", "period", label, *features)


def train_direction_model(examples: DataFrame, model_path: str) -> float | None:
    """Train and save the model, and return the positive class rate. Fitting is skipped unless both classes occur."""
    base_rate = examples.agg(F.avg(F.col("went_up").cast("int"))).first()[0]
    estimator = LogisticRegression(
        regParam=RIDGE, standardization=False, tol=1e-12, maxIter=200
    )
    is_missing_class = base_rate in (None, 0, 1)
    model = (
        LinearModel(None)
        if is_missing_class
        else LinearModel.train(estimator, examples, FEATURES, F.col("went_up"))
    )
    model.save(examples.sparkSession, model_path)
    return base_rate


def score_directions(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict ``up_probability`` for each example using the saved model."""
    log_odds = LinearModel.load(examples.sparkSession, model_path).score()
    return examples.select(
        "pair_id",
        "period",
        "went_up",
        (1 / (1 + F.exp(-log_odds))).alias("up_probability"),
    )


def _log_loss(up_probability: Column) -> Column:
    return -F.log(
        F.when(F.col("went_up"), up_probability).otherwise(1 - up_probability)
    )


def run_direction_classifier(
    landing: LandingZone, model_path: str, hold_out_from: DateLike = HOLDOUT_START
) -> Evaluation:
    """Train on months before ``hold_out_from`` and evaluate holdout log loss, with the training base rate as baseline."""
    check_setup(landing, model_path, *PANEL_INPUTS)
    examples = materialize(
        direction_examples(load_aligned_pairs_with_next_return(landing)).dropna(),
        "direction-examples",
    )
    is_train = F.col("period") < date_literal(hold_out_from)
    base_rate = F.lit(train_direction_model(examples.where(is_train), model_path)).cast(
        "double"
    )
    predictions = score_directions(examples.where(~is_train), model_path)
    return evaluate(
        "Log loss",
        predictions,
        _log_loss(F.col("up_probability")),
        _log_loss(base_rate),
    )


@query
def return_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase next month from this month's indicator change and price action."""
    return run_direction_classifier(
        LandingZone(spark, data_dir), make_work_path(spark, "direction-model")
    ).predictions
