"""Linear models trained with MLlib, persisted in a small table and scored with a native column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.sources.table import Table

log = logging.getLogger(__name__)

_MODEL_SCHEMA = "intercept double, features array<string>, weights array<double>"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. A ``None`` intercept marks an untrained model."""

    intercept: float | None
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        estimator: Predictor,
        train_df: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> LinearModel:
        labelled_df = train_df.select(*features, label.cast("double").alias("label"))
        model = estimator.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                labelled_df
            )
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    def score(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept).cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).cast("double").alias("intercept"),
            F.lit(list(self.weights)).cast("array<string>").alias("features"),
            F.lit(list(self.weights.values())).cast("array<double>").alias("weights"),
        )
        Table(spark, path, _MODEL_SCHEMA).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        row = Table(spark, path, _MODEL_SCHEMA).read().first()
        if row is None:
            raise SetupError(f"No model has been saved at {path}.")
        return cls(row.intercept, dict(zip(row.features, row.weights, strict=True)))


class Evaluation(NamedTuple):
    """Holdout predictions with the mean model and baseline losses, which are ``None`` for an empty holdout set."""

    predictions: DataFrame
    loss: float | None
    baseline_loss: float | None


def evaluate(
    metric_name: str, predictions_df: DataFrame, loss: Column, baseline_loss: Column
) -> Evaluation:
    """Compute and log the mean model and baseline losses over the predictions."""
    n_examples, *losses = predictions_df.agg(
        F.count("*"), F.avg(loss), F.avg(baseline_loss)
    ).first()
    log.info(
        "%s on %d held-out examples: %s (baseline: %s)",
        metric_name,
        n_examples,
        *losses,
    )
    return Evaluation(predictions_df, *losses)
