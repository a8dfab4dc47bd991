"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a count per logarithmic bucket, stored as DataFrame rows. Merging sums the counts, so Spark's partial
aggregation builds one sketch per task, and the result does not depend on input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as zero.
MIN_POSITIVE_VALUE = 1e-9

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_POSITIVE_VALUE, _GAMMA)) - 1


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per key, as rows of ``bucket`` and ``count``. Nulls are ignored."""
    bucket = F.when(
        F.col(value_col) >= MIN_POSITIVE_VALUE, F.ceil(F.log(_GAMMA, value_col))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``keys``. The result equals a sketch built from all their values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch, with a column per named probability: the smallest value whose CDF reaches it."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = F.when(
        F.col("bucket") > _ZERO_BUCKET, 2 * F.pow(_GAMMA, "bucket") / (_GAMMA + 1)
    ).otherwise(0.0)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return sketches.withColumn("reached", cdf).groupBy(*keys).agg(*quantile_cols)
