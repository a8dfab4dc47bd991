"""Detect streaks of consecutive rows with the same label (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.operators.windows import ordered_window, expanding_window


def find_streaks(
    df: DataFrame, label: str, keys: Sequence[str], aggregations: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per streak of consecutive rows with the same label in a series, with optional ``aggregations``.

    A row with a null label ends the current streak and is excluded. ``is_ongoing`` flags the streak that
    includes the series' last row.
    """
    window = ordered_window(keys)
    flagged = df.withColumns(
        {
            "_opens": ~F.col(label).eqNullSafe(F.lag(label).over(window)),
            "_is_last": F.lead("period").over(window).isNull(),
        }
    )
    with_start = flagged.withColumn(
        "first_period",
        F.max(F.when(F.col("_opens"), F.col("period"))).over(expanding_window(keys)),
    )
    streaks = (
        with_start.where(F.col(label).isNotNull())
        .groupBy(*keys, "first_period", label)
        .agg(
            F.max("period").alias("last_period"),
            F.count("*").alias("n_months"),
            *aggregations,
            F.bool_or("_is_last").alias("is_ongoing"),
        )
    )
    leading_cols = [*keys, "first_period", "last_period"]
    return streaks.select(
        *leading_cols, *(name for name in streaks.columns if name not in leading_cols)
    )
