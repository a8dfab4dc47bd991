"""Rolling correlations over long window frames.

Spark recomputes a sliding frame for every row, so the cost grows with the frame size. Here each row stores the moments
of a trailing window, and merging them with those of an earlier row doubles the window size. Ten years of monthly data
take eight merges instead of 120, and shorter frames are computed as intermediate results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.operators.windows import ordered_window


class RollingFrame(NamedTuple):
    """A trailing frame of ``rows`` rows, at least ``min_pairs`` of which must have both values non-null."""

    rows: int
    min_pairs: int


def rolling_correlations(
    df: DataFrame,
    x: str,
    y: str,
    frames: Mapping[str, RollingFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add one correlation column per entry of ``frames``. It is null where either input is constant over the frame."""
    zero = F.lit(0.0)
    merged = _merge_moments(F.col("_near"), F.col("_far"))
    initial = _moments(
        n=F.lit(1.0),
        x=F.col(x).cast("double"),
        y=F.col(y).cast("double"),
        xx=zero,
        yy=zero,
        xy=zero,
    )
    result = df.withColumn("_last_1", F.when(F.isnotnull(x) & F.isnotnull(y), initial))
    sizes = [1]
    for name, frame in sorted(frames.items(), key=lambda entry: entry[1]):
        while (size := sizes[-1]) < frame.rows:
            step = max(
                candidate for candidate in sizes if size + candidate <= frame.rows
            )
            parts = {
                "_near": F.col(f"_last_{size}"),
                "_far": F.lag(f"_last_{step}", size).over(ordered_window(keys)),
            }
            result = result.withColumns(parts).withColumn(
                f"_last_{size + step}", merged
            )
            sizes.append(size + step)
        moments = F.col(f"_last_{frame.rows}")
        correlation = F.try_divide(
            moments["xy"], F.sqrt(moments["xx"]) * F.sqrt(moments["yy"])
        )
        result = result.withColumn(
            name, F.when(moments["n"] >= frame.min_pairs, correlation)
        )
    return result.select(*df.columns, *frames)


def _moments(**fields: Column) -> Column:
    """Build a struct of the count, both means, and the centred sums of squares and cross products."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _merge_moments(a: Column, b: Column) -> Column:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque (1983).

    This keeps the variance of a constant series at exactly zero.
    """
    b_fraction = b["n"] / (a["n"] + b["n"])
    weight = a["n"] * b_fraction
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    merged = _moments(
        n=a["n"] + b["n"],
        x=a["x"] + dx * b_fraction,
        y=a["y"] + dy * b_fraction,
        xx=a["xx"] + b["xx"] + weight * dx * dx,
        yy=a["yy"] + b["yy"] + weight * dy * dy,
        xy=a["xy"] + b["xy"] + weight * dx * dy,
    )
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(merged)
