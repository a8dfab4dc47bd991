"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. Here values are counted before
the shuffle, and the values of a large group are first clipped to a narrow range around its median.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.operators.partitioning import is_large, repartition_by_size
from comove.operators.windows import expanding_window, unbounded_window

LARGE_GROUP_ROWS = 100_000

# Cap the number of clipped groups to bound the broadcast. Any group beyond the cap has under 1/50,000 of the rows.
_MAX_LARGE_GROUPS = 50_000
_SKETCH_ACCURACY = 10_000


def median_by_counting(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``n_rows``, the exact ``median`` of a non-null column and the totals of ``sums`` for each group.

    Each group shuffles one row per distinct value, so use this for low-cardinality columns such as rounded
    correlations. For an even count, the median is the mean of the two middle values.
    """
    sums = sums or {}
    counts = df.groupBy(*keys, F.col(value_col).alias("_value")).agg(
        F.count("*").alias("n_rows"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    if keys and is_large(counts):
        counts = repartition_by_size(counts, *keys)
    rank_offset = 2 * F.sum("n_rows").over(expanding_window(keys, "_value")) - F.sum(
        "n_rows"
    ).over(unbounded_window(keys, "_value"))
    lower_median = F.min(F.when(F.col("_surplus") >= 0, F.col("_value")))
    upper_median = F.min(F.when(F.col("_surplus") > 0, F.col("_value")))
    return (
        counts.withColumn("_surplus", rank_offset)
        .groupBy(*keys)
        .agg(
            ((lower_median + upper_median) / 2).alias("median"),
            *(F.sum(n).alias(n) for n in ("n_rows", *sums)),
        )
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sums: Mapping[str, Column] | None = None,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Like :func:`median_by_counting`, but for any cardinality. Materialize ``df``: it is scanned up to three times.

    A quantile sketch gives each large group bounds that are guaranteed to contain its median. Clipping values to
    these bounds preserves the median and leaves about one distinct value in a thousand.
    """
    margin = 3 / _SKETCH_ACCURACY + 1 / large_group_rows
    quantiles = [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)]
    sizes = df.groupBy(*keys).count().where(F.col("count") >= large_group_rows)
    large_groups = F.broadcast(
        sizes.orderBy(F.desc("count"), *keys).limit(_MAX_LARGE_GROUPS)
    )
    sketch = F.percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias(
        "_bounds"
    )
    bounds = df.join(large_groups, list(keys), "left_semi").groupBy(*keys).agg(sketch)
    clipped = F.least(F.greatest(value_col, F.col("_bounds")[0]), F.col("_bounds")[1])
    rows = df.join(F.broadcast(bounds), list(keys), "left").withColumn(
        "_narrowed", clipped
    )
    return median_by_counting(rows, keys, "_narrowed", sums)
