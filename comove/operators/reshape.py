"""Operators that reshape DataFrames without changing their values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label`` column that holds each one's key in ``dfs``."""
    labelled = [df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()]
    return union_all(labelled)


def pack_histories(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: str = "period"
) -> DataFrame:
    """Aggregate each series into one row with time-ordered arrays of ``order_by`` and ``columns``, plus their length.

    The input must have one row per key and month, so that array size is bounded by the number of months.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct(order_by, *columns)))
    packed = df.groupBy(*keys).agg(
        sorted_rows.alias("_rows"), F.count("*").alias("n_months")
    )
    return packed.select(
        *keys,
        "n_months",
        *(F.col("_rows")[name].alias(name) for name in (order_by, *columns)),
    )


def is_non_constant(array_col: str) -> Column:
    """Return whether an array column contains at least two distinct values."""
    return F.array_min(array_col) < F.array_max(array_col)
