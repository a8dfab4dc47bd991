"""Change detection between two versions of a table, with rounding to ignore floating-point noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.numeric import PUBLISHED_DIGITS, round_half_even


def round_measures(df: DataFrame, digits: int = PUBLISHED_DIGITS) -> DataFrame:
    """Round every double column so that floating-point noise does not count as a change."""
    return df.withColumns(
        {
            name: round_half_even(name, digits)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def symmetric_difference(combined: DataFrame, is_new: str) -> DataFrame:
    """Return the rows found in only one of two unioned versions, with ``change_type`` 'added' or 'removed'.

    The boolean column ``is_new`` identifies the version. Null equals null, and negative zero equals zero.
    """
    columns = [name for name in combined.columns if name != is_new]
    change_type = F.when(F.bool_and(is_new), "added").when(
        ~F.bool_or(is_new), "removed"
    )
    return (
        combined.groupBy(*columns)
        .agg(change_type.alias("change_type"))
        .where(F.col("change_type").isNotNull())
    )


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added and removed between ``old`` and ``new``. An empty result means they are equal."""
    combined = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    return symmetric_difference(combined, "_is_new")


def has_same_rows(old: DataFrame, new: DataFrame) -> bool:
    """Return whether two versions contain the same rows, scanning each up to three times.

    Row counts and checksums catch nearly every difference without shuffling rows. The row-level comparison runs
    only if both match.
    """
    # Adding zero normalises negative zero before hashing.
    hash_cols = [
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in old.dtypes
    ]

    def checksum(df: DataFrame) -> int | None:
        return df.to(old.schema).agg(F.bit_xor(F.xxhash64(*hash_cols))).first()[0]

    return (
        old.count() == new.count()
        and checksum(old) == checksum(new)
        and differing_rows(old, new).isEmpty()
    )


def find_changed_rows(
    old: DataFrame, new: DataFrame, digits: int = PUBLISHED_DIGITS
) -> DataFrame:
    """Return the rows that differ after rounding both sides. An empty result means nothing changed."""
    return differing_rows(round_measures(old, digits), round_measures(new, digits))


def count_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each series' periods before and after, and how many were added, changed and removed."""
    join_keys = [*keys, "period"]
    measures = F.struct(*(name for name in new.columns if name not in join_keys))
    joined = old.select(*join_keys, measures.alias("old")).join(
        new.select(*join_keys, measures.alias("new")), join_keys, "full"
    )
    return joined.groupBy(*keys).agg(
        F.count("old").alias("rows_before"),
        F.count("new").alias("rows_after"),
        F.count_if(F.isnull("old")).alias("rows_added"),
        F.count_if(F.col("old") != F.col("new")).alias("rows_changed"),
        F.count_if(F.isnull("new")).alias("rows_removed"),
    )
