"""Deduplication of repeated downloads of the same observation.

These are the only operators that process raw rows, which may be heavily skewed towards one symbol or even one
day of a symbol. None of them shuffles all downloads of a symbol to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.calendar import clock_literal, to_month
from comove.operators.partitioning import is_large, partition_by, repartition_by_size
from comove.operators.windows import ordered_window

FETCHED_AT = "fetched_at"

# Rows partitioned by series key and this column aggregate without a shuffle if it is among the grouping keys.
MONTH = "_month"


def filter_as_of(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the rows downloaded at or before ``as_of``."""
    return df.where(F.col(FETCHED_AT) <= clock_literal(as_of))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently downloaded row for each key, including its null values.

    Rows that tie on ``fetched_at`` and ``tiebreak`` must be exact duplicates. Without a tiebreak, each column is
    aggregated separately so that Spark can use hash aggregation and prune unused columns. The hash table holds one
    row per key, which for a scan is nearly every row, so a large input is first repartitioned to bound task size.
    """
    if tiebreak:
        order_cols = [FETCHED_AT, *tiebreak]
        value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
        latest = df.groupBy(*keys).agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("_winner")
        )
        return latest.select(*keys, "_winner.*").select(*df.columns)
    return _pick_latest(repartition_by_size(df, *keys) if is_large(df) else df, keys)


def _pick_latest(
    df: DataFrame, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, FETCHED_AT)]
    aggs = [
        (F.bool_or(name) if name in flags else F.max_by(name, FETCHED_AT)).alias(name)
        for name in value_cols
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(FETCHED_AT).alias(FETCHED_AT), *aggs)
        .select(*df.columns)
    )


def deduplicate_by_month(
    df: DataFrame, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Return the latest download per key and ``ts`` in one shuffle, partitioned by ``keys`` and ``MONTH``.

    Each boolean column in ``flags`` is true if it is true in any download for that key and day.
    """
    return _pick_latest(_repartition_by_month(df, keys), [*keys, MONTH, "ts"], flags)


def deduplicate_by_month_as_of(
    df: DataFrame, key: str, cutoffs: Sequence[datetime], weight: float = 1
) -> DataFrame:
    """Like :func:`deduplicate_by_month`, but as of each of a few ascending cutoffs, still in one shuffle.

    A row is valid from index ``snapshot`` (inclusive) to ``until`` (exclusive) in ``cutoffs``. A month is replicated
    only up to the last cutoff that adds a download for it.
    """
    n_snapshots = len(cutoffs)
    snapshot = F.col("snapshot")
    replicated = (
        _repartition_by_month(filter_as_of(df, cutoffs[-1]), [key], weight)
        .withColumn("snapshot", _first_visible_snapshot(cutoffs, 0, n_snapshots - 1))
        .withColumn("until", F.max(snapshot).over(Window.partitionBy(MONTH, key)))
        .withColumn("snapshot", F.explode(F.sequence(snapshot, "until")))
        .withColumn(
            "until",
            F.when(snapshot < F.col("until"), snapshot + 1).otherwise(n_snapshots),
        )
    )
    return _pick_latest(replicated, [key, MONTH, "snapshot", "until", "ts"])


def _repartition_by_month(
    df: DataFrame, keys: Sequence[str], weight: float = 1
) -> DataFrame:
    return repartition_by_size(
        df.withColumn(MONTH, to_month("ts")), *keys, MONTH, weight=weight
    )


def build_month_versions(
    df: DataFrame, key: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the daily rows for each ``key`` and ``period`` as of every cutoff at which that month changed.

    ``cutoffs`` must be ascending. A version is valid from index ``snapshot`` (inclusive) to ``until`` (exclusive).
    Rows are deduplicated per observation and snapshot before the shuffle, and a month that is never revised has
    one version, however often it is downloaded. The result is partitioned by ``key``.
    """
    visible = filter_as_of(df, cutoffs[-1]).withColumn(
        "snapshot", _first_visible_snapshot(cutoffs, 0, len(cutoffs) - 1)
    )
    latest = partition_by(
        get_latest_records(visible, [key, "ts", "snapshot"]).drop(FETCHED_AT), key
    )
    changes = build_validity_intervals(
        latest.withColumn("period", to_month("ts")), [key, "period", "ts"], len(cutoffs)
    )
    return split_into_versions(changes, [key, "period"])


def build_validity_intervals(
    df: DataFrame, keys: Sequence[str], n_snapshots: int
) -> DataFrame:
    """Keep the rows that differ from their key's previous ``snapshot``, and set ``until`` to the next change."""
    window = ordered_window(keys, "snapshot")
    values = F.struct(
        *(name for name in df.columns if name not in (*keys, "snapshot", "until"))
    )
    changes = df.withColumn(
        "_is_change", ~values.eqNullSafe(F.lag(values).over(window))
    ).where("_is_change")
    return changes.withColumn(
        "until", F.lead("snapshot", default=n_snapshots).over(window)
    ).drop("_is_change")


def split_into_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each row's ``[snapshot, until)`` interval wherever another row with the same keys starts.

    Each snapshot that changes a group then contains all of the group's rows, and other snapshots contain none.
    """
    changes = F.sort_array(F.collect_set("snapshot").over(Window.partitionBy(*keys)))
    changes_in_range = F.filter(
        "_changes",
        lambda change: (change >= F.col("snapshot")) & (change < F.col("until")),
    )
    with_changes = (
        df.withColumn("_changes", changes)
        .withColumn("_changes", changes_in_range)
        .drop("snapshot")
    )
    versions = with_changes.select(
        "*", F.posexplode("_changes").alias("_piece", "snapshot")
    )
    until = F.coalesce(F.get("_changes", F.col("_piece") + 1), "until")
    return versions.withColumn("until", until).drop("_changes", "_piece")


def _first_visible_snapshot(cutoffs: Sequence[datetime], low: int, high: int) -> Column:
    """Build a nested CASE expression that binary-searches for the first cutoff at or after ``fetched_at``."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    is_visible = F.col(FETCHED_AT) <= clock_literal(cutoffs[mid])
    return F.when(is_visible, _first_visible_snapshot(cutoffs, low, mid)).otherwise(
        _first_visible_snapshot(cutoffs, mid + 1, high)
    )


def with_previous_download(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Drop duplicates and add the value from each key's previous download, or null for the first.

    The number of downloads per key is unbounded, so they are first compared within each download date. Only the
    first and last download of each date are then compared across dates.
    """
    rows = (
        df.select(*keys, FETCHED_AT, value_col)
        .distinct()
        .withColumn("_day", F.to_date(FETCHED_AT))
    )
    window = ordered_window([*keys, "_day"], FETCHED_AT)
    intraday = rows.withColumns(
        {
            output_col: F.lag(value_col).over(window),
            "_opens": F.lag(FETCHED_AT).over(window).isNull(),
            "_closes": F.lead(FETCHED_AT).over(window).isNull(),
        }
    )
    regrouped = intraday.withColumn(
        "_day", F.when(~(F.col("_opens") | F.col("_closes")), F.col("_day"))
    )
    previous = F.when(F.col("_opens"), F.lag(value_col).over(window)).otherwise(
        F.col(output_col)
    )
    return regrouped.select(*keys, FETCHED_AT, value_col, previous.alias(output_col))


def find_value_changes(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's first download and every later one whose value differs from the previous download.

    Consecutive duplicates are first removed within each download date, so a key's window holds only one row per
    day plus its actual changes, however often it was downloaded.
    """
    rows = (
        df.select(*keys, FETCHED_AT, value_col)
        .distinct()
        .withColumn("_day", F.to_date(FETCHED_AT))
    )
    for partition_keys in ([*keys, "_day"], keys):
        window = ordered_window(partition_keys, FETCHED_AT)
        is_first = F.lag(FETCHED_AT).over(window).isNull()
        has_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
        rows = rows.withColumn("_is_change", is_first | has_changed).where("_is_change")
    return rows.select(*keys, FETCHED_AT, value_col)
