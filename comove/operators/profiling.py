"""Table profiling: size, date range, missing values and moments, each computed in a single aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.calendar import date_literal, months_apart, to_month
from comove.functions.numeric import quoted
from comove.operators.reshape import union_all
from comove.operators.selection import top_n
from comove.operators.windows import ordered_window

_ENDS = ("first", "last")
# A filter predicate and the columns to select from the matching rows.
_Selection = tuple[Column, list[Column]]


class Stage(NamedTuple):
    """A table to profile, with its series key, date column and measure columns.

    ``where`` filters ``rows`` to the stage, and stages with the same ``rows`` share one scan. If the rows are
    pre-aggregated, ``digest`` names the column that holds their :func:`digest`.
    """

    rows: DataFrame
    key: str
    ts: str
    measures: Sequence[str]
    where: Column | None = None
    digest: str | None = None


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and column, with the column name in ``measure`` and the aggregates from ``build_aggs``."""
    column_stats = [
        F.struct(
            F.lit(column).alias("measure"),
            *(value.alias(name) for name, value in build_aggs(column).items()),
        )
        for column in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*column_stats).alias("_described"))
        .select(*keys, F.inline("_described"))
    )


def count_missing(df: DataFrame, column: str) -> Column:
    """Build an aggregate that counts nulls and, for floating-point columns, NaN and infinite values."""
    (predicate,) = _missing_predicates(df, [column])
    return F.expr(f"count_if({predicate})")


def _missing_predicates(df: DataFrame, columns: Sequence[str]) -> list[str]:
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    templates = {True: "(abs({}) < double('inf')) IS NOT TRUE", False: "{} IS NULL"}
    return [templates[name in float_cols].format(quoted(name)) for name in columns]


def null_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the missing values in every non-key column."""
    columns = [name for name in df.columns if name not in keys]
    return describe_columns(
        df, columns, lambda column: {"n_missing": count_missing(df, column)}, keys
    )


def moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean and sample standard deviation of each column's non-null values."""

    def build_aggs(column: str) -> dict[str, Column]:
        return {
            "n_values": F.count(column),
            "mean_value": F.avg(column),
            "std_value": F.stddev_samp(column),
        }

    return describe_columns(df, columns, build_aggs, keys)


def shape(df: DataFrame, keys: Sequence[str] = (), ts_col: str = "period") -> DataFrame:
    """Return the row count, and the number and names of the columns other than the keys and the date."""
    value_cols = [name for name in df.columns if name not in (*keys, ts_col)]
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.lit(len(value_cols)).alias("n_columns"),
        F.lit(value_cols).cast("array<string>").alias("column_names"),
    )


def period_bounds(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the first and last period of each series."""
    return df.groupBy(*keys).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def digest(df: DataFrame, ts_col: str, measures: Sequence[str]) -> Column:
    """Build an aggregate that summarises rows of one series for profiling, so the rows need not be retained."""
    ts = quoted(ts_col)
    columns = list(map(quoted, measures))
    first, last = (
        _dated_values_sql(f"{agg}({ts})", [f"{agg}_by({c}, {ts})" for c in columns])
        for agg in ("min", "max")
    )
    return F.expr(
        _summary_sql(
            "count(*)",
            [f"count_if({pred})" for pred in _missing_predicates(df, measures)],
            first,
            last,
        )
    )


def profile(stages: Mapping[str, Stage]) -> DataFrame:
    """Return the size, date range and missing value count per stage and measure, including empty stages."""

    def select_stats(_name: str, stage: Stage) -> Iterator[_Selection]:
        summary = _row_summary(stage)
        dates = [summary[end]["date"].alias(f"{end}_date") for end in _ENDS]
        yield F.lit(True), [
            summary["n_rows"].alias("n_rows"),
            summary["n_missing"].alias("n_missing"),
            *dates,
        ]

    max_measures = max(len(stage.measures) for stage in stages.values())
    summaries = (
        _select_from_stages(stages, select_stats)
        .groupBy("stage")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(
                f"array({', '.join(f'sum(get(n_missing, {i}))' for i in range(max_measures))})"
            ).alias("n_missing"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    all_stages = [
        {"stage": name, "measures": list(stage.measures)}
        for name, stage in stages.items()
    ]
    rows = summaries.sparkSession.createDataFrame(
        pa.Table.from_pylist(all_stages)
    ).join(summaries, "stage", "left")
    return rows.select("*", F.posexplode("measures").alias("place", "measure")).select(
        "stage",
        "measure",
        F.zeroifnull("n_rows").alias("n_rows"),
        F.size("measures").alias("n_columns"),
        F.zeroifnull(F.get("n_missing", "place")).alias("n_missing"),
        "first_date",
        "last_date",
    )


def sample_head_and_tail(
    stages: Mapping[str, Stage], date_ranges: Mapping[str, tuple[date, date]], n: int
) -> DataFrame:
    """Return up to ``n`` rows per stage from each ``end`` of its date range, with their measures in ``cells``."""

    def select_boundary_rows(name: str, stage: Stage) -> Iterator[_Selection]:
        summary = _row_summary(stage)
        series_key = F.col(stage.key).cast("string").alias("name")
        for end, day in zip(_ENDS, date_ranges[name], strict=True):
            columns = [summary[end][field].alias(field) for field in ("date", "cells")]
            yield summary[end]["date"] == (day and date_literal(day)), [
                F.lit(end).alias("end"),
                series_key,
                *columns,
            ]

    return top_n(
        _select_from_stages(stages, select_boundary_rows),
        n,
        [F.asc("name")],
        ["stage", "end"],
    )


def _select_from_stages(
    stages: Mapping[str, Stage], selector: Callable[[str, Stage], Iterator[_Selection]]
) -> DataFrame:
    """Apply the selections that ``selector`` yields for each stage and union the results, labelled by ``stage``."""
    selections_by_source = defaultdict(list)
    for name, stage in stages.items():
        for pred, columns in selector(name, stage):
            labelled = F.struct(F.lit(name).alias("stage"), *columns)
            selections_by_source[stage.rows].append(
                (pred if stage.where is None else stage.where & pred, labelled)
            )
    scans = []
    for source, selections in selections_by_source.items():
        filtered = source.where(reduce(or_, (pred for pred, _ in selections)))
        scans.append(
            filtered.select(
                F.inline(F.array(*(F.when(*selection) for selection in selections)))
            )
        )
    return union_all(scans).where(F.isnotnull("stage"))


def _row_summary(stage: Stage) -> Column:
    """Return the stage's precomputed digest column, or build a single-row digest if it has none."""
    if stage.digest:
        return F.col(stage.digest)
    row = _dated_values_sql(quoted(stage.ts), list(map(quoted, stage.measures)))
    return F.expr(
        _summary_sql(
            "1L",
            [
                f"bigint({pred})"
                for pred in _missing_predicates(stage.rows, stage.measures)
            ],
            row,
            row,
        )
    )


def _dated_values_sql(date_expr: str, value_exprs: Sequence[str]) -> str:
    return f"struct({date_expr} AS date, array({', '.join(f'double({expr})' for expr in value_exprs)}) AS cells)"


def _summary_sql(n_rows: str, n_missing: Sequence[str], first: str, last: str) -> str:
    return f"struct({n_rows} AS n_rows, array({', '.join(n_missing)}) AS n_missing, {first} AS first, {last} AS last)"


def compute_coverage(
    df: DataFrame,
    ts_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the date from which each series is complete. The input must have one row per key and date.

    ``coverage_start`` is the first date after the last missing value. ``unbroken_start`` is the first month
    from which there are also no missing months. Both are null if the series is still incomplete at its end.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    window = ordered_window(keys, ts_col)
    rows = df.withColumns(
        {"_previous": F.lag(ts_col).over(window), "_next": F.lead(ts_col).over(window)}
    )
    is_missing = F.isnull(value_col)
    after_last_missing = F.max_by("_next", F.when(is_missing, F.col(ts_col)))
    follows_gap = F.isnull("_previous") | (months_apart(ts_col, "_previous") > 1)
    last_restart = F.max(
        F.when(is_missing, F.add_months(to_month(ts_col), 1)).when(
            follows_gap, to_month(ts_col)
        )
    )
    return rows.groupBy(*keys).agg(
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
        F.count("*").alias("n_dates"),
        F.count_if(is_missing).alias("n_missing"),
        *extra_aggs,
        F.when(F.bool_or(is_missing), after_last_missing)
        .otherwise(F.min(ts_col))
        .alias("coverage_start"),
        F.when(last_restart <= F.max(ts_col), last_restart).alias("unbroken_start"),
    )
