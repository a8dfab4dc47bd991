"""Tests for the resampling, window, selection and profiling operators, on series small enough to check by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from comove.operators.changes import find_changed_rows, count_changes, round_measures
from comove.operators.joins import align_join
from comove.operators.long_frames import RollingFrame, rolling_correlations
from comove.operators.profiling import (
    Stage,
    compute_coverage,
    sample_head_and_tail,
    moments,
    null_counts,
    period_bounds,
    profile,
    shape,
)
from comove.operators.resample import fill_periods, resample
from comove.operators.selection import (
    as_series,
    filter_period_range,
    earliest_n,
    latest,
    nth_latest,
    distinct_periods,
    filter_since,
)
from comove.operators.spells import find_streaks
from comove.operators.windows import diff, pct_change, rolling_corr, zscore
from comove.plans.bars import build_bars
from comove.sources.schemas import BAR_MEASURES
from tests.support import (
    DAILY_PRICES_SCHEMA,
    DAILY_PRICES_WITH_GAP,
    INF,
    NAN,
    assert_same_rows,
    column,
    frame,
    month,
    collect_sorted_rows,
)


def series(spark, values):
    return frame(
        spark,
        "period date, x double",
        [(month(offset), value) for offset, value in enumerate(values)],
    )


def test_bars_skip_missing_values_and_keep_empty_months(spark):
    bars_df = round_measures(
        build_bars(frame(spark, DAILY_PRICES_SCHEMA, DAILY_PRICES_WITH_GAP), keys=())
    )
    assert collect_sorted_rows(bars_df, "period", "n_days", *BAR_MEASURES) == [
        ("2020-01-01", 3, 101, 120, 80, 110, 105, 2000, None, 50),
        ("2020-02-01", 0, *[None] * 8),
        ("2020-03-01", 1, 112, 125, 100, 121, 121, 500, None, 25),
        ("2020-04-01", 1, 120, 140, 112, 133.1, 133.1, 700, 10, 25),
    ]


def test_resample_breaks_ties_and_supports_custom_aggregations(spark):
    rows = [
        ("2020-01-05 09:00", 2, 20),
        ("2020-01-05 09:00", 1, 10),
        ("2020-01-05 09:00", 3, None),
    ]
    aggs = {
        "first": ("x", "first"),
        "last": ("x", "last"),
        "total": ("x", "sum"),
        "trades": F.max("trade"),
    }
    bars_df = resample(
        frame(spark, "ts timestamp_ntz, trade int, x double", rows),
        "ts",
        aggs,
        tiebreak=["trade"],
    )
    assert collect_sorted_rows(bars_df) == [("2020-01-01", 10, 20, 30, 3)]


def test_weeks_start_on_monday_across_year_boundary(spark):
    daily_df = frame(spark, "ts date, x double", [("1978-01-01", 1), ("1978-01-09", 2)])
    weekly_df = fill_periods(
        resample(daily_df, "ts", {"x": ("x", "max")}, grain="week"), grain="week"
    )
    assert collect_sorted_rows(weekly_df) == [
        ("1977-12-26", 1),
        ("1978-01-02", None),
        ("1978-01-09", 2),
    ]


def test_unknown_options_raise_value_error(spark):
    df = series(spark, [1])
    with pytest.raises(ValueError, match="aggregate"):
        resample(df, "period", {"x": ("x", "mode")})
    with pytest.raises(ValueError, match="grain"):
        fill_periods(df, grain="decade")
    with pytest.raises(ValueError, match="fill"):
        pct_change(df, "x", "y", fill="backfill")


@pytest.mark.parametrize(
    ("fill", "expected"), [(None, [None, None, None, 10]), ("pad", [None, 0, 10, 10])]
)
def test_percent_change_across_a_gap(spark, fill, expected):
    result_df = pct_change(series(spark, [110, None, 121, 133.1]), "x", "y", fill=fill)
    assert column(round_measures(result_df), "y") == expected


def test_diff_lags_by_rows_not_months(spark):
    rows = [("a", month(0), 1), ("a", month(7), 4), ("b", month(8), 9)]
    df = frame(spark, "name string, period date, x double", rows)
    assert column(diff(df, "x", "y", ["name"]), "y") == [None, 3, None]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([80, 100, None, 90], [-1, 1, None, 0]), ([5], [None]), ([0.1] * 7, [None] * 7)],
)
def test_zscores(spark, values, expected):
    assert column(zscore(series(spark, values), ["x"]), "x_z") == expected


@pytest.mark.parametrize(
    ("y", "from_sixth_row"),
    [
        (
            "x * x",
            [0.9789, 0.9774, 0.9762, 0.9753, 0.9746, 0.9740, 0.9735, 0.9799, 0.9842],
        ),
        (
            "nullif(x * x, 9)",
            [None, 0.9787, 0.9756, 0.9735, 0.9722, 0.9714, 0.9709, 0.9788, 0.9882],
        ),
        ("5", [None] * 9),
    ],
)
def test_rolling_correlation_needs_six_complete_rows(spark, y, from_sixth_row):
    result_df = rolling_corr(
        series(spark, range(1, 15)).withColumn("y", F.expr(y)), "x", "y", "r"
    )
    assert column(round_measures(result_df), "r") == [None] * 5 + from_sixth_row


def test_long_frame_correlations_match_sliding_windows(spark):
    values = [None if i % 7 == 3 else 1e6 + min(i, 40) ** 1.5 / 10 for i in range(70)]
    df = series(spark, values).withColumn("y", F.sin(F.month("period")))
    window_frames = {
        "long": RollingFrame(23, 20),
        "short": RollingFrame(5, 2),
        "strict": RollingFrame(5, 5),
    }
    expected_df = df
    for name, (window, min_pairs) in window_frames.items():
        expected_df = rolling_corr(
            expected_df, "x", "y", name, window=window, min_periods=min_pairs
        )
    assert_same_rows(rolling_correlations(df, "x", "y", window_frames), expected_df)


def test_align_join_matches_month_start_to_month_end(spark):
    observations_df = frame(
        spark, "ts date, x double", [("2026-01-01", None), ("2026-02-01", 2)]
    )
    bars_df = frame(spark, "day date, y double", [("2025-12-31", 3), ("2026-01-31", 4)])
    assert collect_sorted_rows(align_join(observations_df, bars_df, "ts", "day")) == [
        ("2026-01-01", None, 4)
    ]


def test_named_series_is_filtered_from_inclusive_start_date(spark):
    result_df = filter_since(
        as_series(series(spark, [1, NAN, 3]), "period", "x", "mood"),
        "period",
        "2020-02-01",
    )
    assert (result_df.columns, column(result_df, "mood")) == (
        ["period", "mood"],
        [None, 3],
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2020-02", "2020-03", [1, 2]),
        ("2020-02-15", None, [1, 2, 3]),
        (None, month(0), [0]),
        ("2020-03", "2020-02", []),
    ],
)
def test_period_range_bounds_are_inclusive(spark, start, end, expected):
    assert (
        column(filter_period_range(series(spark, range(4)), start, end), "x")
        == expected
    )


def test_earliest_and_latest_rows_are_in_chronological_order(spark):
    df = series(spark, range(5)).repartition(3)
    assert [row.x for row in earliest_n(df, 2).collect()] == [0, 1]
    assert [row.x for row in latest(df, 2).collect()] == [3, 4]
    assert column(nth_latest(df, 2), "x") == [3]
    assert nth_latest(df, 6).isEmpty()


def test_distinct_periods_and_period_bounds(spark):
    df = series(spark, range(3))
    assert [row.period for row in distinct_periods(df.union(df)).collect()] == [
        month(0),
        month(1),
        month(2),
    ]
    assert collect_sorted_rows(distinct_periods(df, n=1)) == [("2020-01-01",)]
    assert collect_sorted_rows(period_bounds(df)) == [("2020-01-01", "2020-03-01")]


def test_shape_missing_values_and_moments(spark):
    df = series(spark, [1, None, NAN, INF]).withColumn(
        "note", F.lit(None).cast("string")
    )
    assert collect_sorted_rows(shape(df)) == [(4, 2, ["x", "note"])]
    assert collect_sorted_rows(null_counts(df)) == [
        ("note", 4),
        ("period", 0),
        ("x", 3),
    ]
    assert collect_sorted_rows(moments(series(spark, [80, None, 100, 90]), ["x"])) == [
        ("x", 3, 90, 10)
    ]


def test_profile_includes_empty_stages(spark):
    values = {"a": [1, None], "b": []}
    stages = {
        name: Stage(series(spark, values[name]), "x", "period", ["x"])
        for name in values
    }
    assert collect_sorted_rows(profile(stages)) == [
        ("a", "x", 2, 1, 1, "2020-01-01", "2020-02-01"),
        ("b", "x", 0, 1, 0, None, None),
    ]


def test_head_and_tail_samples_apply_each_stage_filter_to_shared_table(spark):
    rows = [
        ("b", "2020-01-01", 1),
        ("a", "2020-01-01", None),
        ("b", "2020-02-01", 3),
        ("a", "2020-03-01", 4),
    ]
    df = frame(spark, "name string, ts date, x double", rows)
    start_date = date(2020, 1, 1)
    filters = {"all": None, "b": F.col("name") == "b", "none": F.lit(False)}
    stages = {
        name: Stage(df, "name", "ts", ["x"], predicate)
        for name, predicate in filters.items()
    }
    date_ranges = {
        "all": (start_date, date(2020, 3, 1)),
        "b": (start_date, date(2020, 2, 1)),
        "none": (None, None),
    }
    assert collect_sorted_rows(
        sample_head_and_tail(stages, date_ranges, 1), "stage", "end", "name", "cells"
    ) == [
        ("all", "first", "a", [None]),
        ("all", "last", "a", [4]),
        ("b", "first", "b", [1]),
        ("b", "last", "b", [3]),
    ]


def test_coverage_distinguishes_null_values_from_missing_months(spark):
    values = {
        "gap": {0: 70, 1: None, 2: 75, 3: 80, 5: 90},
        "whole": {0: 1, 1: 2},
        "withdrawn": {0: 1, 1: None},
    }
    rows = [
        (name, month(offset), value)
        for name in values
        for offset, value in values[name].items()
    ]
    coverage_df = compute_coverage(
        frame(spark, "name string, ts date, x double", rows), "ts", "x", ["name"]
    )
    assert collect_sorted_rows(
        coverage_df, "name", "coverage_start", "unbroken_start"
    ) == [
        ("gap", "2020-03-01", "2020-06-01"),
        ("whole", "2020-01-01", "2020-01-01"),
        ("withdrawn", None, None),
    ]


def test_null_label_ends_streak(spark):
    assert collect_sorted_rows(
        find_streaks(series(spark, [1, 1, None, 1, 2, 2]), "x", keys=())
    ) == [
        ("2020-01-01", "2020-02-01", 1, 2, False),
        ("2020-04-01", "2020-04-01", 1, 1, False),
        ("2020-05-01", "2020-06-01", 2, 2, True),
    ]


def test_changes_below_rounding_precision_are_ignored(spark):
    old_df = series(spark, [80, None, 0.0])
    assert find_changed_rows(old_df, series(spark, [80.00001, None, -0.0])).isEmpty()
    assert collect_sorted_rows(
        find_changed_rows(old_df, series(spark, [80.001, None, 0.0, 5]))
    ) == [
        ("2020-01-01", 80, "removed"),
        ("2020-01-01", 80.001, "added"),
        ("2020-04-01", 5, "added"),
    ]


def test_changes_are_counted_by_period(spark):
    new_df = series(spark, [9, None, -0.0, 1, 7]).where("x IS DISTINCT FROM 9")
    assert collect_sorted_rows(
        count_changes(series(spark, [9, None, 0.0, None]), new_df, keys=())
    ) == [(4, 4, 1, 1, 1)]
