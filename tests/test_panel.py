"""Tests for panel values, transformation order and dashboard views."""

import statistics
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.plans.dashboard import (
    CARD_FORMATS,
    format_snapshot,
    latest_snapshot,
    recent_view,
    views,
)
from comove.plans.panel import (
    PanelConfig,
    build_panel,
    compare_series,
    build_panel_from_landing,
)
from comove.plans.refreshes import replay_refreshes
from comove.sources import schemas
from tests.support import (
    DAILY_PRICES_SCHEMA,
    DAILY_PRICES_WITH_GAP,
    NAN,
    assert_same_rows,
    column,
    frame,
    month,
    run_equivalent_sql,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def small_panel(spark):
    """A panel joining prices that lack February to an indicator that starts earlier, ends later and lacks March."""
    indicator_values = {-3: 70, -2: None, -1: 75, 0: 80, 1: 100, 3: 90, 4: 99}
    observations_df = frame(
        spark,
        "ts date, value double",
        [(month(offset), value) for offset, value in indicator_values.items()],
    )
    return spark.createDataFrame(
        compare_series(
            observations_df, frame(spark, DAILY_PRICES_SCHEMA, DAILY_PRICES_WITH_GAP)
        ).toArrow()
    )


def test_computes_returns_before_join_and_other_measures_after(small_panel):
    columns = (
        "period",
        "indicator",
        "px_close",
        "px_return_pct",
        "indicator_z",
        "px_close_z",
        "indicator_change_pct",
    )
    assert collect_sorted_rows(small_panel, *columns) == [
        ("2020-01-01", 80, 110, None, -1, -0.7071, None),
        ("2020-02-01", 100, None, None, 1, None, 25),
        ("2020-04-01", 90, 133.1, 10, 0, 0.7071, -10),
    ]


def test_forward_fill_only_affects_percent_change_columns(spark):
    observations_df = frame(
        spark,
        "ts date, value double",
        [(month(0), 80), (month(1), None), (month(2), 88)],
    )
    unfilled_df, filled_df = (
        compare_series(
            observations_df,
            frame(spark, DAILY_PRICES_SCHEMA, DAILY_PRICES_WITH_GAP),
            rules=PanelConfig(fill=fill),
        )
        for fill in (None, "pad")
    )
    change_columns = ("px_return_pct", "indicator_change_pct")
    assert collect_sorted_rows(unfilled_df, *change_columns) == [(None, None)] * 3
    assert collect_sorted_rows(filled_df, *change_columns) == [
        (None, None),
        (0, 0),
        (10, 10),
    ]
    assert_same_rows(filled_df.drop(*change_columns), unfilled_df.drop(*change_columns))


def test_cards_show_latest_month(small_panel):
    cards_df = format_snapshot(latest_snapshot(small_panel, keys=()))
    assert collect_sorted_rows(cards_df, *CARD_FORMATS) == [
        (90, -10, 133.1, 10, None, -10, -35)
    ]
    assert collect_sorted_rows(
        cards_df, *(f"{metric}_label" for metric in CARD_FORMATS)
    ) == [
        (
            "90.0",
            "-10.0 vs last month",
            "133",
            "10.0% this month",
            None,
            "-10.0%",
            "-35.0 vs last month",
        )
    ]


def test_card_diffs_are_null_for_single_month(small_panel):
    cards_df = latest_snapshot(small_panel.where("indicator = 100"), keys=())
    assert collect_sorted_rows(
        cards_df, "indicator", "indicator_diff", "change_diff"
    ) == [(100, None, None)]


def test_date_range_filters_rows_without_recomputing_measures(small_panel):
    charts = views(small_panel, ranges={"zscore": ("2020-02", "2020-04")}, keys=())
    assert column(charts["zscore"], "indicator_z") == [1, 0]
    assert (charts["correlation"].columns, charts["change"].count()) == (
        ["period", "rolling_corr"],
        3,
    )


def test_global_range_overrides_per_chart_ranges(small_panel):
    charts = views(
        small_panel, (None, "2020-01"), {"zscore": ("2020-02", None)}, keys=()
    )
    assert [collect_sorted_rows(chart, "period") for chart in charts.values()] == [
        [("2020-01-01",)]
    ] * 3


def test_recent_view_returns_latest_rows_in_range(small_panel):
    assert column(
        recent_view(small_panel, (None, "2020-03"), n=1, keys=()), "indicator"
    ) == [100]


def test_panel_is_invariant_to_row_order_partitioning_and_duplicates(awkward):
    def duplicate_and_shuffle(df):
        return df.union(df).orderBy(F.xxhash64(*df.columns)).repartition(13)

    rebuilt_df = build_panel(
        awkward.pairs().repartition(5),
        duplicate_and_shuffle(awkward.indicators()),
        duplicate_and_shuffle(awkward.prices()),
    )
    assert collect_sorted_rows(rebuilt_df) == collect_sorted_rows(
        build_panel_from_landing(awkward)
    )


def test_batched_refresh_replay_matches_reference_sql(awkward):
    inputs = (
        awkward.pairs(),
        awkward.indicators(),
        awkward.prices(),
        awkward.read("refresh_runs"),
    )
    assert_same_rows(
        replay_refreshes(*inputs, runs_per_pass=3),
        run_equivalent_sql(awkward.folder, "refresh_history"),
    )


@pytest.mark.parametrize(
    "rules", [{"start": "soon"}, {"window": 4}, {"min_periods": 1}]
)
def test_invalid_panel_config_raises_setup_error(rules):
    with pytest.raises(SetupError):
        PanelConfig(**rules)


def reference_measures(indicator_values, closes, window, min_periods):
    """Compute the post-join measures in plain Python, directly from their definitions."""
    month_offsets = [
        offset
        for offset in sorted(indicator_values)
        if closes and min(closes) <= offset <= max(closes)
    ]
    points = [
        (indicator_values[offset], closes.get(offset)) for offset in month_offsets
    ]

    def compute_zscore(value, column_index):
        values = [
            point[column_index] for point in points if point[column_index] is not None
        ]
        if value is None or len(set(values)) < 2:
            return None
        return (value - statistics.mean(values)) / statistics.stdev(values)

    for i, (indicator, close) in enumerate(points):
        previous = points[i - 1][0] if i else None
        window_series = list(
            zip(
                *(point for point in points[: i + 1][-window:] if None not in point),
                strict=True,
            )
        )
        is_defined = (
            window_series
            and len(window_series[0]) >= min_periods
            and all(len(set(series)) > 1 for series in window_series)
        )
        yield (
            str(month(month_offsets[i])),
            compute_zscore(indicator, 0),
            compute_zscore(close, 1),
            (
                (indicator / previous - 1) * 100
                if previous and indicator is not None
                else None
            ),
            statistics.correlation(*window_series) if is_defined else None,
        )


MONTHLY_VALUES = st.dictionaries(
    st.integers(0, 17), st.none() | st.integers(-2, 9).map(lambda n: n / 10), min_size=6
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    cases=st.lists(st.tuples(MONTHLY_VALUES, MONTHLY_VALUES), min_size=6, max_size=6)
)
def test_each_pair_matches_python_reference(spark, cases):
    indicator_rows, price_rows = [], []
    for pair_id, (indicator_values, closes) in enumerate(cases):
        indicator_rows += [
            (str(pair_id), month(offset), value, "2024-01-01")
            for offset, value in indicator_values.items()
        ]
        for offset, close in closes.items():
            price_rows.append(
                (
                    str(pair_id),
                    month(offset) + timedelta(20),
                    1,
                    1,
                    1,
                    close,
                    1,
                    "2024-01-01",
                )
            )
    stale_rows = [(*row[:2], NAN, "2023-01-01") for row in indicator_rows]
    panel_df = build_panel(
        frame(
            spark,
            schemas.LANDING_SCHEMAS["series_pairs"],
            [(pair_id, str(pair_id), str(pair_id)) for pair_id in range(len(cases))],
        ),
        frame(spark, schemas.INDICATORS_SCHEMA, indicator_rows + stale_rows),
        frame(spark, schemas.PRICES_SCHEMA, price_rows),
        PanelConfig(window=5, min_periods=3),
    )
    expected = [
        (pair_id, *row)
        for pair_id, case in enumerate(cases)
        for row in reference_measures(*case, 5, 3)
    ]
    actual = collect_sorted_rows(
        panel_df,
        "pair_id",
        "period",
        "indicator_z",
        "px_close_z",
        "indicator_change_pct",
        "rolling_corr",
    )
    assert actual == [pytest.approx(row, abs=0.0000501) for row in expected]
