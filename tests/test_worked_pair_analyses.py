"""Tests for single-pair analyses using hand-computed examples, focusing on ties, missing data and thresholds."""

import math

import pytest

from comove.models.inference import run_cointegration_tests
from comove.plans.backtest import backtest_timing
from comove.plans.coupling import (
    correlate_measures,
    label_bands,
    compute_expanding_z_scores,
    summarise_ranges,
    sweep_windows,
)
from comove.plans.episodes import (
    find_divergences,
    find_drawdowns,
    find_extreme_ranges,
    find_regimes,
)
from comove.plans.swings import (
    correlate_lags,
    count_direction_agreement,
    returns_by_quintile,
    fit_rolling_regression,
    forecast_walk_forward,
)
from comove.sources import schemas
from tests.support import (
    NAN,
    column,
    frame,
    make_pair_histories,
    month,
    nearly,
    collect_sorted_rows,
)


def pair(spark, absent=None, **columns):
    """Build a DataFrame of consecutive months for pair 1, omitting the month at index ``absent`` if given."""
    monthly_df = make_pair_histories(spark, list(columns), {1: list(columns.values())})
    return (
        monthly_df
        if absent is None
        else monthly_df.where(monthly_df.period != month(absent, 1990))
    )


def at(month_offset):
    return str(month(month_offset, 1990))


def rows_of(df):
    return collect_sorted_rows(df.drop("pair_id"))


def test_direction_agreement_counts_change_rounding_to_zero_as_flat(spark):
    monthly_df = pair(
        spark,
        indicator_change_pct=[1, 2, -1, 1, -1, 4e-5, NAN],
        px_return_pct=[1, 1, -1, -1, 1, 1, 1],
    )
    assert rows_of(count_direction_agreement(monthly_df).drop("swing_corr")) == [
        (6, 2, 1, 1, 1, 1, 3 / 5)
    ]


def test_lags_use_calendar_months_and_are_positive_when_indicator_leads(spark):
    changes = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    monthly_df = pair(
        spark,
        absent=4,
        indicator_change_pct=changes,
        px_return_pct=[7, 7, *changes[:-2]],
    )
    assert rows_of(correlate_lags(monthly_df).where("is_strongest")) == [
        nearly((2, 6, 1.0, True))
    ]


def test_strongest_lag_tiebreak_prefers_smallest_magnitude_then_negative(spark):
    changes = [i if i % 2 else NAN for i in range(18)]
    returns = [NAN if i % 2 else i for i in range(18)]
    lag_rows = collect_sorted_rows(
        correlate_lags(pair(spark, indicator_change_pct=changes, px_return_pct=returns))
    )
    assert [(row[1], row[4]) for row in lag_rows] == [
        (lag, lag == -1) for lag in (-7, -5, -3, -1, 1, 3, 5)
    ]


def test_rolling_regression_requires_six_rows_and_uses_twelve_row_window(spark):
    returns = [99, *(2 * i + 1 for i in range(1, 13))]
    fits = rows_of(
        fit_rolling_regression(
            pair(spark, indicator_change_pct=range(13), px_return_pct=returns)
        )
    )
    assert (fits[4], fits[12]) == (
        (at(4), 5, None, None, None),
        nearly((at(12), 12, 2, 1, 1)),
    )
    constant_fits = rows_of(
        fit_rolling_regression(
            pair(spark, indicator_change_pct=range(6), px_return_pct=[0.1] * 6)
        )
    )
    assert constant_fits[5] == nearly((at(5), 6, 0, 0.1, None))


def test_walk_forward_forecast_trains_on_twelve_prior_samples_without_lookahead(spark):
    returns = [NAN, *(2 * i for i in range(12)), -50, 0, 0]
    monthly_df = pair(
        spark, absent=14, indicator_change_pct=range(16), px_return_pct=returns
    )
    assert rows_of(forecast_walk_forward(monthly_df)) == [
        nearly((at(13), 12, -50, 11, 24))
    ]


def test_tied_levels_share_quintile_and_leave_others_empty(spark):
    levels = [1] * 7 + [1 + 1e-8, 2, 2, 3, 4]
    returns = [0] * 6 + [8, 8, -1, 3, 1, 2]
    monthly_df = pair(spark, indicator=levels, next_return_pct=returns)
    expected = [(1, 8, 1, 2, 0.25), (4, 2, 2, 1, 0.5), (5, 2, 3.5, 1.5, 1)]
    assert rows_of(returns_by_quintile(monthly_df)) == list(map(nearly, expected))
    assert returns_by_quintile(monthly_df.where("indicator < 4")).isEmpty()


def test_null_correlation_ends_regime_but_missing_month_does_not(spark):
    panel_df = pair(
        spark, absent=1, rolling_corr=[0.5, 0, 0.7, NAN, 0.6, 0.4999, -0.4999, -0.5]
    )
    assert rows_of(find_regimes(panel_df)) == [
        (at(0), at(2), "positive", 2, 0.5, 0.7, False),
        (at(4), at(4), "positive", 1, 0.6, 0.6, False),
        (at(5), at(6), "decoupled", 2, -0.4999, 0.4999, False),
        (at(7), at(7), "inverse", 1, -0.5, -0.5, True),
    ]
    assert column(label_bands(panel_df), "corr_diff") == [
        None,
        0.2,
        None,
        None,
        -0.1001,
        -0.9998,
        -0.0001,
    ]


def test_divergence_starts_at_rounded_z_score_gap_of_two_and_peaks_at_earliest_extreme(
    spark,
):
    panel_df = pair(
        spark,
        px_close_z=[2.3, 3, 3, 1.9999, -2, NAN],
        indicator_z=[0.3, 0, 0, 0, 0.5, 0],
    )
    assert rows_of(find_divergences(panel_df)) == [
        (at(0), at(2), "price_above", 3, 3, at(1), False),
        (at(4), at(4), "indicator_above", 1, -2.5, at(4), False),
    ]


def test_drawdown_starts_at_latest_tied_peak_and_requires_ten_percent_decline(spark):
    closes = [100, 100, 90, 90, 0, 100, 90.01, 200, 50]
    levels = [9, 4, 3, 9, 9, 9, 9, 0, 9]
    assert rows_of(find_drawdowns(pair(spark, px_close=closes, indicator=levels))) == [
        nearly((at(1), at(2), at(5), -10, -25)),
        nearly((at(7), at(8), None, -75, None)),
    ]


def test_extreme_range_tiebreak_prefers_earlier_month_for_calm_and_volatile(spark):
    other_columns = dict.fromkeys(
        ["px_return_pct", "indicator", "indicator_change_pct"], [NAN] * 5
    )
    df = find_extreme_ranges(
        pair(spark, px_range_pct=[5, 5 + 1e-11, -1, NAN, 9], **other_columns)
    )
    calm, volatile = (
        column(df.where(df.side == side), "period", "place")
        for side in ("calm", "volatile")
    )
    assert (
        [period.month for period in calm],
        [period.month for period in volatile],
    ) == ([3, 1, 2], [5, 1, 2])


def test_rolling_correlation_requires_half_full_window(spark):
    sweep_df = sweep_windows(
        pair(spark, indicator=range(13), px_close=[*range(12, 0, -1), NAN])
    )
    assert column(sweep_df, "corr_12") == [None] * 5 + [pytest.approx(-1)] * 8
    assert column(sweep_df, "corr_24") == [None] * 11 + [pytest.approx(-1)] * 2


def test_expanding_z_scores_require_two_distinct_values(spark):
    z_scores_df = compute_expanding_z_scores(
        pair(spark, indicator=[1, 3, NAN, 5], px_close=[2, 2, 2, 6])
    )
    assert [row[1:] for row in rows_of(z_scores_df)] == [
        (1, 1, None, None),
        (2, 2, 0.7071, None),
        (2, 3, None, None),
        (3, 4, 1, 1.5),
    ]


def test_spearman_correlation_uses_average_rank_for_ties(spark):
    measures = dict.fromkeys(schemas.BAR_MEASURES, [NAN] * 6) | {
        "px_close": [0, 0, 0, 0, 1, 9],
        "px_low": [1] * 6,
    }
    actual = {
        row[0]: row[1:]
        for row in rows_of(
            correlate_measures(pair(spark, indicator=range(6), **measures))
        )
    }
    # The ranks are 2.5 four times, then 5 and 6.
    assert actual["px_close"] == nearly(
        (6, 24 / math.sqrt(17.5 * (82 - 100 / 6)), math.sqrt(12.5 / 17.5))
    )
    assert (actual["px_low"], actual["px_open"]) == ((6, None, None), (0, None, None))


def test_range_summary_compares_bounds_as_strings_and_respects_sync_all(spark):
    def make_request(request_id, pair_id, sync_all, local_range):
        return (
            request_id,
            pair_id,
            "2024-01-01",
            sync_all,
            ("1990-02", "1990-03"),
            local_range,
            None,
            None,
        )

    requests = [
        make_request(1, 1, True, None),
        make_request(2, 1, None, ("1990", "latest")),
        make_request(3, 9, False, None),
    ]
    monthly_df = pair(spark, indicator=[0, 2, 3, 4], px_close=[10, 20, 10, NAN])
    assert collect_sorted_rows(
        summarise_ranges(
            monthly_df,
            frame(spark, schemas.LANDING_SCHEMAS["view_requests"], requests * 2),
        )
    ) == [
        (1, 2, at(1), at(2), 50, -50, None),
        (2, 3, at(0), at(2), None, 0, None),
        (3, 0, None, None, None, None, None),
    ]


def test_mean_reverting_residuals_indicate_cointegration(spark):
    # Each level has one residual of +0.1 and one of -0.1, so the regression recovers the exact slope and intercept.
    levels = [i // 2 for i in range(24)]
    residuals = [0.1, -0.1, -0.1, 0.1] * 6
    closes = [
        math.exp(1 + 0.5 * level + residual)
        for level, residual in zip(levels, residuals, strict=True)
    ]
    # The residual changes sign in 12 of the 23 monthly transitions and is unchanged in the other 11.
    adjustment = -2 * 12 / 23
    std_error = math.sqrt((12 * (2 + adjustment) ** 2 + 11 * adjustment**2) / 22 / 23)
    result_df = run_cointegration_tests(pair(spark, indicator=levels, px_close=closes))
    assert rows_of(result_df) == [
        nearly((24, 0.5, 1, 23, adjustment, adjustment / std_error))
    ]


def test_backtest_position_earns_returns_from_month_after_signal(spark):
    point_in_time_df = pair(
        spark, known_value=[5, 6, 6, 1, 4, 4], px_close=[10, 20, 30, 0, 15, 60]
    )
    assert rows_of(backtest_timing(point_in_time_df)) == [
        (at(0), False, 0, 1, 1, 0, 0),
        (at(1), True, 1, 1, 2, 0, 0),
        (at(2), True, 1, 1.5, 3, 0, 0),
        (at(4), False, 2, 0.75, 1.5, -50, -50),
        (at(5), False, 2, 0.75, 6, -50, 0),
    ]
