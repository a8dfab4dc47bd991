"""Tests for feed-level and market-level analyses, using landing data small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from comove.catalog import get_all_queries
from tests.support import NAN, month, nearly, collect_sorted_rows, write_landing


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return collect_sorted_rows(
            get_all_queries()[name](
                spark, write_landing(spark, tmp_path, **tables).folder
            ),
            *columns,
        )

    return run_query


def make_quote(symbol, day, close, fetched_at="2024-01-01", volume=10):
    return symbol, day, close, close, close, close, volume, fetched_at


def closes(symbol, values, first=0):
    return [
        make_quote(symbol, month(i), value) for i, value in enumerate(values, first)
    ]


def make_indicator_rows(series_id, values, first=0):
    return [
        (series_id, month(i), value, "2024-01-01")
        for i, value in enumerate(values, first)
    ]


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def test_shock_study_counts_five_percent_shock_once_and_uses_prices_beyond_joined_months(
    run,
):
    prices = closes("A", [1, 100, 110, 1, 50]) + closes("B", [1, 100, 70])
    pairs = [(1, "S", "A"), (2, "S", "A"), (3, "S", "B")]
    assert run(
        "indicator_shock_study",
        prices=prices,
        indicators=make_indicator_rows("S", [100, 105, 100]),
        series_pairs=pairs,
    ) == [
        nearly(("S", "rise", 1, 2, 2, -10, -10, 0.5)),
        nearly(("S", "rise", 3, 1, 1, -50, -50, 0)),
    ]


def test_revision_stats_compare_first_and_current_values(run):
    value_histories = [[None, 5, 8], [5, 9, 5], [5, 4], [5, NAN], [None]]
    indicators = [
        ("S", month(i), x, str(day(j)))
        for i, history in enumerate(value_histories)
        for j, x in enumerate(history)
    ]
    assert run("indicator_revision_stats", indicators=indicators * 2) == [
        ("S", 4, 1, 1, 1, 2, 3)
    ]


def test_restatements_ignore_invalid_closes_and_changes_within_tolerance(run):
    initial_rows = [make_quote("A", day(i), 100, "2024-01-01") for i in range(3)]
    invalid_rows = [
        make_quote("A", day(0), 0, "2024-01-02"),
        make_quote("A", day(1), None, "2024-01-02"),
    ]
    latest_rows = [
        make_quote("A", day(i), close, "2024-01-03")
        for i, close in enumerate([50, 25, 100.00004, 7])
    ]
    assert run(
        "price_restatements", prices=latest_rows * 2 + invalid_rows + initial_rows
    ) == [("A", "2024-01-03 00:00:00", 3, 2, "2020-01-01", "2020-01-02", 0.375)]


def test_file_reconciliation_uses_tolerance_and_null_safe_comparison(run):
    body = "Price,Close\nTicker,A\nDate,\n" + "".join(
        f"{day(i)},10\n" for i in range(4)
    )
    stored_rows = [
        ("A", day(i), None, None, None, x, None, "2030-01-01")
        for i, x in enumerate([10.00004, 10.0001, NAN])
    ]
    assert run(
        "price_file_reconciliation",
        price_files=[(1, "2024-01-01", body)],
        prices=stored_rows,
    ) == [("A", 4, 1, 1, 2, "2020-01-02", "2020-01-03")]


def test_quote_is_frozen_from_tenth_identical_close(run):
    prices = [
        make_quote("A", day(i), close)
        for i, close in enumerate([1] * 9 + [2] * 5 + [None] + [2] * 5)
    ]
    assert run("frozen_quotes", prices=prices) == [
        ("A", "2020-01-10", "2020-01-20", 10, 2, True)
    ]


def test_conviction_requires_two_percent_move_and_volume_strictly_above_threshold(run):
    final_quotes = {
        "STRONG": (102, 16),
        "EQUAL": (98, 15),
        "SMALL": (101.99, 99),
        "DOWN": (90, 16),
    }
    prices = [
        make_quote(symbol, day(i), 100) for symbol in final_quotes for i in range(20)
    ]
    prices += [
        make_quote(symbol, day(25), close, volume=volume)
        for symbol, (close, volume) in final_quotes.items()
    ]
    assert [row[:1] + row[2:] for row in run("volume_conviction", prices=prices)] == [
        ("DOWN", 1, 0, 1, 0),
        ("EQUAL", 1, 0, 0, 1),
        ("SMALL", 1, 0, 0, 0),
        ("STRONG", 1, 1, 0, 0),
    ]


def test_interpolation_fills_missing_and_null_months_without_extrapolating(run):
    indicators = make_indicator_rows("S", [None, 10, None]) + make_indicator_rows(
        "S", [40, None], first=4
    )
    assert [
        row[2:] for row in run("indicator_gap_interpolation", indicators=indicators)
    ] == [
        (10, False, 0),
        (20, True, 2),
        (30, True, 2),
        (40, False, 0),
    ]


def test_point_in_time_alignment_uses_only_data_fetched_before_next_month(run):
    indicators = [
        ("S", month(0), 1, "2020-02-01 00:00:00"),
        ("S", month(1), 2, "2020-03-31 23:59:59"),
        ("S", month(0), 9, "2020-04-02"),
        ("S", month(1), None, "2020-04-03"),
    ]
    tables = {
        "prices": closes("A", [1] * 4),
        "indicators": indicators,
        "series_pairs": [(1, "S", "A")],
    }
    assert run(
        "point_in_time_alignment", "period", "known_value", "age_months", **tables
    ) == [
        ("2020-02-01", 1, 1),
        ("2020-03-01", 2, 1),
        ("2020-04-01", 2, 2),
    ]


def test_auto_cutoff_is_applied_before_computing_returns(run):
    indicators = make_indicator_rows("S", [1, None, 2, 4]) + make_indicator_rows(
        "WITHDRAWN", [1, None]
    )
    tables = {
        "prices": closes("A", [1, 2, 4, 6]),
        "series_pairs": [(1, "S", "A"), (2, "WITHDRAWN", "A")],
    }
    assert run(
        "panel_auto_cutoff",
        "cutoff",
        "px_return_pct",
        "indicator_z",
        indicators=indicators,
        **tables,
    ) == [
        ("2020-03-01", None, -0.7071),
        ("2020-03-01", 50, 0.7071),
    ]


def test_pair_coverage_fills_price_gaps_but_not_indicator_gaps(run):
    prices = (
        closes("A", [1])
        + closes("A", [None], first=3)
        + closes("LATE", [1], first=9)
        + closes("EARLY", [1])
    )
    pairs = [
        (1, "S", "A"),
        (2, "S", "LATE"),
        (3, "S", "EARLY"),
        (4, "S", "a"),
        (5, "S ", "a"),
    ]
    indicators = make_indicator_rows("S", [1]) + make_indicator_rows(
        "S", [None], first=2
    )
    result = run(
        "pair_coverage", prices=prices, indicators=indicators, series_pairs=pairs
    )
    assert [(*row[1:4], row[6]) for row in result] == [
        (2, 0, 2, "indicator_behind"),
        (0, 2, 1, "no_overlap"),
        (1, 1, 0, "prices_behind"),
        (0, 2, 0, "no_prices"),
        (0, 0, 0, "no_indicator"),
    ]


def test_leaders_break_ties_by_code_point_and_breadth_counts_every_pair(run):
    rising = range(1, 7)
    feeds = {
        "prices": closes("a", rising) + closes("B", rising) + closes("C", rising[::-1])
    }
    feeds["indicators"] = make_indicator_rows("HHMOOD", rising)
    assert (
        "".join(
            row[2]
            for row in run("headline_leaders", "side", "place", "symbol", **feeds)
        )
        == "BaC" + "CBa"
    )

    pairs = [(pair_id, "HHMOOD", symbol) for pair_id, symbol in enumerate("aBCC")]
    instruments = [("a", 1, "share", "x", ""), ("C", 1, "share", None, "")]
    assert [
        row[1:]
        for row in run(
            "correlation_breadth", series_pairs=pairs, instruments=instruments
        )
    ] == [
        ("all", None, None, 4, 2, 0, 2, 0),
        ("market", None, None, 1, 1, 0, 0, 1),
        ("market", 1, None, 3, 1, 0, 2, -1),
        ("sector", None, None, 1, 1, 0, 0, 1),
        ("sector", 1, None, 2, 0, 0, 2, -1),
        ("sector", 1, "x", 1, 1, 0, 0, 1),
    ]


def test_market_breadth_excludes_unlisted_symbols_and_gains_that_round_to_zero(run):
    result = run(
        "market_breadth",
        prices=closes("A", [100, 110, 120])
        + closes("B", [100, 100.00001])
        + closes("UNLISTED", [1, 9]),
        indicators=make_indicator_rows("S", [10, 5]),
        instruments=[(symbol, 1, "share", None, "") for symbol in "AB"],
        series_catalog=[("S", 1, "monthly", "", "", None)],
    )
    assert result == [nearly((1, "2020-02-01", 2, 1, 0.5, 0, 5.000005, -50))]


def test_refetch_plan_covers_days_when_half_of_listed_symbols_traded(run):
    # One character per day from 28 January: "c" is a row with a close, "-" a row without one, and a space no row.
    patterns = {"A": "cc ccc", "B": "c   -c", "C": "-ccc-", "UNLISTED": "c    c"}
    symbol_days = [
        (symbol, 27 + i, flag)
        for symbol, pattern in patterns.items()
        for i, flag in enumerate(pattern)
    ]
    prices = [
        make_quote(symbol, day(i), 0 if flag == "c" else NAN)
        for symbol, i, flag in symbol_days
        if flag != " "
    ]
    assert run(
        "price_refetch_plan",
        prices=prices,
        instruments=[(symbol, 1, "share", None, "") for symbol in "ABC"],
    ) == [
        ("B", "2020-01-29", "2020-01-31", 2, 2, 1),
        ("C", "2020-01-28", "2020-01-28", 1, 0, 0),
    ]
