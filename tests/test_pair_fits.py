"""Tests for the per-pair models against brute-force reference implementations."""

from itertools import combinations, pairwise, product

import numpy as np
import pytest

from comove.models.breakpoints import segment_correlations
from comove.models.curves import (
    correlate_cycles,
    compute_ewm_correlation,
    compute_dtw_distance,
)
from comove.models.inference import (
    bootstrap_correlations,
    fit_robust_regressions,
    run_granger_tests,
)
from comove.models.regimes import TOLERANCE, _forward_backward, fit_regime_model
from comove.plans.alignment import load_aligned_pairs
from comove.sources.landing import LandingZone
from comove.plans.alignment import LEVEL_COLUMNS, CHANGE_COLUMNS
from tests.support import NAN, make_pair_histories, nearly, collect_sorted_rows


def collect_by_pair(df):
    return {pair_id: tuple(rest) for pair_id, *rest in df.collect()}


def complete(x, y):
    is_complete = ~np.isnan(x + y)
    return x[is_complete], y[is_complete]


@pytest.fixture(scope="module")
def swings():
    """Correlated, heavy-tailed pairs of varying length with missing values, plus one pair per degenerate case."""
    rng = np.random.default_rng(1)
    pairs = {}
    for pair_id, n in enumerate([11, 12, 13, 23, 24, 27, 30, 41, 64, 65, 90, 130]):
        x = rng.standard_t(2, n)
        pairs[pair_id] = (
            x,
            np.where(
                rng.random(n) < 0.04 * (n > 24), NAN, 0.5 * x + rng.standard_t(2, n)
            ),
        )
    x, y = rng.normal(size=(2, 40))
    degenerate = [
        (np.full(40, 0.1), y),
        (x, np.full(40, 0.1)),
        (x, 3 - 2 * x),
        (np.round(x / 2), np.round(y)),
    ]
    degenerate += [(np.eye(40)[7] * 1e6, y), (x, np.roll(x, 1)), (np.full(40, NAN), y)]
    return pairs | dict(enumerate(degenerate, 100))


def test_robust_regression_error_matches_best_two_point_line(spark, swings):
    actual = collect_by_pair(
        fit_robust_regressions(make_pair_histories(spark, CHANGE_COLUMNS, swings))
    )
    for pair_id, series in swings.items():
        x, y = complete(*series)
        if len(x) < 12 or np.ptp(x) == 0:
            assert pair_id not in actual
            continue
        slopes = [
            (i, (y[i] - y[j]) / (x[i] - x[j]))
            for i, j in combinations(range(len(x)), 2)
            if x[i] != x[j]
        ]
        min_error = min(
            np.abs(y - y[i] - slope * (x - x[i])).mean() for i, slope in slopes
        )
        n_months, slope, intercept, error = actual[pair_id]
        assert (n_months, error) == pytest.approx((len(x), min_error), abs=1e-9)
        assert error == pytest.approx(
            np.abs(y - intercept - slope * x).mean(), abs=1e-9
        )


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, swings):
    monthly_df = make_pair_histories(spark, CHANGE_COLUMNS, swings)
    rng = np.random.default_rng(2)
    actual = collect_by_pair(bootstrap_correlations(monthly_df))
    assert (
        collect_by_pair(
            bootstrap_correlations(
                monthly_df.orderBy(*CHANGE_COLUMNS).repartition(5, "pair_id")
            )
        )
        == actual
    )
    for pair_id, series in swings.items():
        x, y = complete(*series)
        if len(x) < 24 or np.ptp(x) * np.ptp(y) == 0:
            assert pair_id not in actual
            continue
        resamples = rng.integers(len(x), size=(5000, len(x)))
        correlations = [
            np.corrcoef(x[idx], y[idx])[0, 1]
            for idx in resamples
            if np.ptp(x[idx]) * np.ptp(y[idx]) > 0
        ]
        bounds = (
            np.quantile(correlations, [0.005, 0.06, 0.94, 0.995])
            + np.array([-1, 1, -1, 1]) * 1e-9
        )
        n_months, correlation, low, high = actual[pair_id]
        assert (n_months, correlation) == pytest.approx(
            (len(x), np.corrcoef(x, y)[0, 1])
        )
        assert bounds[0] <= low <= bounds[1]
        assert bounds[2] <= high <= bounds[3]
        assert -1 <= low <= high <= 1


def test_granger_statistics_match_direct_ols(spark, swings):
    expected = []
    for pair_id, (x, y) in swings.items():
        valid_idx = [
            t for t in range(2, len(x)) if not np.isnan((x + y)[t - 2 : t + 1]).any()
        ]
        if len(valid_idx) < 24:
            continue
        for direction, target, predictor in [
            ("indicator_to_price", y, x),
            ("price_to_indicator", x, y),
        ]:
            features = np.array(
                [[1, *target[t - 2 : t], *predictor[t - 2 : t]] for t in valid_idx]
            )
            rss_restricted, rss_full = (
                np.sum(
                    (
                        target[valid_idx]
                        - design @ np.linalg.pinv(design, 1e-13) @ target[valid_idx]
                    )
                    ** 2
                )
                for design in (features[:, :3], features)
            )
            f_stat = (
                (rss_restricted - rss_full) / 2 / (rss_full / (len(valid_idx) - 5))
                if rss_full >= 1e-9
                else None
            )
            expected.append(
                nearly(
                    (
                        pair_id,
                        direction,
                        len(valid_idx),
                        rss_restricted,
                        rss_full,
                        f_stat,
                    ),
                    rel=1e-7,
                    abs=1e-7,
                )
            )
    assert (
        collect_sorted_rows(
            run_granger_tests(make_pair_histories(spark, CHANGE_COLUMNS, swings))
        )
        == expected
    )


def test_hp_filter_cycles_match_dense_solver(spark):
    rng = np.random.default_rng(3)
    pairs = {
        n: (rng.normal(size=n).cumsum() + 1e5, np.exp(rng.normal(0, 0.05, n).cumsum()))
        for n in (23, 24, 33, 60, 580)
    }
    pairs[33][0][5], pairs[33][1][[9, 11]] = NAN, [0, -1]
    pairs |= {
        1: (np.full(30, 0.1), pairs[60][1][:30]),
        2: (pairs[60][0], 1.01 ** np.arange(60)),
    }

    def extract_cycle(series):
        second_diff = np.diff(np.eye(len(series)), 2, axis=0)
        series = series - series[0]
        residual = series - np.linalg.solve(
            np.eye(len(series)) + 129_600 * second_diff.T @ second_diff, series
        )
        return residual * (residual.std() >= 1e-6 * series.std())

    expected = {}
    for pair_id, (levels, closes) in pairs.items():
        is_valid = ~np.isnan(levels) & (closes > 0)
        if is_valid.sum() >= 24:
            x = extract_cycle(levels[is_valid])
            y = extract_cycle(np.log(closes[is_valid]))
            correlation = np.corrcoef(x, y)[0, 1] if x.any() and y.any() else None
            expected[pair_id] = nearly(
                (is_valid.sum(), x.std(ddof=1), y.std(ddof=1), correlation), rel=1e-7
            )
    assert (
        collect_by_pair(
            correlate_cycles(make_pair_histories(spark, LEVEL_COLUMNS, pairs))
        )
        == expected
    )


def test_ewm_correlation_is_numerically_stable_over_long_constant_runs(spark):
    closes = np.concatenate([1e6 + np.arange(8.0), np.full(300, 1e6)])
    ewm_df = compute_ewm_correlation(
        make_pair_histories(spark, LEVEL_COLUMNS, {1: (5 - closes, closes)})
    )
    correlations = [row[-1] for row in collect_sorted_rows(ewm_df)]
    assert correlations == [None] * 5 + [pytest.approx(-1, abs=1e-12)] * 303


def test_dtw_distance_matches_full_cost_matrix(spark, swings):
    expected = {}
    for pair_id, series in swings.items():
        x, y = complete(*series)
        min_cost = {(-1, -1): 0}
        for i, j in product(range(len(x)), repeat=2):
            if abs(i - j) <= 6:
                predecessors = [(i - 1, j), (i, j - 1), (i - 1, j - 1)]
                min_cost[i, j] = abs(x[i] - y[j]) + min(
                    min_cost.get(cell, np.inf) for cell in predecessors
                )
        if len(x) >= 12:
            expected[pair_id] = pytest.approx(
                (
                    len(x),
                    min_cost[len(x) - 1, len(x) - 1] / len(x),
                    np.abs(x - y).mean(),
                )
            )
    assert (
        collect_by_pair(
            compute_dtw_distance(
                make_pair_histories(spark, ["indicator_z", "px_close_z"], swings)
            )
        )
        == expected
    )


def enumerate_splits(start, n):
    if start == n:
        yield [n]
    for end in range(start + 12, n + 1):
        yield from ([start, *rest] for rest in enumerate_splits(end, n))


def test_breakpoints_match_first_minimum_cost_segmentation(spark):
    rng = np.random.default_rng(4)
    pairs = {
        n: np.sin(rng.normal(0, 0.5, n).cumsum()).round(4)
        for n in (11, 12, 23, 24, 37, 55, 72)
    }
    tied_series = np.array([1.0] * 14 + [0.0] + [-1.0] * 14)
    pairs |= {1: np.ones(40), 2: tied_series, 3: np.insert(tied_series, [0, 5], NAN)}
    expected = []
    for pair_id, values in sorted(pairs.items()):
        values = values[~np.isnan(values)]
        splits = [
            [values[a:b] for a, b in pairwise(boundaries)]
            for boundaries in enumerate_splits(0, len(values))
        ]
        costs = np.array(
            [
                sum(segment.var() * len(segment) + 2 for segment in split)
                for split in splits
            ]
        )
        best_split = splits[np.argmax(costs <= costs.min() + 1e-9)] if splits else []
        expected += [
            pytest.approx((pair_id, i, len(segment), segment.mean()))
            for i, segment in enumerate(best_split, 1)
        ]
    panel_df = make_pair_histories(
        spark,
        ["rolling_corr"],
        {pair_id: [values] for pair_id, values in pairs.items()},
    )
    actual = collect_sorted_rows(segment_correlations(panel_df))
    assert [(*row[:2], *row[4:]) for row in actual] == expected
    assert [row[2:4] for row in actual if row[0] == 3] == [
        ("1990-02-01", "1991-04-01"),
        ("1991-05-01", "1992-07-01"),
    ]


def test_forward_backward_matches_sum_over_all_state_paths():
    likelihood = np.random.default_rng(5).random((8, 2, 1))
    likelihood[6:] = 1
    transitions = np.array([[0.9, 0.1], [0.3, 0.7]])
    weights = {
        path: np.prod(likelihood[range(6), path, 0])
        * np.prod([transitions[transition] for transition in pairwise(path)])
        for path in product([0, 1], repeat=6)
    }
    total = sum(weights.values())
    _, smoothed, transition_counts = _forward_backward(
        likelihood, transitions[:, :, None], np.array([6])
    )
    assert smoothed[:6, 1, 0] == pytest.approx(
        sum(np.array(path) * weight for path, weight in weights.items()) / total
    )
    for transition in product([0, 1], repeat=2):
        expected = (
            sum(
                list(pairwise(path)).count(transition) * weight
                for path, weight in weights.items()
            )
            / total
        )
        assert transition_counts[(*transition, 0)] == pytest.approx(expected)


def test_regime_model_recovers_simulated_regimes_and_handles_degenerate_pairs(spark):
    rng = np.random.default_rng(6)
    is_stressed = np.arange(200) % 50 >= 38
    scale = np.where(is_stressed, 3.0, 1.0)
    returns = rng.normal(0, 3 * scale)
    ranges = 5 * scale * rng.lognormal(0, 0.3, 200)
    simulated = np.array([returns, ranges, rng.normal(0, scale)])
    corrupted = np.where(rng.random(simulated.shape) < 0.1, NAN, simulated)[:, :150]
    corrupted[:2, 20] = 9900
    pairs = {
        1: simulated,
        2: corrupted,
        3: np.zeros((3, 30)),
        4: np.full((3, 5), NAN),
        5: np.ones((3, 1)),
    }
    columns = ["px_return_pct", "px_range_pct", "indicator_change_pct"]
    actual = collect_sorted_rows(
        fit_regime_model(make_pair_histories(spark, columns, pairs))
    )
    assert len(actual) == 386
    assert all(
        p_calm + p_stressed == pytest.approx(1) and 0 <= p_filtered <= 1
        for *_, p_calm, p_stressed, p_filtered in actual
    )
    for pair_id in (1, 2):
        predictions = np.array(
            [row[2] == "stressed" for row in actual if row[0] == pair_id]
        )
        assert np.mean(predictions == is_stressed[: len(predictions)]) > 0.95
    single_pair_rows = collect_sorted_rows(
        fit_regime_model(make_pair_histories(spark, columns, {2: corrupted}))
    )
    assert single_pair_rows == [pytest.approx(row) for row in actual if row[0] == 2]


def test_tighter_tolerance_does_not_change_regime_labels(spark, sample_dir):
    aligned_df = load_aligned_pairs(LandingZone(spark, sample_dir))
    default_rows, strict_rows = (
        collect_sorted_rows(fit_regime_model(aligned_df, tolerance))
        for tolerance in (TOLERANCE, TOLERANCE / 10_000)
    )
    assert [row[:3] for row in default_rows] == [row[:3] for row in strict_rows]
    assert [row[4] for row in default_rows] == pytest.approx(
        [row[4] for row in strict_rows], abs=1e-3
    )
