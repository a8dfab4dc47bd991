"""Check correlation search, PCA, clustering and sketches over many series against brute-force solutions."""

import math
import re

import numpy as np
import pytest

from comove.catalog import get_equivalent_sql
from comove.models.composite import run_composites
from comove.models.screen import screen_indicators
from comove.models.search import (
    approx_correlated_pairs,
    estimate_required_signatures,
    search_matches,
    signatures,
)
from comove.models.segments import assign_segments, run_segmentation
from comove.operators import partitioning
from comove.plans.bars import build_bars_from_downloads
from comove.plans.daily import (
    approx_daily_move_quantiles,
    estimate_daily_move_quantiles,
)
from comove.plans.indicators import build_levels_from_downloads
from comove.plans.overview import approx_feed_profile
from comove.sources.landing import LandingZone
from tests.support import (
    NAN,
    assert_same_rows,
    frame,
    month,
    nearly,
    run_sql,
    run_equivalent_sql,
    collect_sorted_rows,
    write_landing,
)


def monthly(spark, key_col, value_col, series_by_key, first_month=0):
    rows = [
        (key, month(first_month + i, 1978), None if np.isnan(value) else value)
        for key, series in series_by_key.items()
        for i, value in enumerate(series)
    ]
    return frame(spark, f"{key_col} string, period date, {value_col} double", rows)


def build_levels_from_changes(changes):
    """Compound percentage changes into levels, starting at 1.0 in the month before the first change."""
    return np.concatenate([[1.0], np.cumprod(1 + changes / 100)])


@pytest.mark.parametrize("tile_size", [2, 1000])
def test_screen_is_independent_of_tile_size(awkward, tile_size):
    dimensions = awkward.read("series_catalog"), awkward.read("instruments")
    facts = build_levels_from_downloads(
        awkward.indicators()
    ), build_bars_from_downloads(awkward.prices())
    actual = screen_indicators(*dimensions, *facts, tile_size=tile_size)
    assert_same_rows(
        actual, run_equivalent_sql(awkward.folder, "market_indicator_screen")
    )


def test_screen_distinguishes_near_constant_from_constant_returns(spark):
    noise = np.random.default_rng(1).normal(size=20)
    returns = {"STEADY": 7.1 + 1e-7 * noise, "FIXED": np.append(np.full(20, 7.1), 9.0)}
    actual = screen_indicators(
        frame(spark, "series_id string, market_id bigint", [("S", 1)]),
        frame(
            spark,
            "symbol string, market_id bigint",
            [(symbol, 1) for symbol in returns],
        ),
        monthly(
            spark,
            "series_id",
            "indicator",
            {"S": build_levels_from_changes(noise)},
            first_month=-1,
        ),
        monthly(spark, "symbol", "px_return_pct", returns),
    )
    assert collect_sorted_rows(actual) == [
        ("STEADY", 1, "S", 20, pytest.approx(1, abs=1e-9))
    ]


def test_search_signatures_prune_most_candidate_pairs():
    changes = np.random.default_rng(0).normal(size=(600, 36))
    hashes = signatures(
        changes - changes.mean(axis=1, keepdims=True), estimate_required_signatures(0.8)
    )
    assert (hashes[:300, None] == hashes[None, 300:]).sum() < 0.05 * 300**2


def test_search_has_high_recall_and_no_false_positives_on_sample_data(
    spark, sample_dir
):
    all_pairs_sql = f"""
        SELECT min(period)::VARCHAR AS block_start, series_id, symbol
        FROM ({get_equivalent_sql("monthly_indicators")}) JOIN ({get_equivalent_sql("monthly_bars")}) USING (period)
        GROUP BY (year(period) - 1978) // 3, series_id, symbol
        HAVING regr_count(change_pct, px_return_pct) = 36 AND abs(corr(change_pct, px_return_pct)) BETWEEN 0.8 AND 2
    """
    expected = {
        tuple(row.values()) for row in run_sql(sample_dir, all_pairs_sql).to_pylist()
    }
    actual = set(
        collect_sorted_rows(
            approx_correlated_pairs(spark, sample_dir),
            "block_start",
            "series_id",
            "symbol",
        )
    )
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize("tile_size", [2048, 1])
def test_search_finds_positive_and_negative_correlations(spark, tile_size):
    rng = np.random.default_rng(2)
    changes = rng.normal(size=(200, 72))
    returns = changes * rng.choice([-1, 1], size=(200, 1)) + rng.normal(
        0, 0.75, changes.shape
    )
    changes[0], returns[1], returns[2, 40] = 0, 0.1, NAN
    expected = {}
    for start in (0, 36):
        with np.errstate(invalid="ignore", divide="ignore"):
            correlation = np.corrcoef(
                changes[:, start : start + 36], returns[:, start : start + 36]
            )[:200, 200:]
        for i, j in np.argwhere(np.abs(correlation) >= 0.8):
            expected[str(month(start, 1978)), str(i), str(j)] = correlation[i, j]
    levels = {
        str(idx): build_levels_from_changes(series)
        for idx, series in enumerate(changes)
    }
    actual = search_matches(
        monthly(spark, "series_id", "indicator", levels, first_month=-1),
        monthly(
            spark,
            "symbol",
            "px_return_pct",
            {str(idx): series for idx, series in enumerate(returns)},
        ),
        tile_size=tile_size,
    )
    matches = collect_sorted_rows(actual)
    assert (
        len({row[:3] for row in matches}) == len(matches) >= 0.99 * len(expected) > 150
    )
    assert [row[3] for row in matches] == pytest.approx(
        [expected[row[:3]] for row in matches]
    )


def test_composites_match_first_principal_components(spark, tmp_path):
    rng = np.random.default_rng(3)
    factor = rng.normal(size=30)
    large_market = {
        f"C{i}": (rng.normal() * factor + rng.normal(size=30))[: 24 + i % 7]
        for i in range(400)
    }
    markets = {1: large_market, 2: {"LONE": factor}, 3: {"UP": factor, "DOWN": -factor}}
    excluded = {
        1: {"SHORT": factor[:23], "FLAT": np.zeros(30)},
        None: {"HOMELESS": factor},
    }
    market_series = [*markets.items(), *excluded.items()]
    all_series = [
        (series_id, market, changes)
        for market, series in market_series
        for series_id, changes in series.items()
    ]
    landing = write_landing(
        spark,
        tmp_path / "landing",
        series_catalog=[
            (series_id, market, None, None, None, None)
            for series_id, market, _ in all_series
        ],
        indicators=[
            (series_id, month(i), level, "2024-01-01")
            for series_id, _, changes in all_series
            for i, level in enumerate(build_levels_from_changes(changes))
        ],
    )
    actual = {
        row.series_id: row
        for row in run_composites(landing, f"{tmp_path}/composites").collect()
    }
    published = spark.read.parquet(f"{tmp_path}/composites/*")
    assert len(actual) == 403
    for market, series in markets.items():
        z_scores = np.array(
            [
                np.pad((x - x.mean()) / x.std(ddof=1), (0, 30 - len(x)))
                for x in series.values()
            ]
        )
        weights = np.array([actual[series_id].weight for series_id in series])
        explained_variance_ratio = np.linalg.norm(z_scores, 2) ** 2 / np.sum(
            z_scores**2
        )
        assert weights.sum() >= 0
        assert weights @ weights == pytest.approx(1)
        assert np.sum((weights @ z_scores) ** 2) / np.sum(
            z_scores**2
        ) == pytest.approx(explained_variance_ratio)
        for series_id in series:
            assert (
                actual[series_id].n_series,
                actual[series_id].explained_share,
            ) == pytest.approx((len(series), explained_variance_ratio))
        composite = collect_sorted_rows(
            published.where(f"market_id = {market}"), "period", "composite"
        )
        assert [value for _, value in composite] == pytest.approx(weights @ z_scores)
    assert actual["LONE"].weight == 1


def assert_valid_segments(rows):
    """Assert that segments are numbered by mean correlation and nearly every point is assigned to its nearest centroid."""
    points = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows]) - 1
    assert sorted(set(segments)) == list(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in sorted(set(segments))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[range(len(points)), segments]
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (
        len(points) < 50
        or assigned_distances.sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-20
    )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(4).uniform([-1, 0, -1], [1, 0.7, 1], (3000, 3)),
        np.random.default_rng(5).normal(0.3, [1e-3, 1e-4, 1e-4], (60, 3)),
        np.array([[0.1, 0.1, 0.1]] * 90 + [[0.1, 0.1, 0.1001], [0.9, 0.0, 1.0]]),
        np.array([[0.1, 0.2, 0.3]] * 3),
    ],
    ids=[
        "spread out",
        "all in one cell",
        "three distinct points",
        "one distinct point",
    ],
)
def test_segments_converge_and_are_independent_of_partitioning(spark, points):
    schema = "pair_id bigint, mean_corr double, corr_std double, latest_corr double"
    df = frame(spark, schema, [(i, *point) for i, point in enumerate(points)])
    actual = collect_sorted_rows(assign_segments(df))
    assert_valid_segments(actual)
    assert collect_sorted_rows(assign_segments(df.repartition(3))) == actual


def test_points_one_ulp_apart_get_separate_segments(spark):
    schema = "pair_id bigint, mean_corr double, corr_std double, latest_corr double"
    means = [0.1, math.nextafter(0.1, 1)] * 40
    actual = assign_segments(
        frame(spark, schema, [(i, mean, 0.2, 0.3) for i, mean in enumerate(means)])
    )
    assert (
        len(set(collect_sorted_rows(actual, "segment")))
        == len(set(collect_sorted_rows(actual, "mean_corr", "segment")))
        == 2
    )


def test_segmentation_publishes_centroids(spark, sample_dir, tmp_path):
    actual = run_segmentation(LandingZone(spark, sample_dir), str(tmp_path))
    assert_valid_segments(collect_sorted_rows(actual))
    features_sql = f"""
        SELECT pair_id, avg(r) AS mean_corr, stddev_samp(r) AS corr_std, arg_max(r, period) AS latest_corr
        FROM (SELECT *, rolling_corr AS r FROM ({get_equivalent_sql("panel")})) GROUP BY pair_id HAVING count(r) >= 12
    """
    assert_same_rows(actual.drop("segment"), run_sql(sample_dir, features_sql))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/*"), "segment", "n_pairs"
    ) == collect_sorted_rows(actual.groupBy("segment").count())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_feed_profile_is_within_five_percent_of_exact_counts(spark, request, tables):
    exact_counts_sql = """
        SELECT
            feed, coalesce(year(ts)::VARCHAR, 'all'), count(*),
            count(DISTINCT name), count(DISTINCT (name, ts)), count(DISTINCT (name, fetched_at))
        FROM (
            SELECT 'prices' AS feed, symbol AS name, ts, fetched_at FROM prices
            UNION ALL SELECT 'indicators', series_id, ts, fetched_at FROM indicators
        )
        GROUP BY feed, ROLLUP (year(ts))
    """
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(approx_feed_profile(spark, data_dir))
    expected = sorted(
        tuple(row.values()) for row in run_sql(data_dir, exact_counts_sql).to_pylist()
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert actual == [nearly(row, rel=0.05, abs=2) for row in expected]


def assert_quantiles_within_tolerance(row, moves):
    moves = sorted(moves)
    assert row[1] == len(moves)
    for quantile, estimate in zip([0.01, 0.05, 0.5, 0.95, 0.99], row[2:], strict=True):
        min_rank = math.floor((quantile - 0.002) * len(moves))
        max_rank = math.ceil((quantile + 0.002) * len(moves) + 1)
        rank_bounds = np.clip([min_rank, max_rank], 1, len(moves))
        assert (
            moves[rank_bounds[0] - 1] - 1e-9
            <= estimate
            <= moves[rank_bounds[1] - 1] + 1e-9
        )


def test_move_quantiles_for_months_with_few_rows(spark, awkward_dir):
    moves_sql = f"""
        SELECT list(move) AS moves FROM (
            SELECT ts, (close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1) * 100 AS move
            FROM ({get_equivalent_sql("price_history")}) WHERE close > 0
        ) WHERE move IS NOT NULL GROUP BY date_trunc('month', ts) ORDER BY date_trunc('month', ts)
    """
    actual = collect_sorted_rows(approx_daily_move_quantiles(spark, awkward_dir))
    for row, expected in zip(
        actual, run_sql(awkward_dir, moves_sql)["moves"].to_pylist(), strict=True
    ):
        assert_quantiles_within_tolerance(row, expected)


def test_move_quantiles_for_month_exceeding_sketch_size(spark):
    closes = np.random.default_rng(6).lognormal(size=40_000)
    rows = [
        (str(i), day, close)
        for i, last_close in enumerate(closes)
        for day, close in [(month(0), 1), (month(1), last_close)]
    ]
    daily_prices = frame(
        spark, "symbol string, ts date, close double", rows
    ).repartition(40, "symbol")
    (row,) = collect_sorted_rows(estimate_daily_move_quantiles(daily_prices))
    assert_quantiles_within_tolerance(row, (closes - 1) * 100)


def test_large_input_is_repartitioned_by_month_before_percentile_approx(
    spark, tmp_path, all_large, monkeypatch, capsys
):
    closes = np.random.default_rng(7).lognormal(size=(20_000, 3))
    rows = [
        (str(symbol), month(i), None, None, None, close, None, "2024-01-01")
        for (symbol, i), close in np.ndenumerate(closes)
    ]
    landing = write_landing(spark, tmp_path, prices=rows)
    monkeypatch.setattr(
        partitioning,
        "TASK_INPUT_BYTES",
        partitioning.input_bytes(landing.prices()) // 90,
    )
    result = approx_daily_move_quantiles(spark, landing.folder)
    result.explain()
    upstream_plan = capsys.readouterr().out.split("partial_percentile_approx")[1]
    assert re.match(
        r" hashpartitioning\(ts#\d+, _part", upstream_plan.split("Exchange")[1]
    )
    moves = (closes[:, 1:] / closes[:, :-1] - 1) * 100
    for row, expected in zip(collect_sorted_rows(result), moves.T, strict=True):
        assert_quantiles_within_tolerance(row, expected)
