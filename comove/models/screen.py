"""Find the indicators most correlated with each symbol within its market.

Each market is partitioned into tiles. A few matrix products compute all correlations in a tile, and only the top N
per symbol are emitted, so the full cross join is never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.numeric import round_half_even
from comove.models.histories import histories_to_matrix, unpack
from comove.operators.partitioning import partition_by
from comove.operators.reshape import pack_histories, is_non_constant
from comove.operators.selection import top_n
from comove.plans.bars import build_bars_from_downloads
from comove.plans.indicators import build_levels_from_downloads, with_changes
from comove.plans.markets import MARKET_TILE_KEYS, tile_markets
from comove.plans.swings import TIE_DIGITS
from comove.sources.landing import LandingZone

TOP_N_INDICATORS = 5
MIN_OVERLAP_MONTHS = 12
SCREEN_TILE_SIZE = 1024

# Below this ratio of centred to raw sum of squares, the one-pass formula loses too much precision to cancellation.
_CONDITIONING_THRESHOLD = 1e-3


def screen_indicators(
    catalog_df: DataFrame,
    instruments_df: DataFrame,
    levels_df: DataFrame,
    bars_df: DataFrame,
    n: int = TOP_N_INDICATORS,
    tile_size: int = SCREEN_TILE_SIZE,
) -> DataFrame:
    """Return each symbol's top ``n`` series by absolute correlation of changes and returns over overlapping months."""

    def group_by_tile(
        monthly_df: DataFrame, key_col: str, change_col: str, tiles_df: DataFrame
    ) -> GroupedData:
        changes_df = monthly_df.select(
            key_col, "period", F.col(change_col).alias("swing")
        ).dropna()
        packed_df = pack_histories(changes_df, [key_col], ["swing"])
        valid_df = packed_df.where(
            (F.col("n_months") >= MIN_OVERLAP_MONTHS) & is_non_constant("swing")
        )
        return partition_by(
            valid_df.join(tiles_df, key_col), *MARKET_TILE_KEYS
        ).groupBy(*MARKET_TILE_KEYS)

    series_tiles_df, symbol_tiles_df = tile_markets(
        catalog_df, instruments_df, tile_size
    )
    grouped_series = group_by_tile(
        with_changes(levels_df), "series_id", "change_pct", series_tiles_df
    )
    grouped_symbols = group_by_tile(bars_df, "symbol", "px_return_pct", symbol_tiles_df)
    candidates_df = grouped_symbols.cogroup(grouped_series).applyInArrow(
        lambda left, right: _select_top_in_tile(left, right, n),
        "symbol string, series_id string, n_months bigint, swing_corr double",
    )
    rank_order = [
        F.abs(round_half_even("swing_corr", TIE_DIGITS)).desc(),
        F.asc("series_id"),
    ]
    top_df = top_n(candidates_df, n, rank_order, ["symbol"])
    return top_df.select("symbol", "place", "series_id", "n_months", "swing_corr")


def _select_top_in_tile(symbols: pa.Table, series: pa.Table, n: int) -> pa.Table:
    series = series.sort_by("series_id")
    months = np.intersect1d(unpack(symbols["period"])[0], unpack(series["period"])[0])
    n_overlap, correlation = _correlate_rows(
        histories_to_matrix(symbols, "swing", months),
        histories_to_matrix(series, "swing", months),
    )
    top_indices = np.argsort(
        -np.abs(correlation).round(TIE_DIGITS), axis=1, kind="stable"
    )[:, :n]
    rows, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(correlation, top_indices, axis=1))
    )
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "symbol": symbols["symbol"].take(rows),
            "series_id": series["series_id"].take(columns),
            "n_months": n_overlap[rows, columns].astype(np.int64),
            "swing_corr": correlation[rows, columns],
        }
    )


def _correlate_rows(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlap counts and pairwise-complete correlations between the rows of ``left`` and ``right``.

    A correlation is NaN if the overlap is too short or either row is constant over it.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    n_overlap = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_xx = x**2 @ has_y.T
    sum_yy = has_x @ y.T**2
    count = np.where(
        (n_overlap >= MIN_OVERLAP_MONTHS) & (sum_xx > 0) & (sum_yy > 0),
        n_overlap,
        np.nan,
    )
    centred_ss_x = sum_xx - sum_x**2 / count
    centred_ss_y = sum_yy - sum_y**2 / count
    is_ill_conditioned = (centred_ss_x < _CONDITIONING_THRESHOLD * sum_xx) | (
        centred_ss_y < _CONDITIONING_THRESHOLD * sum_yy
    )
    correlation = (x @ y.T - sum_x * sum_y / count) / np.sqrt(
        np.where(is_ill_conditioned, np.nan, centred_ss_x * centred_ss_y)
    )
    for row, column in np.argwhere(is_ill_conditioned):
        overlap_values = np.stack([left[row], right[column]])[
            :, has_x[row] * has_y[column] > 0
        ]
        if np.ptp(overlap_values, axis=1).all():
            correlation[row, column] = np.corrcoef(overlap_values)[0, 1]
    return n_overlap, correlation


@query
def market_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five indicators in each symbol's market whose monthly changes correlate most with its returns."""
    landing = LandingZone(spark, data_dir)
    levels_df = build_levels_from_downloads(landing.indicators())
    bars_df = build_bars_from_downloads(landing.prices())
    return screen_indicators(
        landing.read("series_catalog"), landing.read("instruments"), levels_df, bars_df
    )
