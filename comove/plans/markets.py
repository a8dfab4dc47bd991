"""Market-wide comparisons: cross panels, symbol rankings and breadth metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import months_apart
from comove.functions.labels import CORRELATION_BANDS, correlation_band
from comove.functions.numeric import round_half_even
from comove.operators.joins import HotKeys, align_join, salted_join
from comove.operators.medians import exact_median, median_by_counting
from comove.operators.partitioning import partition_by, shuffle_partitions
from comove.operators.resample import fill_periods
from comove.operators.reshape import pack_histories, union_with_label
from comove.operators.selection import top_n_per_ordering
from comove.operators.tiles import TILE_KEYS, assign_tiles
from comove.plans.alignment import PAIR_KEYS, join_pairs
from comove.plans.bars import SYMBOL, build_bars_from_downloads
from comove.plans.indicators import SERIES, build_levels_from_downloads, with_changes
from comove.plans.panel import derive_panel
from comove.sources.landing import LandingZone
from comove.workspace import materialize

HEADLINE_SERIES = "HHMOOD"
TOP_N_SYMBOLS = 10

MARKET_TILE_KEYS = ("market_id", *TILE_KEYS)

# Approximate number of series, and of symbols, in each tile of the cross panel.
CROSS_TILE_SIZE = 32


def tile_markets(
    catalog: DataFrame, instruments: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each market's series and symbols to tiles for a tiled cross join."""
    series = catalog.select("series_id", "market_id")
    symbols = instruments.select("symbol", "market_id")
    return assign_tiles(
        series, symbols, ["market_id"], "series_id", "symbol", tile_size
    )


def cross_panel(
    catalog: DataFrame,
    instruments: DataFrame,
    levels: DataFrame,
    bars: DataFrame,
    tile_size: int = CROSS_TILE_SIZE,
) -> DataFrame:
    """Compute both z-scores and the rolling correlation for every series and symbol in the same market.

    The output is a per-market Cartesian product, but it is never shuffled. Only the input histories are shuffled,
    by market and tile. Each bar then looks up its month in the packed series arrays, and the window functions run
    in the same task.
    """
    series_tiles, symbol_tiles = tile_markets(catalog, instruments, tile_size)
    packed = pack_histories(
        fill_periods(levels, SERIES), SERIES, ["n_values", "indicator"]
    )
    series = packed.select(
        "series_id", "n_values", "indicator", F.get("period", 0).alias("first_period")
    )
    series = partition_by(series.join(series_tiles, "series_id"), *MARKET_TILE_KEYS)
    closes = partition_by(
        bars.select("symbol", "period", "px_close").join(symbol_tiles, "symbol"),
        *MARKET_TILE_KEYS,
    )
    month_index = months_apart("period", "first_period")
    joined = (
        closes.join(series.hint("merge"), list(MARKET_TILE_KEYS))
        .where(F.get("n_values", month_index).isNotNull())
        .select(
            *MARKET_TILE_KEYS,
            "series_id",
            "symbol",
            "period",
            "px_close",
            F.get("indicator", month_index).alias("indicator"),
        )
    )
    return derive_panel(joined, [*MARKET_TILE_KEYS, "series_id", "symbol"]).select(
        "series_id",
        "symbol",
        "period",
        "market_id",
        "indicator_z",
        "px_close_z",
        "rolling_corr",
    )


def rank_symbols(
    levels: DataFrame, bars: DataFrame, series_id: str, n: int = TOP_N_SYMBOLS
) -> DataFrame:
    """Return each month's ``n`` symbols with the 'highest' and 'lowest' rolling correlation with one series.

    A series has at most twelve levels a year, so it is broadcast. A monthly partition would contain every symbol,
    so ranking has two stages: select the top and bottom ``n`` per shard, then rank only those candidates.
    """
    series_levels = F.broadcast(levels.where(F.col("series_id") == series_id))
    panel = derive_panel(align_join(bars, series_levels, "period", "period"), SYMBOL)
    shard = F.pmod(F.xxhash64("symbol"), shuffle_partitions(bars.sparkSession)).alias(
        "shard"
    )
    correlations = panel.where(F.isnotnull("rolling_corr")).select(
        "period", "symbol", "rolling_corr", shard
    )
    orderings = {
        "highest": [F.desc("rolling_corr"), F.asc("symbol")],
        "lowest": [F.asc("rolling_corr"), F.asc("symbol")],
    }
    with_shard_size = correlations.withColumn(
        "shard_size", F.count("*").over(Window.partitionBy("period", "shard"))
    )
    candidates = top_n_per_ordering(with_shard_size, n, orderings, ["period", "shard"])
    rank_window = Window.partitionBy("period", "side")
    sort_key = F.when(F.col("side") == "highest", -F.col("rolling_corr")).otherwise(
        F.col("rolling_corr")
    )
    return candidates.select(
        "period",
        "side",
        F.row_number().over(rank_window.orderBy(sort_key, "symbol")).alias("place"),
        "symbol",
        "rolling_corr",
        F.sum(F.when(F.col("place") == 1, F.col("shard_size")))
        .over(rank_window)
        .alias("n_symbols"),
    ).where(F.col("place") <= n)


def count_bands(
    pairs: DataFrame, instruments: DataFrame, levels: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute monthly pair counts per band and the median correlation at the 'sector', 'market' and 'all' scopes.

    Rounded correlations have at most 20,001 distinct values, so the histogram is small even for the 'all' scope.
    """
    symbol_metadata = instruments.select("symbol", "market_id", "sector")
    enriched_pairs = salted_join(
        pairs, symbol_metadata, HotKeys(pairs, "symbol"), PAIR_KEYS, how="left"
    )
    panel = derive_panel(join_pairs(enriched_pairs, levels, bars)).where(
        F.isnotnull("rolling_corr")
    )
    with_scope = panel.withColumn(
        "scope", F.explode(F.lit(["sector", "market", "all"]))
    ).withColumns(
        {
            "market_id": F.when(F.col("scope") != "all", F.col("market_id")),
            "sector": F.when(F.col("scope") == "sector", F.col("sector")),
        }
    )
    group_keys = ["period", "scope", "market_id", "sector"]
    band_flags = {
        f"n_{band}": (correlation_band("rolling_corr") == band).cast("int")
        for band in CORRELATION_BANDS
    }
    return median_by_counting(
        with_scope, group_keys, "rolling_corr", band_flags
    ).select(
        *group_keys,
        F.col("n_rows").alias("n_pairs"),
        *band_flags,
        F.col("median").alias("median_corr"),
    )


def measure_breadth(
    catalog: DataFrame, instruments: DataFrame, levels: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the shares of rising symbols and series, and their median percent changes, per market and month."""
    changes_by_kind = {
        "symbols": bars.join(instruments, "symbol").withColumnRenamed(
            "px_return_pct", "move"
        ),
        "series": with_changes(levels)
        .join(catalog, "series_id")
        .withColumnRenamed("change_pct", "move"),
    }
    changes = union_with_label(
        {
            kind: df.select("market_id", "period", "move").dropna()
            for kind, df in changes_by_kind.items()
        },
        "kind",
    )
    rising_flags = {"n_rising": (round_half_even("move") > 0).cast("int")}
    summary = exact_median(
        materialize(changes, "market-moves"),
        ["market_id", "period", "kind"],
        "move",
        rising_flags,
    )

    def pivot_metric(kind: str, metric: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(metric)))

    return (
        summary.withColumn("rising", F.col("n_rising") / F.col("n_rows"))
        .groupBy("market_id", "period")
        .agg(
            pivot_metric("symbols", "n_rows").alias("n_symbols"),
            pivot_metric("series", "n_rows").alias("n_series"),
            pivot_metric("symbols", "rising").alias("symbols_rising"),
            pivot_metric("series", "rising").alias("series_rising"),
            pivot_metric("symbols", "median").alias("median_return_pct"),
            pivot_metric("series", "median").alias("median_change_pct"),
        )
        .dropna(subset=["n_symbols", "n_series"])
    )


@query
def headline_leaders(
    spark: SparkSession, data_dir: str, series_id: str = HEADLINE_SERIES
) -> DataFrame:
    """Return each month's top and bottom ten symbols by correlation with the headline indicator."""
    landing = LandingZone(spark, data_dir)
    return rank_symbols(
        build_levels_from_downloads(landing.indicators()),
        build_bars_from_downloads(landing.prices()),
        series_id,
    )


@query
def correlation_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs in each correlation band per month, by sector, by market and overall."""
    landing = LandingZone(spark, data_dir)
    levels = build_levels_from_downloads(landing.indicators())
    bars = build_bars_from_downloads(landing.prices())
    return count_bands(landing.pairs(), landing.read("instruments"), levels, bars)


@query
def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rising symbols and of rising indicator series per market and month."""
    landing = LandingZone(spark, data_dir)
    levels = build_levels_from_downloads(landing.indicators())
    bars = build_bars_from_downloads(landing.prices())
    return measure_breadth(
        landing.read("series_catalog"), landing.read("instruments"), levels, bars
    )
