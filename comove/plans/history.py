"""Price and indicator histories, deduplicated to the latest download of each record."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike
from comove.operators.downloads import get_latest_records
from comove.operators.partitioning import repartition_by_size
from comove.operators.profiling import null_counts
from comove.operators.reshape import union_with_label
from comove.operators.selection import as_series, filter_since, top_n_per_ordering
from comove.sources.landing import LandingZone
from comove.sources.schemas import OBSERVATIONS_WEIGHT
from comove.sources.wide_prices import flatten_prices, read_wide_prices

# Default start date for comparisons: the headline indicator has no missing months from this date on.
START_DATE = date(1978, 1, 1)

HEAD_TAIL_ROWS = 10


def get_latest_prices(
    prices: DataFrame, start: DateLike | None = START_DATE
) -> DataFrame:
    """Return the latest record per symbol and day from ``start`` on, partitioned by symbol.

    Deduplication shuffles by symbol and day, which avoids skew from frequently downloaded symbols.
    The repartition by symbol comes afterwards, when each symbol has at most one row per day.
    """
    return repartition_by_size(
        get_latest_records(filter_since(prices, "ts", start), ["symbol", "ts"]),
        "symbol",
    )


def get_latest_observations(
    indicators: DataFrame, start: DateLike | None = START_DATE
) -> DataFrame:
    """Return the latest record per series and date from ``start`` on, partitioned by series. Withdrawn values are null."""
    observations = get_latest_records(
        filter_since(indicators, "ts", start), ["series_id", "ts"]
    )
    return repartition_by_size(observations, "series_id", weight=OBSERVATIONS_WEIGHT)


def union_feeds(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Union both feeds into one schema: ``feed``, ``name``, ``ts``, ``value`` (close for prices) and ``fetched_at``."""
    feeds = {
        "prices": (prices, "symbol", "close"),
        "indicators": (indicators, "series_id", "value"),
    }
    return union_with_label(
        {
            feed: df.select(
                F.col(name_col).alias("name"),
                "ts",
                F.col(value_col).alias("value"),
                "fetched_at",
            )
            for feed, (df, name_col, value_col) in feeds.items()
        },
        "feed",
    )


def get_history_head_and_tail(
    prices: DataFrame, indicators: DataFrame, n: int = HEAD_TAIL_ROWS
) -> DataFrame:
    """Return the first ('head') and last ('tail') ``n`` deduplicated rows per feed and name, ranked from each end."""
    latest_records = get_latest_records(
        union_feeds(prices, indicators), ["feed", "name", "ts"]
    )
    orderings = {"head": [F.asc("ts")], "tail": [F.desc("ts")]}
    ranked = top_n_per_ordering(
        repartition_by_size(latest_records, "feed", "name"),
        n,
        orderings,
        ["feed", "name"],
        label="edge",
    )
    return ranked.select("feed", "name", "edge", "place", "ts", "value")


@query
def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily prices since the start date, keeping the latest download of each day."""
    return get_latest_records(
        filter_since(LandingZone(spark, data_dir).prices(), "ts", START_DATE),
        ["symbol", "ts"],
    )


@query
def indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's full time series, including nulls, keeping the latest download of each date."""
    observations = get_latest_records(
        LandingZone(spark, data_dir).indicators(), ["series_id", "ts"]
    )
    return as_series(observations, "ts", "value", "indicator", keys=["series_id"])


@query
def price_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each OHLCV column of each symbol's daily prices since the start date."""
    daily_prices = get_latest_records(
        filter_since(LandingZone(spark, data_dir).prices(), "ts", START_DATE),
        ["symbol", "ts"],
    )
    return null_counts(daily_prices.drop("ts", "fetched_at"), keys=["symbol"])


@query
def history_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten observations of each symbol and series, to assess its usable history."""
    landing = LandingZone(spark, data_dir)
    return get_history_head_and_tail(landing.prices(), landing.indicators())


@query
def flatten_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot multi-symbol downloads to long format, with one row per download, day and traded symbol."""
    dedup_keys = ["ts", "fetched_at"]
    return flatten_prices(
        read_wide_prices(LandingZone(spark, data_dir)).dropDuplicates(dedup_keys),
        dedup_keys,
    )
