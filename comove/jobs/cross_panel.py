"""Publish a panel comparing every indicator with every symbol in the same market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.catalog import query
from comove.plans.bars import build_bars_from_downloads
from comove.plans.indicators import build_levels_from_downloads
from comove.plans.markets import cross_panel
from comove.sources.landing import LandingZone, check_setup
from comove.sources.table import publish
from comove.workspace import make_work_path


def run_cross_panel(landing: LandingZone, output: str) -> DataFrame:
    """Publish the cross panel partitioned by market, so single-market reads benefit from partition pruning."""
    check_setup(
        landing, output, "prices", "indicators", "instruments", "series_catalog"
    )
    levels = build_levels_from_downloads(landing.indicators())
    bars = build_bars_from_downloads(landing.prices())
    panel = cross_panel(
        landing.read("series_catalog"), landing.read("instruments"), levels, bars
    )
    return publish(
        panel, output, key=["series_id", "symbol", "period"], folders=["market_id"]
    )


@query
def market_cross_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every indicator to every symbol in the same market by month, without using the pairs table."""
    return run_cross_panel(
        LandingZone(spark, data_dir), make_work_path(spark, "cross-panel")
    )
