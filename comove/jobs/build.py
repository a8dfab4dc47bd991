"""Build the panel from the landing tables and publish it."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.errors import SetupError
from comove.jobs.reports import PanelReport, build_panel_report
from comove.operators.downloads import filter_as_of
from comove.plans.history import get_latest_observations, get_latest_prices
from comove.plans.panel import (
    DEFAULT_PANEL_CONFIG,
    PanelConfig,
    build_panel,
    compare_series,
)
from comove.sources.landing import PANEL_INPUTS, LandingZone, check_setup
from comove.sources.panel_csv import write_panel
from comove.workspace import make_work_path

log = logging.getLogger(__name__)

# A ``pair_id`` from ``series_pairs``, or any ``(series_id, symbol)``, which needs no lookup and yields an unkeyed panel.
Pair = int | tuple[str, str]


def run_panel_build(
    landing: LandingZone,
    output: str,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
    pair: Pair | None = None,
) -> PanelReport:
    """Publish the panel as CSV, overwriting the previous one, and return a report on the output.

    If ``pair`` is given, only that pair's panel is built, and it is written as a single file.
    """
    check_setup(landing, output, *get_required_inputs(pair))
    report = build_panel_report(
        write_panel(
            build_panel_as_of(landing, None, rules, pair),
            output,
            single_file=pair is not None,
        )
    )
    log.info("%s", report)
    return report


def get_required_inputs(pair: Pair | None) -> tuple[str, ...]:
    return ("prices", "indicators") if isinstance(pair, tuple) else PANEL_INPUTS


def build_panel_as_of(
    landing: LandingZone,
    as_of: datetime | None,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
    pair: Pair | None = None,
) -> DataFrame:
    """Build the panel for one or all pairs from downloads up to ``as_of``, or from all downloads if it is None."""

    def apply_cutoff(downloads: DataFrame) -> DataFrame:
        return downloads if as_of is None else filter_as_of(downloads, as_of)

    if pair is None:
        return build_panel(
            landing.pairs(),
            apply_cutoff(landing.indicators()),
            apply_cutoff(landing.prices()),
            rules,
        )
    series_id, symbol = _resolve_pair(landing, pair) if isinstance(pair, int) else pair
    observations = get_latest_observations(
        apply_cutoff(landing.indicators([series_id])), rules.start
    )
    panel = compare_series(
        observations,
        get_latest_prices(apply_cutoff(landing.prices([symbol])), rules.start),
        rules=rules,
    )
    return (
        panel.select(F.lit(pair).cast("long").alias("pair_id"), "*")
        if isinstance(pair, int)
        else panel
    )


def _resolve_pair(landing: LandingZone, pair_id: int) -> tuple[str, str]:
    pair_row = landing.pairs().where(F.col("pair_id") == pair_id).first()
    if pair_row is None:
        raise SetupError(f"The table 'series_pairs' has no pair {pair_id}.")
    return pair_row.series_id, pair_row.symbol


@query
def panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back every pair's monthly panel of bars, returns, z-scores and rolling correlation."""
    return run_panel_build(
        LandingZone(spark, data_dir), make_work_path(spark, "panel")
    ).panel
