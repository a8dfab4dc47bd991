"""Exploratory job that builds the panel and profiles each pipeline stage."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import date_literal
from comove.jobs.reports import format_table
from comove.operators.profiling import Stage, digest, sample_head_and_tail, profile
from comove.plans.bars import fill_bars_and_add_returns, roll_up
from comove.plans.history import get_latest_observations, get_latest_prices
from comove.plans.indicators import build_monthly_levels
from comove.plans.panel import (
    PREVIEW_ROWS,
    DEFAULT_PANEL_CONFIG,
    PanelConfig,
    assemble_panel,
)
from comove.sources.landing import PANEL_INPUTS, LandingZone, check_setup
from comove.sources.panel_csv import write_panel
from comove.sources.schemas import BAR_MEASURES, PANEL_MEASURES, QUOTE_FIELDS
from comove.workspace import cached, make_work_path

log = logging.getLogger(__name__)

# Profile prices back to this date to show how much history the start date excludes.
INSPECT_PRICES_FROM = date(1950, 1, 1)


def run_exploration(
    landing: LandingZone, output: str, rules: PanelConfig = DEFAULT_PANEL_CONFIG
) -> DataFrame:
    """Publish the panel, log the first and last rows of each stage, and return the profile of all stages.

    Each feed is scanned once and no daily rows are persisted: the monthly rollup includes a summary of them.
    """
    check_setup(landing, output, *PANEL_INPUTS)
    start_filter = (
        F.lit(True) if rules.start is None else F.col("ts") >= date_literal(rules.start)
    )
    observations = get_latest_observations(landing.indicators(), None).withColumn(
        "is_cut", start_filter
    )
    daily_prices = get_latest_prices(landing.prices(), None).withColumn(
        "is_cut", start_filter
    )
    levels = build_monthly_levels(
        observations,
        ["series_id", "is_cut"],
        {"days": digest(observations, "ts", ["value"])},
    )
    monthly_bars = roll_up(
        daily_prices,
        ["symbol", "is_cut"],
        extra={"days": digest(daily_prices, "ts", QUOTE_FIELDS)},
    )

    with cached(levels), cached(
        fill_bars_and_add_returns(monthly_bars, ["symbol", "is_cut"], fill=rules.fill)
    ) as bars:
        join_inputs = (
            df.where("is_cut").drop("is_cut", "days") for df in (levels, bars)
        )
        panel = write_panel(
            assemble_panel(landing.pairs(), *join_inputs, rules), output
        )
        in_panel_range = F.col("is_cut")
        in_profile_range = F.col("period") >= date_literal(INSPECT_PRICES_FROM)
        stages = {
            "indicators_all": Stage(
                levels, "series_id", "ts", ["value"], digest="days"
            ),
            "indicators_cut": Stage(
                levels, "series_id", "ts", ["value"], in_panel_range, "days"
            ),
            "prices_all": Stage(
                bars, "symbol", "ts", QUOTE_FIELDS, in_profile_range, "days"
            ),
            "prices_cut": Stage(
                bars, "symbol", "ts", QUOTE_FIELDS, in_panel_range, "days"
            ),
            "bars": Stage(bars, "symbol", "period", BAR_MEASURES, in_panel_range),
            # The panel only adds columns to the join result and rounds values, so it has the same rows and nulls.
            "joined": Stage(panel, "pair_id", "period", ["indicator", *BAR_MEASURES]),
            "panel": Stage(panel, "pair_id", "period", PANEL_MEASURES),
        }
        profile_table = profile(stages).toArrow()
        date_ranges = {
            row["stage"]: (row["first_date"], row["last_date"])
            for row in profile_table.to_pylist()
        }
        log.info("%s", format_head_and_tail(stages, date_ranges))
    return landing.spark.createDataFrame(profile_table)


def format_head_and_tail(
    stages: Mapping[str, Stage],
    date_ranges: Mapping[str, tuple[date, date]],
    n: int = PREVIEW_ROWS,
) -> str:
    """Format up to ``n`` rows from each stage's first and last dates as text tables."""
    rows = sorted(
        sample_head_and_tail(stages, date_ranges, n).collect(),
        key=lambda row: row.place,
    )
    sections = []
    for name, stage in stages.items():
        for boundary in ("first", "last"):
            table_rows = [
                (row.date, row.name, *row.cells)
                for row in rows
                if (row.stage, row.end) == (name, boundary)
            ]
            sections.append(
                f"{name}, {boundary} rows\n{format_table([stage.ts, stage.key, *stage.measures], table_rows)}"
            )
    return "\n\n".join(sections)


@query
def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, date range and missing values of every stage from the inputs to the published panel."""
    return run_exploration(LandingZone(spark, data_dir), make_work_path(spark, "panel"))
