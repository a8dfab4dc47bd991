"""Scheduled refresh: ingest new and revised downloads, and republish only if a published value changes.

The panel cannot be appended to, because each new month shifts the mean used in all of a pair's z-scores.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.jobs.build import Pair, get_required_inputs, build_panel_as_of
from comove.operators.changes import count_changes
from comove.plans.alignment import PAIR_KEYS
from comove.plans.panel import DEFAULT_PANEL_CONFIG, PanelConfig
from comove.plans.refreshes import whole_panels
from comove.sources.landing import LandingZone, check_setup
from comove.sources.panel_csv import PanelTable, panel_keys, write_panel
from comove.sources.table import Version
from comove.workspace import cached, materialize, make_work_path

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Per-pair change summary of a refresh, and the version it published, if any."""

    changes: DataFrame
    published: Version | None


def compare_panels(
    published_panel: DataFrame, new_panel: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return each pair's ``status`` (new, removed, changed or unchanged) and the underlying row counts."""
    counts = count_changes(published_panel, new_panel, keys).where(
        F.greatest("rows_before", "rows_after") > 0
    )
    status = (
        F.when(F.col("rows_before") == 0, "new")
        .when(F.col("rows_after") == 0, "removed")
        .when(F.greatest("rows_added", "rows_changed", "rows_removed") > 0, "changed")
        .otherwise("unchanged")
    )
    return counts.select(*keys, status.alias("status"), *counts.columns[len(keys) :])


def run_refresh(
    landing: LandingZone,
    output: str,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
    as_of: datetime | None = None,
    pair: Pair | None = None,
    built: DataFrame | None = None,
) -> RefreshResult:
    """Compare the panel published at ``output`` with a newly built one, and replace it only if they differ.

    ``pair`` restricts the run to one pair, as in the build job. If the new panel was already built along with
    others, pass it as ``built`` to avoid merging the feeds again.
    """
    check_setup(landing, output, *get_required_inputs(pair))
    with cached(
        build_panel_as_of(landing, as_of, rules, pair) if built is None else built
    ) as new_panel:
        table = PanelTable(
            landing.spark, output, panel_keys(new_panel), single_file=pair is not None
        )
        table.finish_publication()
        changes = materialize(
            compare_panels(table.read(), new_panel, table.key),
            "panel-changes",
            is_result=True,
        )
        if changes.where(F.col("status") != "unchanged").isEmpty():
            log.info("No published value changed; the panel stays as it is.")
            return RefreshResult(changes, None)
        table.replace(new_panel)
    version = table.live_versions()[-1]
    log.info("Published version %d of the panel.", version.number)
    return RefreshResult(changes, version)


@query
def panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel as of the last refresh, refresh it, and return the changes per pair."""
    landing = LandingZone(spark, data_dir)
    output = make_work_path(spark, "panel")
    with whole_panels(landing, [landing.last_refresh(), None]) as (
        previous_panel,
        new_panel,
    ):
        write_panel(previous_panel, output)
        return run_refresh(landing, output, built=new_panel).changes.drop(
            "rows_removed"
        )
