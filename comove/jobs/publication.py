"""Publish successive panels to a fixed path, creating a new version only when the data changes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import month_label
from comove.operators.reshape import union_all
from comove.plans.refreshes import whole_panels
from comove.sources.landing import PANEL_INPUTS, LandingZone, check_setup
from comove.sources.panel_csv import PanelTable
from comove.sources.schemas import PANEL_MEASURES
from comove.workspace import make_work_path

RETAINED_VERSIONS = 2


def run_publication(
    landing: LandingZone,
    output: str,
    as_of_times: Iterable[datetime | None] = (None,),
    retained_versions: int = RETAINED_VERSIONS,
) -> DataFrame:
    """Publish the panel as of each timestamp in order, skipping unchanged panels, and return the retained versions.

    A timestamp of None includes all downloads.
    """
    check_setup(landing, output, *PANEL_INPUTS)
    table = PanelTable(landing.spark, output, kept=retained_versions)
    with whole_panels(landing, list(as_of_times)) as panels:
        for panel in panels:
            table.offer(panel)
    return read_retained_panels(table)


def read_retained_panels(table: PanelTable) -> DataFrame:
    """Return the rows of every retained version, with ``version_no`` and an ``is_current`` flag."""
    panels = {
        version.number: table.read_version(version.number)
        for version in table.kept_versions()
    }
    panels = panels or {0: table.read()}
    all_versions = union_all(
        panel.withColumn("version_no", F.lit(version_no))
        for version_no, panel in panels.items()
    )
    is_current = (F.col("version_no") == max(panels)).alias("is_current")
    return all_versions.select(
        "version_no",
        "pair_id",
        month_label("period").alias("month_label"),
        is_current,
        *PANEL_MEASURES,
    )


@query
def panel_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panels of the last two refreshes, then the current panel twice, and return the retained versions."""
    landing = LandingZone(spark, data_dir)
    return run_publication(
        landing,
        make_work_path(spark, "panel"),
        [*landing.last_refreshes(2), None, None],
    )
