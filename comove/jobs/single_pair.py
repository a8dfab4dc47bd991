"""End-to-end run for one indicator and one symbol, from panel build to dashboard, via a CSV without a pair key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import month_label
from comove.jobs.build import build_panel_as_of
from comove.jobs.dashboard import Dashboard
from comove.jobs.refresh import run_refresh
from comove.operators.reshape import union_with_label
from comove.plans.markets import HEADLINE_SERIES
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import CURRENT, SINGLE_FILE, write_panel
from comove.workspace import make_work_path

HEADLINE_PAIR = (HEADLINE_SERIES, "ZQ600")


def get_page_metrics(page: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot a pair's dashboard to one row per ``section``, ``item`` and month, with ``value`` and optional ``label``."""

    def unpivot_metrics(section_df: DataFrame) -> DataFrame:
        entries = []
        for item in (name for name, dtype in section_df.dtypes if dtype == "double"):
            label = (
                F.col(f"{item}_label")
                if f"{item}_label" in section_df.columns
                else F.lit(None).cast("string")
            )
            entries.append(
                F.struct(
                    F.lit(item).alias("item"),
                    F.col(item).alias("value"),
                    label.alias("label"),
                )
            )
        unpivoted = section_df.select(
            month_label("period").alias("month_label"), F.inline(F.array(*entries))
        )
        return unpivoted.select("item", "month_label", "value", "label")

    return union_with_label(
        {section: unpivot_metrics(section_df) for section, section_df in page.items()},
        "section",
    )


@query
def single_pair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the headline pair's panel as of the last refresh, refresh twice, and return the outcomes and dashboard."""
    landing = LandingZone(spark, data_dir)
    output = make_work_path(spark, "single-pair")
    write_panel(
        build_panel_as_of(landing, landing.last_refresh(), pair=HEADLINE_PAIR), output
    )
    outcomes = []
    for run_label in ("first", "second"):
        refresh = run_refresh(landing, output, pair=HEADLINE_PAIR)
        outcomes.append(
            (
                "refresh",
                run_label,
                None,
                None,
                "published" if refresh.published else "skipped",
            )
        )
    metrics = get_page_metrics(
        Dashboard(spark, f"{output}/{CURRENT}/{SINGLE_FILE}").page()
    )
    return spark.createDataFrame(outcomes, metrics.schema.toNullable()).unionByName(
        metrics
    )
