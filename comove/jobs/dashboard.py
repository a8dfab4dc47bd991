"""Serve dashboard requests from the published panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.plans.dashboard import (
    WHOLE_HISTORY,
    MonthRange,
    get_request_charts,
    get_request_recent_rows,
    format_snapshot,
    latest_snapshot,
    recent_view,
    views,
)
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import PAIR_KEY_DDL, read_panel, write_panel
from comove.sources.table import publish
from comove.workspace import make_work_path


class Dashboard:
    """Dashboard views over a published panel, with or without a ``pair_id``. Create one instance per panel version."""

    def __init__(
        self, spark: SparkSession, panel_path: str, keys: Sequence[str] | None = None
    ):
        self.panel = read_panel(spark, panel_path, keys)
        self.keys = self.panel.columns[: self.panel.columns.index("period")]

    def cards(self) -> DataFrame:
        return format_snapshot(latest_snapshot(self.panel, self.keys))

    def page(
        self,
        global_range: MonthRange | None = None,
        chart_ranges: Mapping[str, MonthRange] | None = None,
    ) -> dict[str, DataFrame]:
        """Return the cards, the three charts and the table for one selection of month ranges."""
        table = recent_view(self.panel, global_range or WHOLE_HISTORY, keys=self.keys)
        return {
            "card": self.cards(),
            **views(self.panel, global_range, chart_ranges, self.keys),
            "table": table,
        }

    def charts(self, requests: DataFrame) -> DataFrame:
        return get_request_charts(*self._by_pair(requests)).drop(*self._stand_in())

    def recent_rows(self, requests: DataFrame) -> DataFrame:
        return get_request_recent_rows(*self._by_pair(requests)).drop(*self._stand_in())

    def _stand_in(self) -> dict:
        """Return a placeholder join key if the panel is unkeyed, so that it matches requests for any pair."""
        return {} if self.keys else {"pair_id": F.lit(0).cast("bigint")}

    def _by_pair(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self.panel.withColumns(self._stand_in()), requests.withColumns(
            self._stand_in()
        )


def run_dashboard(
    panel_path: str, requests: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Publish the tables ``cards``, ``charts`` and ``recent_rows`` under ``output``, and return them."""
    dashboard = Dashboard(requests.sparkSession, panel_path)
    tables = {
        "cards": (dashboard.cards(), dashboard.keys),
        "charts": (dashboard.charts(requests), ["request_id", "chart", "month_label"]),
        "recent_rows": (dashboard.recent_rows(requests), ["request_id", "month_label"]),
    }
    return {
        name: publish(df, f"{output}/{name}", key) for name, (df, key) in tables.items()
    }


def run_dashboard_page(
    dashboard: Dashboard,
    output: str,
    global_range: MonthRange | None = None,
    chart_ranges: Mapping[str, MonthRange] | None = None,
) -> dict[str, DataFrame]:
    """Publish each component of :meth:`Dashboard.page` as a table under ``output``, and return them."""
    components = dashboard.page(global_range, chart_ranges)
    return {
        name: publish(df, f"{output}/{name}", [*dashboard.keys, "period"])
        for name, df in components.items()
    }


def _build_panel_and_dashboard(landing: LandingZone) -> Dashboard:
    path = make_work_path(landing.spark, "panel")
    write_panel(build_panel_from_landing(landing), path)
    return Dashboard(landing.spark, path, PAIR_KEY_DDL)


@query
def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three charts' data for each dashboard request, filtered by the global or per-chart range."""
    landing = LandingZone(spark, data_dir)
    return _build_panel_and_dashboard(landing).charts(landing.read("view_requests"))


@query
def dashboard_metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four metric cards for each pair's latest month, as numeric values and display text."""
    return _build_panel_and_dashboard(LandingZone(spark, data_dir)).cards()


@query
def dashboard_recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 panel rows for each dashboard request, within the global range if it is enabled."""
    landing = LandingZone(spark, data_dir)
    return _build_panel_and_dashboard(landing).recent_rows(
        landing.read("view_requests")
    )
