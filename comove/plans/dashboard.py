"""Dashboard views of a computed panel: three charts, four KPI cards and a table of recent rows.

Date ranges only filter stored, rounded rows. Measures are never recomputed, so a z-score in a short range is still
based on the full history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, month_label
from comove.functions.labels import format_metric
from comove.operators.joins import HotKeys, salted_join
from comove.operators.reshape import union_with_label
from comove.operators.selection import filter_period_range, latest, nth_latest
from comove.operators.windows import diff, ordered_window
from comove.plans.alignment import PAIR_KEYS
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone
from comove.sources.schemas import PANEL_MEASURES

MonthRange = tuple[DateLike | None, DateLike | None]

WHOLE_HISTORY: MonthRange = (None, None)
RECENT_ROWS = 20
REQUEST_KEYS = ("request_id",)


class Chart(NamedTuple):
    """Chart definition: its slider column in the request log, plotted measures and optional fixed axis limit."""

    slider: str
    traces: tuple[str, ...]
    axis_limit: float | None = None


CHARTS = {
    "zscore": Chart("z_range", ("indicator_z", "px_close_z")),
    "correlation": Chart("corr_range", ("rolling_corr",), axis_limit=1.0),
    "change": Chart("pct_range", ("px_return_pct", "indicator_change_pct")),
}

# Display format of each KPI card metric.
CARD_FORMATS = {
    "indicator": {"decimals": 1},
    "indicator_diff": {"decimals": 1, "suffix": " vs last month"},
    "px_close": {"decimals": 0, "thousands": True},
    "px_return_pct": {"decimals": 1, "suffix": "% this month"},
    "rolling_corr": {"decimals": 2},
    "indicator_change_pct": {"decimals": 1, "suffix": "%"},
    "change_diff": {"decimals": 1, "suffix": " vs last month"},
}


def chart_view(
    panel: DataFrame,
    chart: str,
    month_range: MonthRange = WHOLE_HISTORY,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Select the measures plotted by one of the ``CHARTS`` within ``month_range``."""
    return filter_period_range(panel, *month_range).select(
        *keys, "period", *CHARTS[chart].traces
    )


def views(
    panel: DataFrame,
    global_range: MonthRange | None = None,
    ranges: Mapping[str, MonthRange] | None = None,
    keys: Sequence[str] = PAIR_KEYS,
) -> dict[str, DataFrame]:
    """Return the view of every chart. If given, ``global_range`` overrides the per-chart ``ranges``."""
    ranges = ranges or {}
    return {
        chart: chart_view(
            panel, chart, global_range or ranges.get(chart, WHOLE_HISTORY), keys
        )
        for chart in CHARTS
    }


def recent_view(
    panel: DataFrame,
    month_range: MonthRange = WHOLE_HISTORY,
    n: int = RECENT_ROWS,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the latest ``n`` rows per pair within ``month_range``."""
    return latest(filter_period_range(panel, *month_range), n, keys=keys)


def latest_snapshot(panel: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the seven card metrics for each pair's latest month. Diffs use the previous row, regardless of gaps."""
    last_two = latest(panel, 2, keys=keys)
    with_diffs = diff(
        diff(last_two, "indicator", "indicator_diff", keys),
        "indicator_change_pct",
        "change_diff",
        keys,
    )
    return nth_latest(with_diffs, 1, keys=keys).select(*keys, "period", *CARD_FORMATS)


def format_snapshot(snapshot: DataFrame) -> DataFrame:
    """Add a formatted ``<metric>_label`` column for each card metric."""
    return snapshot.withColumns(
        {
            f"{name}_label": format_metric(name, **style)
            for name, style in CARD_FORMATS.items()
        }
    )


def effective_range(slider: str) -> Column:
    """Return the global range if ``sync_all`` is true, else the slider's range. Null (unset) counts as false."""
    return F.when(F.col("sync_all"), F.col("global_range")).otherwise(F.col(slider))


def is_within(label: Column, lower: Column, upper: Column) -> Column:
    """Check if a month label is within inclusive bounds. Bounds compare as text even if malformed; null is unbounded."""
    return (lower.isNull() | (label >= lower)) & (upper.isNull() | (label <= upper))


def months_in_range(
    requests: DataFrame,
    ranges: DataFrame,
    monthly_rows: DataFrame,
    how: str = "inner",
    where: Sequence[Column] = (),
) -> DataFrame:
    """Join the distinct ``ranges`` to their pair's ``monthly_rows`` from ``first_month`` to ``last_month``.

    Popular pairs account for a large share of ``requests``, so the join is salted to mitigate skew.
    """
    in_range = is_within(
        F.col("month_label"), F.col("first_month"), F.col("last_month")
    )
    labelled = monthly_rows.withColumn("month_label", month_label("period"))
    hot_keys = HotKeys(requests, "pair_id")
    return salted_join(
        ranges.distinct(),
        labelled,
        hot_keys,
        REQUEST_KEYS,
        where=[in_range, *where],
        how=how,
    )


def _join_chart_months(panel: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    chart_structs = [
        F.struct(
            F.lit(name).alias("chart"), effective_range(chart.slider).alias("range")
        )
        for name, chart in CHARTS.items()
    ]
    ranges = requests.select("request_id", "pair_id", F.inline(F.array(*chart_structs)))
    joined = months_in_range(
        requests, ranges.select("request_id", "pair_id", "chart", "range.*"), panel, how
    )

    def get_trace_value(index: int) -> Column:
        measures = {
            name: chart.traces[index]
            for name, chart in CHARTS.items()
            if index < len(chart.traces)
        }
        return F.coalesce(
            *(
                F.when(F.col("chart") == name, F.col(measure))
                for name, measure in measures.items()
            )
        )

    return joined.select(
        "request_id",
        "chart",
        "month_label",
        "pair_id",
        get_trace_value(0).alias("trace_1"),
        get_trace_value(1).alias("trace_2"),
    )


def get_request_charts(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Expand a request log to one row per request, chart and displayed month, with the chart's trace values."""
    return _join_chart_months(panel, requests, "inner")


def get_request_extents(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the month count, first and last month, and value axis bounds per request and chart."""
    axis_limit = F.coalesce(
        *(
            F.when(F.col("chart") == name, chart.axis_limit)
            for name, chart in CHARTS.items()
        )
    )
    return (
        _join_chart_months(panel, requests, "left")
        .groupBy("request_id", "chart")
        .agg(
            F.count("month_label").alias("n_months"),
            F.min("month_label").alias("first_month"),
            F.max("month_label").alias("last_month"),
            F.coalesce(-axis_limit, F.min(F.least("trace_1", "trace_2"))).alias(
                "axis_min"
            ),
            F.coalesce(axis_limit, F.max(F.greatest("trace_1", "trace_2"))).alias(
                "axis_max"
            ),
        )
    )


def get_request_recent_rows(
    panel: DataFrame, requests: DataFrame, n: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest ``n`` rows of each request's pair, within the global range if enabled, numbered oldest first.

    An in-range row is among the latest ``n`` if and only if the row ``n`` positions later is missing or out of range.
    Putting that predicate in the join condition avoids emitting the full history for every request.
    """
    ranges = requests.select(
        "request_id",
        "pair_id",
        F.when(F.col("sync_all"), F.col("global_range")).alias("range"),
    )
    with_lead = panel.withColumn(
        "_later", month_label(F.lead("period", n).over(ordered_window(PAIR_KEYS)))
    )
    is_recent = F.isnull("_later") | (F.col("_later") > F.col("last_month"))
    recent_rows = months_in_range(
        requests,
        ranges.select("request_id", "pair_id", "range.*"),
        with_lead,
        where=[is_recent],
    )
    row_no = F.row_number().over(ordered_window(REQUEST_KEYS)).alias("row_no")
    return recent_rows.select(
        "request_id", "month_label", "pair_id", row_no, *PANEL_MEASURES
    )


@query
def dashboard_opening_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's three default full-history charts, with one row per chart, month and trace."""
    charts = views(build_panel_from_landing(LandingZone(spark, data_dir)))
    points = {
        name: view.unpivot([*PAIR_KEYS, "period"], None, "trace", "value")
        for name, view in charts.items()
    }
    return union_with_label(points, "chart")
