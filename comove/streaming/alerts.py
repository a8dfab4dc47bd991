"""Alerts for the months in which a pair's correlation crosses a band threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.functions.labels import correlation_band
from comove.operators.selection import build_pushdown_filter, filter_since
from comove.operators.windows import ordered_window
from comove.plans.alignment import PAIR_KEYS
from comove.plans.history import get_latest_prices
from comove.plans.panel import DEFAULT_PANEL_CONFIG, PanelConfig
from comove.sources.landing import LandingZone
from comove.sources.table import Table
from comove.streaming.batches import for_each_batch, replay
from comove.streaming.months import MonthStore
from comove.streaming.panel import affected_pairs
from comove.workspace import make_work_path

_ALERT_KEY = ["pair_id", "period"]
_DETAIL_COLUMNS = ["band", "previous_band", "previous_period", "rolling_corr"]
_ALERTS_SCHEMA = (
    "pair_id bigint, period date, band string, previous_band string, previous_period date, rolling_corr double, "
    "is_withdrawn boolean"
)


def detect_band_crossings(panel_df: DataFrame) -> DataFrame:
    """Return the months whose band differs from that of the pair's previous month with a non-null correlation."""
    bands_df = panel_df.where(F.isnotnull("rolling_corr")).withColumn(
        "band", correlation_band("rolling_corr")
    )
    lag_cols = {
        f"previous_{name}": F.lag(name).over(ordered_window(PAIR_KEYS))
        for name in ("band", "period")
    }
    return (
        bands_df.withColumns(lag_cols)
        .where(F.col("band") != F.col("previous_band"))
        .select(*_ALERT_KEY, *_DETAIL_COLUMNS)
    )


def alerts_table(spark: SparkSession, output: str) -> Table:
    """Return the table of all alerts ever raised.

    Alerts invalidated by a revision are soft-deleted with ``is_withdrawn`` so that recipients can be notified.
    """
    return Table(spark, f"{output}/alerts", _ALERTS_SCHEMA, key=_ALERT_KEY)


def filter_active_alerts(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.where(~F.col("is_withdrawn")).drop("is_withdrawn")


def _diff_alerts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the alerts to insert, update or withdraw to turn ``old_df`` into ``new_df``."""
    joined_df = old_df.select(
        *_ALERT_KEY, F.struct(*_DETAIL_COLUMNS).alias("old")
    ).join(
        new_df.select(*_ALERT_KEY, F.struct(*_DETAIL_COLUMNS).alias("new")),
        _ALERT_KEY,
        "full",
    )
    changed_df = joined_df.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "details", F.coalesce("new", "old")
    )
    return changed_df.select(
        *_ALERT_KEY, "details.*", F.isnull("new").alias("is_withdrawn")
    )


def start_band_alerts_stream(
    pairs_df: DataFrame,
    indicators_df: DataFrame,
    prices_df: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> StreamingQuery:
    """Start a query that updates :func:`alerts_table` from the ``indicators_df`` stream. ``prices_df`` is static."""
    month_store = MonthStore(pairs_df.sparkSession, output)
    alerts = alerts_table(pairs_df.sparkSession, output)
    if not month_store.table.live_versions():
        month_store.upsert(
            month_store.quotes_of_prices(get_latest_prices(prices_df, rules.start))
        )

    def process_batch(batch_df: DataFrame) -> None:
        updated_series_df, _ = month_store.merge(batch_df)
        affected_df = affected_pairs(pairs_df, [updated_series_df])
        crossings_df = detect_band_crossings(month_store.panel_of(affected_df, rules))
        existing_df = alerts.lookup(
            affected_df.select("pair_id"), build_pushdown_filter(affected_df, "pair_id")
        )
        alerts.upsert(_diff_alerts(filter_active_alerts(existing_df), crossings_df))

    quotes_df = month_store.quotes_of_indicators(
        filter_since(indicators_df, "ts", rules.start)
    )
    return for_each_batch(quotes_df, process_batch, output, trigger_interval)


@query
def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all indicator releases and return the band-crossing alerts that remain active."""
    landing = LandingZone(spark, data_dir)
    output = make_work_path(spark, "alerts")
    start_band_alerts_stream(
        landing.pairs(), replay(landing, "indicators"), landing.prices(), output
    ).awaitTermination()
    return filter_active_alerts(alerts_table(spark, output).read())
