"""Incremental refresh of the published panel from price and indicator streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.operators.reshape import union_all
from comove.operators.selection import filter_since
from comove.plans.alignment import PAIR_KEYS
from comove.plans.panel import DEFAULT_PANEL_CONFIG, PanelConfig
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import PanelTable
from comove.streaming.batches import for_each_batch, replay
from comove.streaming.months import MonthStore
from comove.workspace import materialize, make_work_path


def affected_pairs(pairs_df: DataFrame, updated_keys: Sequence[DataFrame]) -> DataFrame:
    """Return the pairs whose ``series_id`` or ``symbol`` appears in any DataFrame in ``updated_keys``."""
    matched_df = union_all(
        pairs_df.join(keys_df, keys_df.columns, "left_semi") for keys_df in updated_keys
    )
    return materialize(
        matched_df.distinct().select(*pairs_df.columns), "affected-pairs"
    )


def start_panel_stream(
    pairs_df: DataFrame,
    indicators_df: DataFrame,
    prices_df: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    rules: PanelConfig = DEFAULT_PANEL_CONFIG,
) -> StreamingQuery:
    """Start a query that republishes the pairs affected by each batch to ``<output>/panel``.

    The streams advance independently but feed one query, so the panel has a single writer. Monthly rows are kept in
    ``<output>/months`` however late the other feed is. Only affected pairs are recomputed and compared, but any
    change rewrites the entire CSV, because plain CSV readers cannot merge deltas.
    """
    spark = pairs_df.sparkSession
    month_store = MonthStore(spark, output)
    panel = PanelTable(spark, f"{output}/panel")

    def process_batch(batch_df: DataFrame) -> None:
        affected_df = affected_pairs(pairs_df, month_store.merge(batch_df))
        panel.offer(
            month_store.panel_of(affected_df, rules), affected_df.select(*PAIR_KEYS)
        )

    quotes_df = month_store.quotes_of_prices(prices_df).unionByName(
        month_store.quotes_of_indicators(indicators_df)
    )
    return for_each_batch(
        filter_since(quotes_df, "ts", rules.start),
        process_batch,
        output,
        trigger_interval,
    )


@query
def stream_panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process prices and indicator releases as two independent streams and return the published panel."""
    landing = LandingZone(spark, data_dir)
    output = make_work_path(spark, "live-panel")
    start_panel_stream(
        landing.pairs(),
        replay(landing, "indicators"),
        replay(landing, "prices"),
        output,
    ).awaitTermination()
    return PanelTable(spark, f"{output}/panel").read()
