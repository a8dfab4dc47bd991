"""Boards with the latest metrics per symbol or series, updated from raw downloads as they land.

Each board row also stores the full records for its key's two latest dates. Later batches only need to be merged
with those records, so the jobs need no other state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.functions.numeric import percent_change
from comove.operators.downloads import get_latest_records
from comove.operators.selection import top_n
from comove.sources.feeds import INDICATOR_FEED, PRICE_FEED, Feed
from comove.sources.landing import LandingZone
from comove.sources.rejects import quarantine_table
from comove.sources.table import Table
from comove.streaming.batches import for_each_batch, replay
from comove.workspace import cached, make_work_path


@dataclass(frozen=True)
class Board:
    """Latest metrics for one feed. ``figures`` builds the metric columns from a key's latest and previous records."""

    feed: Feed
    figures: Callable[[Column, Column], dict[str, Column]]

    def keep(
        self, downloads_df: DataFrame, output: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting ``<output>/board`` from a stream of raw downloads; rejects go to ``<output>/quarantine``."""
        spark, feed = downloads_df.sparkSession, self.feed
        board = self._table(spark, output)
        quarantine = quarantine_table(spark, f"{output}/quarantine")

        def process_batch(batch_df: DataFrame) -> None:
            with cached(feed.parse(batch_df)) as parsed_df:
                quarantine.insert_new(feed.rejected(parsed_df))
                incoming_df = feed.accepted(parsed_df)
                existing_df = board.lookup(
                    incoming_df.select(feed.key).distinct()
                ).select(F.inline("recent"))
                daily_df = get_latest_records(
                    incoming_df.unionByName(existing_df),
                    [feed.key, "ts"],
                    tiebreak=[feed.download_id],
                )
                board.upsert(self._rows(daily_df))

        return for_each_batch(downloads_df, process_batch, output, trigger_interval)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return self._table(spark, output).read().drop("recent")

    def _rows(self, daily_df: DataFrame) -> DataFrame:
        key_col = self.feed.key
        record = F.struct(
            "ts", *(column for column in daily_df.columns if column != "ts")
        )
        recent_records = F.sort_array(F.collect_list(record), asc=False).alias("recent")
        recent_df = (
            top_n(daily_df, 2, [F.desc("ts")], [key_col])
            .groupBy(key_col)
            .agg(recent_records)
        )
        return recent_df.withColumns(
            self.figures(F.get("recent", 0), F.get("recent", 1))
        )

    def _table(self, spark: SparkSession, output: str) -> Table:
        schema = self._rows(spark.createDataFrame([], self.feed.typed_schema)).schema
        return Table(spark, f"{output}/board", schema, key=[self.feed.key])


def _build_quote_metrics(latest: Column, previous: Column) -> dict[str, Column]:
    return {
        **{name: latest[name] for name in ("ts", "close", "volume", "file_id")},
        "previous_ts": previous["ts"],
        "previous_close": previous["close"],
        "move_pct": percent_change(latest["close"], previous["close"]),
    }


def _build_card_metrics(latest: Column, previous: Column) -> dict[str, Column]:
    return {
        "ts": latest["ts"],
        "value": latest["value"],
        "previous_ts": previous["ts"],
        "previous_value": previous["value"],
        "diff": latest["value"] - previous["value"],
        "change_pct": percent_change(latest["value"], previous["value"]),
    }


QUOTE_BOARD = Board(PRICE_FEED, _build_quote_metrics)
INDICATOR_CARDS = Board(INDICATOR_FEED, _build_card_metrics)


def _backfill(board: Board, landing: LandingZone) -> DataFrame:
    output = make_work_path(landing.spark, "board")
    board.keep(replay(landing, board.feed.landed_as), output).awaitTermination()
    return board.read(landing.spark, output)


@query
def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw price files and return each symbol's latest close and daily change."""
    return _backfill(QUOTE_BOARD, LandingZone(spark, data_dir))


@query
def stream_indicator_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw responses from the statistics service and return each indicator's latest value and change."""
    return _backfill(INDICATOR_CARDS, LandingZone(spark, data_dir))
