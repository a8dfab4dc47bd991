"""Streaming job that answers dashboard requests from the published panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.operators.selection import build_pushdown_filter
from comove.plans.alignment import PAIR_KEYS
from comove.plans.dashboard import get_request_extents
from comove.plans.panel import build_panel_from_landing
from comove.sources.dated_table import DatedTable
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import PanelTable, write_panel
from comove.sources.table import Table
from comove.streaming.batches import for_each_batch, replay
from comove.workspace import materialize, make_work_path

_ANSWERS_SCHEMA = (
    "request_id bigint, chart string, n_months bigint, first_month string, last_month string, "
    "axis_min double, axis_max double, requested_at timestamp_ntz"
)


class PanelCache:
    """Parquet cache of the published panel, sorted by pair and refreshed once per version."""

    def __init__(self, spark: SparkSession, panel_path: str):
        self._published = PanelTable(spark, panel_path)
        self._copy = Table(
            spark,
            make_work_path(spark, "loaded-panel"),
            self._published.schema,
            PAIR_KEYS,
        )
        self._copied_from = None

    def rows_of(self, pairs: DataFrame) -> DataFrame:
        if (versions := self._published.live_versions()) != self._copied_from:
            self._copy.replace(self._published.read_published())
            self._copied_from = versions
        return self._copy.lookup(pairs, build_pushdown_filter(pairs, "pair_id"))


def answers_table(spark: SparkSession, output: str) -> DatedTable:
    return DatedTable(
        spark,
        output,
        _ANSWERS_SCHEMA,
        ["request_id", "chart"],
        "requested_at",
        by_day=True,
    )


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return answers_table(spark, output).read().drop("requested_at")


def start_answers_stream(
    panel_path: str,
    requests: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes each request's answers to :func:`answers_table` exactly once.

    Each micro-batch reads the currently published panel, filtered to the requested pairs.
    A duplicate request has the same timestamp as the original, so deduplication only scans the batch's date partitions.
    """
    spark = requests.sparkSession
    panel_cache = PanelCache(spark, panel_path)
    target_table = answers_table(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        pruned_table = target_table.around(batch_df)
        new_requests = materialize(
            batch_df.distinct().join(
                pruned_table.read_all_written(), "request_id", "left_anti"
            ),
            "new-requests",
        )
        extents = get_request_extents(
            panel_cache.rows_of(new_requests.select("pair_id").distinct()), new_requests
        )
        pruned_table.upsert(
            extents.join(
                new_requests.select("request_id", "requested_at"), "request_id"
            )
        )

    return for_each_batch(requests, process_batch, output, trigger_interval)


@query
def stream_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's extent and axis range for every request in the dashboard request stream."""
    landing = LandingZone(spark, data_dir)
    panel_path = make_work_path(spark, "panel")
    output = make_work_path(spark, "answers")
    write_panel(build_panel_from_landing(landing), panel_path)
    start_answers_stream(
        panel_path, replay(landing, "view_requests"), output
    ).awaitTermination()
    return read_answers(spark, output)
