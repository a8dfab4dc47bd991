"""Load raw downloads into typed tables. Malformed records are quarantined and never fail the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.catalog import query
from comove.operators.partitioning import partition_by
from comove.operators.reshape import union_all
from comove.operators.selection import filter_since
from comove.plans.bars import build_bars
from comove.plans.indicators import build_monthly_levels
from comove.plans.panel import DEFAULT_PANEL_CONFIG, PanelConfig, assemble_panel
from comove.sources.feeds import FEEDS, INDICATOR_FEED, PRICE_FEED, Feed
from comove.sources.landing import LandingZone, check_setup
from comove.sources.panel_csv import write_panel
from comove.sources.rejects import quarantine_table
from comove.workspace import cached, make_work_path


def load_downloads(feed: Feed, downloads: DataFrame, output: str) -> DataFrame:
    """Merge downloads into ``<output>/<feed name>`` and ``<output>/quarantine``, and return the typed table.

    Stored rows are only replaced by newer ones, so reloads are idempotent and late downloads never overwrite newer data.
    Only the stored months affected by the downloads are read.
    """
    spark = downloads.sparkSession
    table = feed.typed_table(spark, f"{output}/{feed.name}")
    with cached(feed.parse(downloads)) as parsed:
        quarantine_table(spark, f"{output}/quarantine").around(downloads).insert_new(
            feed.rejected(parsed)
        )
        table.around(parsed).upsert_newer(
            feed.accepted(parsed), order=["fetched_at", feed.download_id]
        )
    return table.read()


def run_ingest(landing: LandingZone, output: str, feed: Feed) -> DataFrame:
    """Load all of a feed's downloads from the landing zone."""
    check_setup(landing, output, feed.landed_as)
    return load_downloads(feed, landing.read(feed.landed_as), output)


def run_quarantine(landing: LandingZone, output: str) -> DataFrame:
    """Validate both feeds' downloads without loading them, and return the updated ``<output>/quarantine`` table."""
    check_setup(landing, output, *(feed.landed_as for feed in FEEDS))
    quarantine = quarantine_table(landing.spark, f"{output}/quarantine")
    fetch_times = union_all(
        landing.read(feed.landed_as).select("fetched_at") for feed in FEEDS
    )
    rejected = union_all(
        feed.rejected(feed.parse(landing.read(feed.landed_as))) for feed in FEEDS
    )
    quarantine.around(fetch_times).insert_new(rejected)
    return quarantine.read()


def run_panel_from_downloads(
    landing: LandingZone, output: str, rules: PanelConfig = DEFAULT_PANEL_CONFIG
) -> DataFrame:
    """Load both feeds, build the panel from the typed tables, publish it to ``<output>/panel`` and return it."""
    check_setup(landing, output, "series_pairs", *(feed.landed_as for feed in FEEDS))

    def load_history(feed: Feed) -> DataFrame:
        typed_df = load_downloads(feed, landing.read(feed.landed_as), output)
        return partition_by(filter_since(typed_df, "ts", rules.start), feed.key)

    levels = build_monthly_levels(load_history(INDICATOR_FEED))
    bars = build_bars(load_history(PRICE_FEED), fill=rules.fill)
    return write_panel(
        assemble_panel(landing.pairs(), levels, bars, rules), f"{output}/panel"
    )


@query
def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw price files with two-level headers into a typed table with one row per symbol and day."""
    return run_ingest(
        LandingZone(spark, data_dir), make_work_path(spark, "ingest"), PRICE_FEED
    )


@query
def ingest_indicator_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON responses into a typed table with one row per series and date, preserving missing values."""
    return run_ingest(
        LandingZone(spark, data_dir), make_work_path(spark, "ingest"), INDICATOR_FEED
    )


@query
def download_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records rejected by either loader, with their location and reason, so they can be refetched."""
    return run_quarantine(
        LandingZone(spark, data_dir), make_work_path(spark, "ingest")
    ).drop("raw_text")


@query
def panel_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw downloads to the published panel, without existing typed tables."""
    return run_panel_from_downloads(
        LandingZone(spark, data_dir), make_work_path(spark, "ingest")
    )
