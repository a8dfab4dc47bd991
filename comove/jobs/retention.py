"""Compact the raw feeds while keeping recent refreshes reproducible.

Overlapping downloads make up most of a feed. The retention *cutoff* is the oldest refresh that must stay
reproducible. A row can be dropped if a later download for the same date had arrived by the cutoff, since no
refresh from then on can have used it.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.errors import SetupError
from comove.functions.calendar import clock_literal
from comove.operators.downloads import FETCHED_AT, get_latest_records
from comove.operators.reshape import union_with_label
from comove.sources.landing import LandingZone, check_setup
from comove.workspace import Folder, make_work_path

RETAINED_REFRESHES = 4

_NAME_COLUMNS = {"prices": "symbol", "indicators": "series_id"}
_PASSTHROUGH_TABLES = ("series_pairs", "refresh_runs")


def get_retained_downloads(
    downloads: DataFrame, name_column: str, cutoff: datetime
) -> DataFrame:
    """Return the latest download per name and date as of ``cutoff``, plus all later downloads, deduplicated.

    Uses a single aggregation with a map-side combine.
    """
    post_cutoff_fetch_time = F.when(
        F.col(FETCHED_AT) > clock_literal(cutoff), F.col(FETCHED_AT)
    )
    return get_latest_records(
        downloads.withColumn("_later", post_cutoff_fetch_time),
        [name_column, "ts", "_later"],
    ).drop("_later")


def count_savings(
    downloads: DataFrame, retained: DataFrame, name_column: str
) -> DataFrame:
    """Count the total, duplicate, expired and retained rows for each value of ``name_column``."""
    download_counts = downloads.groupBy(name_column, "ts", FETCHED_AT).count()
    before = download_counts.groupBy(name_column).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    after = retained.groupBy(name_column).agg(
        F.count("*").alias("n_kept"), F.min(FETCHED_AT).alias("oldest_kept_at")
    )
    return before.join(after, name_column).select(
        F.col(name_column).alias("name"),
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        (F.col("n_distinct") - F.col("n_kept")).alias("n_expired"),
        "n_kept",
        "oldest_kept_at",
    )


def run_retention(
    landing: LandingZone, output: str, retained_refreshes: int = RETAINED_REFRESHES
) -> DataFrame:
    """Write a compacted landing zone to ``output`` without modifying the input, and return the row savings.

    Each table is written atomically. A rerun keeps existing tables, and raises ``SetupError`` if their contents
    differ from what it would write.
    """
    check_setup(landing, output, *_NAME_COLUMNS, "refresh_runs")
    if retained_refreshes < 1:
        raise SetupError("At least the last refresh must stay reproducible.")
    cutoff = min(landing.last_refreshes(retained_refreshes), default=datetime.min)
    compacted = LandingZone(landing.spark, output)
    savings = {}
    for feed, name_column in _NAME_COLUMNS.items():
        downloads = landing.read_as_landed(feed)
        _write_table_if_absent(
            get_retained_downloads(downloads, name_column, cutoff), compacted, feed
        )
        savings[feed] = count_savings(downloads, compacted.read(feed), name_column)
    for table in _PASSTHROUGH_TABLES:
        if Folder(landing.spark, landing.path(table)).exists():
            _write_table_if_absent(landing.read(table), compacted, table)
    return union_with_label(savings, "feed")


def _write_table_if_absent(df: DataFrame, target: LandingZone, table: str) -> None:
    folder = Folder(target.spark, target.folder)
    final_name = f"{table}.{target.fmt}"
    if folder.holds(final_name):
        if _compute_checksum(df) != _compute_checksum(target.read_as_landed(table)):
            raise SetupError(
                f"{target.path(table)} holds other rows; choose a new output folder."
            )
        return
    staging_name = f"_{table}-{uuid.uuid4().hex[:8]}"
    try:
        df.sortWithinPartitions(*df.columns[:2]).write.parquet(
            f"{folder.path}/{staging_name}"
        )
        folder.rename(staging_name, final_name)
    finally:
        folder.child(staging_name).remove()


def _compute_checksum(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())


@query
def download_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and superseded raw rows per name that can be dropped, keeping four refreshes reproducible."""
    return run_retention(
        LandingZone(spark, data_dir), make_work_path(spark, "retained")
    )
