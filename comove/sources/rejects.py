"""Quarantine table where both loaders store rejected records for inspection and re-fetching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.sources.dated_table import DatedTable

QUARANTINE_SCHEMA = "feed string, download_id bigint, item_no int, reason string, fetched_at timestamp_ntz, raw_text string"


def body_rejection_reason(body: Column) -> Column:
    """Return the reason code for rejecting an entire download."""
    return F.when(body.isNull() | (body == ""), "empty_body").otherwise("bad_body")


def build_quarantine_rows(parsed_df: DataFrame, feed: str, id_col: str) -> DataFrame:
    """Build quarantine rows from parsed downloads, deduplicating repeated deliveries."""
    rejected_df = parsed_df.where(F.isnotnull("reason")).withColumns(
        {"feed": F.lit(feed), "download_id": F.col(id_col)}
    )
    return rejected_df.select(
        "feed", "download_id", "item_no", "reason", "fetched_at", "raw_text"
    ).distinct()


def quarantine_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(
        spark, path, QUARANTINE_SCHEMA, ["feed", "download_id", "item_no"], "fetched_at"
    )
