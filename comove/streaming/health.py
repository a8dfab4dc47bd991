"""Daily delivery metrics for the price and indicator feeds.

Duplicates can arrive arbitrarily late, so deduplication has to track every row. To avoid unbounded streaming state,
a table stores one bit per row: a 64-bit bitmap per download and 64-day bucket. Setting a bit is idempotent, and each
batch reads back only the fetch dates that it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.plans.history import union_feeds
from comove.sources.landing import LandingZone
from comove.sources.table import Table
from comove.streaming.batches import for_each_batch, replay
from comove.workspace import make_work_path

BACKFILL_DAYS = 90

_BITMAP_KEY = ["fetch_day", "feed", "name", "fetched_at", "stretch"]
_BITMAP_COLUMNS = ("rows", "missing", "backfill")
_DELIVERIES_SCHEMA = (
    "fetch_day date, feed string, name string, fetched_at timestamp_ntz, stretch int, "
    "rows bigint, missing bigint, backfill bigint, first_ts date, last_ts date"
)
_COUNTS_SCHEMA = "feed string, fetch_day date, n_rows bigint, n_missing bigint, n_backfill bigint, first_ts date, last_ts date"


def _build_date_range_aggs() -> list[Column]:
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy(*_BITMAP_KEY).agg(
        *(F.bit_or(name).alias(name) for name in _BITMAP_COLUMNS),
        *_build_date_range_aggs(),
    )


def build_delivery_bitmaps(feeds_df: DataFrame) -> DataFrame:
    """Aggregate feed records into bitmaps of delivered, null-valued and backfilled rows."""
    epoch_day = F.unix_date("ts")
    fetch_day = F.to_date("fetched_at")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, 64)
    )
    delivery_cols = {
        "fetch_day": fetch_day,
        "stretch": F.shiftright(epoch_day, 6),
        "rows": bit_mask,
        "missing": F.when(F.isnull("value"), bit_mask).otherwise(0),
        "backfill": F.when(
            F.datediff(fetch_day, "ts") > BACKFILL_DAYS, bit_mask
        ).otherwise(0),
        "first_ts": F.col("ts"),
        "last_ts": F.col("ts"),
    }
    return _merge_bitmaps(feeds_df.withColumns(delivery_cols))


def count_deliveries(bitmaps_df: DataFrame) -> DataFrame:
    """Count distinct rows per feed and fetch date from bitmaps that may overlap."""
    count_aggs = [
        F.sum(F.bit_count(name)).alias(f"n_{name}") for name in _BITMAP_COLUMNS
    ]
    return (
        _merge_bitmaps(bitmaps_df)
        .groupBy("feed", "fetch_day")
        .agg(*count_aggs, *_build_date_range_aggs())
    )


def health_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/counts", _COUNTS_SCHEMA, key=["feed", "fetch_day"])


def start_feed_health_stream(
    indicators_df: DataFrame,
    prices_df: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :func:`health_table` from the indicator and price streams."""
    spark = prices_df.sparkSession
    deliveries = Table(spark, f"{output}/deliveries", _DELIVERIES_SCHEMA)
    counts = health_table(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        written_df = deliveries.upsert(build_delivery_bitmaps(batch_df))
        # Distinct dates are few enough to collect, and a literal IN filter lets the scan skip all other dates.
        if affected_days := written_df.agg(F.collect_set("fetch_day")).first()[0]:
            date_literals = ", ".join(f"DATE '{day}'" for day in affected_days)
            counts.upsert(
                count_deliveries(
                    deliveries.read().where(f"fetch_day IN ({date_literals})")
                )
            )

    return for_each_batch(
        union_feeds(prices_df, indicators_df), process_batch, output, trigger_interval
    )


@query
def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per feed of delivered rows, missing values and backfilled rows (over 90 days old)."""
    landing = LandingZone(spark, data_dir)
    output = make_work_path(spark, "feed-health")
    start_feed_health_stream(
        replay(landing, "indicators"), replay(landing, "prices"), output
    ).awaitTermination()
    return health_table(spark, output).read()
