"""Price store holding the latest record per symbol and date, merged from overlapping downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.functions.calendar import DateLike
from comove.operators.joins import prefilter_by_date_range
from comove.operators.partitioning import tasks_for
from comove.operators.selection import filter_since
from comove.sources import schemas
from comove.sources.dated_table import DatedTable
from comove.sources.landing import LandingZone, filter_by_names
from comove.sources.schemas import QUOTE_FIELDS
from comove.streaming.batches import for_each_batch, replay
from comove.workspace import make_work_path

_DAY_KEY = ["symbol", "ts"]
_DOWNLOAD_COLUMNS = [*QUOTE_FIELDS, "fetched_at"]


class PriceStore:
    """Stores the latest download per symbol and date, with the earliest fetch time in ``first_fetched_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = DatedTable(
            spark,
            path,
            f"{schemas.PRICES_SCHEMA}, first_fetched_at timestamp_ntz",
            key=_DAY_KEY,
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the keys for which ``batch`` has a later or an earlier download than any seen so far.

        The merge is idempotent and independent of batch order. Only the stored months that overlap the batch are
        read. A single shuffle, range-partitioned by date, serves both the aggregation and the write.
        """
        table = self.table.around(batch)
        stored = prefilter_by_date_range(
            table.read_all_written(), batch, ["symbol"], F.col("ts")
        )
        incoming = batch.select(
            *_DAY_KEY, *_DOWNLOAD_COLUMNS, F.col("fetched_at").alias("first_fetched_at")
        )
        combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
            incoming.withColumn("is_stored", F.lit(False))
        )

        # A superseded row's fetch time range lies within its replacement's, so it cannot affect the result.
        def fetch_time_range(condition: Column) -> Column:
            first, last = (
                F.when(condition, F.col(name))
                for name in ("first_fetched_at", "fetched_at")
            )
            return F.array(F.min(first), F.max(last))

        merged = (
            combined.repartitionByRange(tasks_for(combined), "ts", "symbol")
            .groupBy(*_DAY_KEY)
            .agg(
                *(
                    F.max_by(name, "fetched_at").alias(name)
                    for name in _DOWNLOAD_COLUMNS
                ),
                F.min("first_fetched_at").alias("first_fetched_at"),
                (
                    F.bool_or("is_stored")
                    & (
                        fetch_time_range(F.col("is_stored"))
                        == fetch_time_range(F.lit(True))
                    )
                ).alias("stays"),
            )
        )
        table.upsert_ranges(merged.where("NOT stays"))

    def follow(
        self, prices: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge a stream of downloads in micro-batches, resuming from the last checkpoint."""
        return for_each_batch(prices, self.merge, self.path, trigger_interval)

    def read(
        self, symbols: Sequence[str] | None = None, start: DateLike | None = None
    ) -> DataFrame:
        """Read the stored prices, optionally filtered by symbol and an inclusive start date."""
        return filter_since(
            filter_by_names(self.table.read(), "symbol", symbols), "ts", start
        )


@query
def price_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all price downloads in micro-batches and return the latest record per symbol and date."""
    store = PriceStore(spark, make_work_path(spark, "price-store"))
    store.follow(replay(LandingZone(spark, data_dir), "prices")).awaitTermination()
    return store.read()
