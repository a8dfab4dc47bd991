"""Helpers for streaming landed files and processing them in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from comove.sources import schemas
from comove.sources.landing import LandingZone, missing_as_null, reader_options
from comove.workspace import released_stashes, make_work_path

REPLAY_BATCHES = 3

_ROWS_PER_CHUNK = 50_000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from a directory, replacing NaN and infinities with null."""
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return missing_as_null(
        spark.readStream.load(
            str(path), fmt, schema, **reader_options(fmt), **rate_limit
        )
    )


def follow(
    landing: LandingZone, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a stream. The table must be a directory of files."""
    path = landing.existing_path(table)
    return read_stream(
        landing.spark,
        path,
        schemas.LANDING_SCHEMAS[table],
        landing.fmt,
        files_per_batch,
    )


def replay(
    landing: LandingZone, table: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a landing table in roughly ``batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first repartitioned into the shared work directory.
    Each download stays within one file, but downloads arrive in no particular order.
    """
    spark, df = landing.spark, landing.read(table)
    path = landing.path(table)
    fmt = landing.fmt
    n_files = len(df.inputFiles())
    if n_files < batches:
        files_per_batch = min(
            df.count() // (batches * _ROWS_PER_CHUNK) + 1,
            spark.sparkContext.defaultParallelism,
        )
        download_key = [
            df.columns[0],
            *(name for name, dtype in df.dtypes if dtype == "timestamp_ntz"),
        ]
        path = make_work_path(spark, f"replay-{table}")
        fmt = "parquet"
        n_files = batches * files_per_batch
        df.repartition(n_files, *download_key).write.parquet(path)
    return read_stream(
        spark, path, schemas.LANDING_SCHEMAS[table], fmt, math.ceil(n_files / batches)
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_fn``, which must be idempotent.

    DataFrames materialized by ``batch_fn`` are released when it returns. Progress is checkpointed in
    ``<output>/_checkpoint``, so a restart resumes from the first unfinished batch. With a ``trigger_interval``
    such as ``"5 minutes"`` the query runs until stopped; without one, it processes the available data and stops.
    """

    @released_stashes()
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_fn(batch_df)

    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()
