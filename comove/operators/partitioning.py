"""Partitioning helpers that co-locate the rows of each series and bound task size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Compressed columnar data expands about 50x in a task's hash tables and sort buffers.
TASK_INPUT_BYTES = 4 << 20
LARGE_INPUT_BYTES = 8 << 20

# It expands about 10x when a scan task buffers all of its rows for a shuffle to many partitions.
SCAN_INPUT_BYTES = 16 << 20

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_MAX_TASKS = 1 << 15
_UNKNOWN_BYTES = 1 << 56
_TASK_WAVES_THRESHOLD = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition once by ``keys``, so that later aggregations and windows within a key need no shuffle.

    Use this only when the rows per key are bounded, for example by the calendar after downloads are deduplicated.

    Time series processing is expensive per byte, so adaptive query execution (AQE), which sizes partitions by
    bytes, would coalesce it into fewer tasks than there are cores. A partition count near the number of cores is
    therefore pinned. A much larger count is meant to be coalesced and is left to AQE.
    """
    spark = df.sparkSession
    n_partitions = shuffle_partitions(spark)
    if n_partitions <= _TASK_WAVES_THRESHOLD * spark.sparkContext.defaultParallelism:
        return df.repartition(n_partitions, *keys)
    return df.repartition(*keys)


def input_bytes(df: DataFrame) -> int:
    """Return the stored size of the tables that ``df`` reads, skipping unknown sizes. Does not trigger a job."""
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(tables.apply(i).stats().sizeInBytes()) for i in range(tables.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_large(df: DataFrame) -> bool:
    return input_bytes(df) > LARGE_INPUT_BYTES


def tasks_for(df: DataFrame, weight: float = 1) -> int:
    """Return the task count for a fixed input size per task, rounded up to a multiple of the core count.

    ``weight`` is the factor by which the data has grown or shrunk since it was read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(input_bytes(df) * weight / TASK_INPUT_BYTES / cores)
    return min(max(waves, 1) * cores, _MAX_TASKS)


def repartition_by_size(df: DataFrame, *keys: str, weight: float = 1) -> DataFrame:
    """Like :func:`partition_by`, but scale the partition count with the input size to bound task size."""
    return (
        df.repartition(tasks_for(df, weight), *keys)
        if is_large(df)
        else partition_by(df, *keys)
    )


def bounded_scan(
    spark: SparkSession, load: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files with ``load``, scaling the number of scan tasks with the table size to bound task size.

    Spark splits files using the config of the session that loaded them and has no per-read option for this. A
    large table is therefore loaded in a copy of the session, which leaves the caller's config unchanged.
    """
    df = load(spark.read)
    n_tasks = min(math.ceil(input_bytes(df) / SCAN_INPUT_BYTES), _MAX_TASKS)
    if n_tasks <= int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(_MIN_SCAN_PARTITIONS_KEY, n_tasks)
    # Rebind to the caller's session: a union uses its first input's session, and the empty input is optimised away.
    return spark.range(0).to(df.schema).limit(0).unionByName(load(scan_session.read))
