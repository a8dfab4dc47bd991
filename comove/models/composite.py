"""One composite indicator per market: the first principal component of its series' monthly changes.

A market can have any number of series but a bounded number of months. PCA therefore runs in the month dimension, on a
summary with at most one row per month. No task loads a whole market into memory or compares series pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.statistics import z_score
from comove.models.histories import histories_to_matrix, unpack
from comove.operators.joins import SALT, HotKeys, salted_join
from comove.operators.partitioning import partition_by
from comove.operators.reshape import pack_histories
from comove.operators.windows import unbounded_window
from comove.plans.indicators import SERIES, build_levels_from_downloads, with_changes
from comove.sources.landing import LandingZone, check_setup
from comove.sources.table import publish
from comove.workspace import materialize, make_work_path

MIN_CHANGES = 24

# Large markets are aggregated in two stages: up to this many partial summaries, then a final merge.
MAX_PARTS = 256

# Added to weights that cancel exactly (e.g. two opposite series) to keep their sum non-negative.
_TIE_BREAK_EPSILON = 1e-12

_SUMMARY_SCHEMA = "market_id bigint, period array<date>, z array<double>"


def standardise_changes(catalog: DataFrame, levels: DataFrame) -> DataFrame:
    """Convert monthly changes to z-scores, excluding series with no market, too few changes or zero variance."""
    series_window = unbounded_window(SERIES)
    scored = (
        with_changes(levels)
        .where(F.isnotnull("change_pct"))
        .withColumns(
            {
                "z": z_score("change_pct", series_window),
                "n_changes": F.count("*").over(series_window),
            }
        )
    )
    eligible = scored.where(F.col("n_changes") >= MIN_CHANGES).join(
        catalog, "series_id"
    )
    return eligible.select("market_id", "series_id", "period", "z").dropna()


def compute_composites(scores: DataFrame, hot_markets: HotKeys) -> DataFrame:
    """Compute the ``composite`` per market and month, along with the market's ``explained_share``.

    ``energy`` is the composite's sum of squares. The composite's sign is chosen so that ``weight_sum`` is non-negative.
    """
    packed = hot_markets.scatter(
        pack_histories(scores, ["market_id", *SERIES], ["z"]), SERIES
    )
    parts = packed.select(
        "market_id", "period", "z", (F.col(SALT) % MAX_PARTS).alias("part")
    )
    summaries = (
        partition_by(parts, "market_id", "part")
        .groupBy("market_id", "part")
        .applyInArrow(_summarise, _SUMMARY_SCHEMA)
    )
    components = (
        partition_by(summaries, "market_id")
        .groupBy("market_id")
        .applyInArrow(_compute_first_component, _SUMMARY_SCHEMA)
    )
    composites = components.select(
        "market_id", F.inline(F.arrays_zip("period", F.col("z").alias("composite")))
    )
    totals = scores.groupBy("market_id", "period").agg(
        F.sum("z").alias("total"), F.sum(F.col("z") ** 2).alias("squares")
    )
    market_window = unbounded_window(["market_id"])
    sum_squares = F.sum(F.col("composite") ** 2).over(market_window)
    weight_sum = (
        F.sum(F.col("composite") * F.col("total")).over(market_window) / sum_squares
    )
    return composites.join(totals, ["market_id", "period"]).select(
        "market_id",
        "period",
        F.when(weight_sum < 0, -F.col("composite"))
        .otherwise(F.col("composite"))
        .alias("composite"),
        F.least(sum_squares / F.sum("squares").over(market_window), F.lit(1.0)).alias(
            "explained_share"
        ),
        sum_squares.alias("energy"),
        F.abs(weight_sum).alias("weight_sum"),
    )


def compute_series_weights(
    scores: DataFrame, composites: DataFrame, hot_markets: HotKeys
) -> DataFrame:
    """Compute each series' weight in its market's composite. The squared weights sum to one per market."""
    tie_break = F.when(
        F.max("weight_sum") < _TIE_BREAK_EPSILON, _TIE_BREAK_EPSILON
    ).otherwise(0.0)
    weights = (
        salted_join(scores, composites, hot_markets, SERIES, on=["period"])
        .groupBy("series_id", "market_id")
        .agg(
            (
                F.sum(F.col("z") * F.col("composite")) / F.max("energy") + tie_break
            ).alias("weight"),
            F.max("explained_share").alias("explained_share"),
        )
    )
    series_counts = scores.groupBy("market_id").agg(
        F.count_distinct("series_id").alias("n_series")
    )
    weight = (
        F.when(F.col("n_series") == 1, 1.0).otherwise(F.col("weight")).alias("weight")
    )
    with_counts = salted_join(weights, series_counts, hot_markets, SERIES)
    return with_counts.select(
        "series_id", "market_id", "n_series", weight, "explained_share"
    )


def _reduce_with_qr(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Reduce histories to at most one row per month using incremental QR, preserving the principal components."""
    months = np.empty(0, dtype="datetime64[D]")
    matrix = np.empty((0, 0))
    for batch in batches:
        all_months = np.union1d(months, unpack(batch["period"])[0])
        padded = np.zeros((len(matrix), len(all_months)))
        padded[:, np.searchsorted(all_months, months)] = matrix
        months = all_months
        matrix = np.vstack(
            [padded, np.nan_to_num(histories_to_matrix(batch, "z", all_months))]
        )
        if len(matrix) > len(months):
            matrix = np.linalg.qr(matrix, mode="r")
    return months, matrix


def _to_record_batch(
    market_id: pa.Scalar, months: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(matrix) + 1) * len(months), pa.int32())
    return pa.record_batch(
        {
            "market_id": pa.repeat(market_id, len(matrix)),
            "period": pa.ListArray.from_arrays(
                offsets, pa.array(np.tile(months, len(matrix)))
            ),
            "z": pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel())),
        }
    )


def _summarise(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _to_record_batch(key[0], *_reduce_with_qr(batches))


def _compute_first_component(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    months, matrix = _reduce_with_qr(batches)
    leading_eigenvector = np.linalg.eigh(matrix @ matrix.T).eigenvectors[:, -1:]
    yield _to_record_batch(key[0], months, leading_eigenvector.T @ matrix)


def run_composites(landing: LandingZone, output: str) -> DataFrame:
    """Publish each market's monthly composite to ``output`` and return the series weights."""
    check_setup(landing, output, "indicators", "series_catalog")
    catalog = landing.read("series_catalog")
    scores = materialize(
        standardise_changes(catalog, build_levels_from_downloads(landing.indicators())),
        "scores",
    )
    hot_markets = HotKeys(catalog, "market_id")
    composites = publish(
        compute_composites(scores, hot_markets), output, key=["market_id", "period"]
    )
    return compute_series_weights(scores, composites, hot_markets)


@query
def composite_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's weight in its market's first principal component."""
    return run_composites(
        LandingZone(spark, data_dir), make_work_path(spark, "composites")
    )
