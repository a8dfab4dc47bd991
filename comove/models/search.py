"""Approximate all-pairs search for indicators and symbols with highly correlated changes over three-year blocks.

Correlation is the cosine similarity of two centred histories. Cross-polytope locality-sensitive hashing (LSH; Andoni
et al., 2015) randomly rotates a history and hashes it to the nearest axis, ignoring sign, so correlated histories tend
to collide. Only histories in the same bucket are compared, about 5% of all pairs regardless of input size. Candidates
are verified exactly, so false negatives are possible but false positives are not.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import date_literal, months_apart
from comove.models.histories import unpack
from comove.operators.partitioning import repartition_by_size
from comove.operators.reshape import pack_histories, union_with_label, is_non_constant
from comove.operators.tiles import TILE_KEYS, assign_tiles
from comove.plans.bars import build_bars_from_downloads
from comove.plans.history import START_DATE
from comove.plans.indicators import build_levels_from_downloads, with_changes
from comove.sources.landing import LandingZone
from comove.workspace import materialize

BLOCK_MONTHS = 36
MATCH_CORRELATION = 0.8

# False negative rate for a match exactly at the threshold. The rate is much lower for stronger correlations.
MISS_RATE = 0.01

# Rotations per signature. Each one cuts comparisons by a factor of about 12 and triples the hash tables needed.
ROTATIONS = 2

# Buckets with more histories than this on either side are split into multiple tiles.
TILE_SIZE = 2048

# Histories are replicated per hash table. Replicas are only sorted, so their memory use is close to their size on disk.
_REPLICA_WEIGHT = 1 / 8

_SIMULATED_PAIRS = 20_000
_BUCKET_KEYS = ("block_start", "attempt", "signature")


def block_histories(monthly_df: DataFrame, key_col: str, change_col: str) -> DataFrame:
    """Pack monthly changes into one row per key and block, keeping only complete, non-constant blocks."""
    block_offset = F.pmod(
        months_apart("period", date_literal(START_DATE)), BLOCK_MONTHS
    )
    block_start = F.add_months("period", -block_offset).alias("block_start")
    changes_df = monthly_df.select(
        F.col(key_col).alias("name"),
        block_start,
        "period",
        F.col(change_col).alias("swing"),
    )
    packed_df = pack_histories(changes_df.dropna(), ["name", "block_start"], ["swing"])
    return packed_df.where(
        (F.col("n_months") == BLOCK_MONTHS) & is_non_constant("swing")
    ).select("block_start", "name", "swing")


def search_matches(
    levels_df: DataFrame,
    bars_df: DataFrame,
    threshold: float = MATCH_CORRELATION,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find series-symbol pairs in each block whose changes have an absolute correlation of at least ``threshold``."""
    histories_by_side = {
        "series": block_histories(with_changes(levels_df), "series_id", "change_pct"),
        "symbol": block_histories(bars_df, "symbol", "px_return_pct"),
    }
    n_hash_tables = estimate_required_signatures(threshold)

    @F.arrow_udf("array<bigint>")
    def compute_signatures(changes: pa.Array) -> pa.Array:
        hashes = signatures(_to_unit_vectors(changes), n_hash_tables)
        return pa.ListArray.from_arrays(
            np.arange(len(hashes) + 1, dtype=np.int32) * n_hash_tables, hashes.ravel()
        )

    histories_df = materialize(
        union_with_label(histories_by_side, "side").withColumn(
            "signatures", compute_signatures("swing")
        ),
        "block-histories",
    )
    hashed_df = histories_df.select(
        "*", F.posexplode("signatures").alias("attempt", "signature")
    ).drop("signatures")
    tiled_dfs = assign_tiles(
        *(hashed_df.where(F.col("side") == side) for side in histories_by_side),
        _BUCKET_KEYS,
        "name",
        "name",
        tile_size,
    )
    grouped_series, grouped_symbols = (
        _group_by_tile(df, n_hash_tables) for df in tiled_dfs
    )
    matches_df = grouped_series.cogroup(grouped_symbols).applyInArrow(
        lambda left, right: _find_matches_in_tile(left, right, threshold),
        "block_start date, series_id string, symbol string, swing_corr double",
    )
    return matches_df.groupBy("block_start", "series_id", "symbol").agg(
        F.max("swing_corr").alias("swing_corr")
    )


def _group_by_tile(df: DataFrame, n_hash_tables: int) -> GroupedData:
    # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
    group_keys = [*_BUCKET_KEYS, *TILE_KEYS]
    columns = [F.col(name).alias(name) for name in (*group_keys, "name", "swing")]
    return repartition_by_size(
        df.select(*columns), *group_keys, weight=n_hash_tables * _REPLICA_WEIGHT
    ).groupBy(*group_keys)


def _to_unit_vectors(changes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Centre and L2-normalize histories so that their dot product equals their correlation."""
    rows = unpack(changes)[0].reshape(-1, BLOCK_MONTHS)
    centred = rows - rows.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def estimate_required_signatures(threshold: float) -> int:
    """Estimate how many independent signatures keep the false negative rate within ``MISS_RATE``.

    The collision probability has no closed form, so it is simulated with random pairs exactly at the threshold.
    """
    bases, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((_SIMULATED_PAIRS, BLOCK_MONTHS, 2))
    )
    x = bases[:, :, 0]
    y = bases @ [threshold, math.sqrt(1 - threshold**2)]
    collision_prob = (
        np.mean(np.abs(x).argmax(axis=1) == np.abs(y).argmax(axis=1)) ** ROTATIONS
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob))
    )


def signatures(unit_vectors: np.ndarray, n_hash_tables: int) -> np.ndarray:
    """Return each vector's bucket in each hash table. Buckets depend only on the vector and are sign-invariant."""
    shape = (n_hash_tables, ROTATIONS, BLOCK_MONTHS, BLOCK_MONTHS)
    rotations, _ = np.linalg.qr(np.random.default_rng(1).standard_normal(shape))
    radix_weights = BLOCK_MONTHS ** np.arange(ROTATIONS)
    return np.column_stack(
        [
            radix_weights @ np.abs(unit_vectors @ table_rotations).argmax(axis=2)
            for table_rotations in rotations
        ]
    )


def _find_matches_in_tile(
    series: pa.Table, symbols: pa.Table, threshold: float
) -> pa.Table:
    correlation = (
        _to_unit_vectors(series["swing"]) @ _to_unit_vectors(symbols["swing"]).T
    )
    rows, columns = np.nonzero(np.abs(correlation) >= threshold)
    return pa.table(
        {
            "block_start": series["block_start"].take(rows),
            "series_id": series["name"].take(rows),
            "symbol": symbols["name"].take(columns),
            "swing_corr": correlation[rows, columns].clip(-1, 1),
        }
    )


@query
def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator-symbol pairs across markets with strongly correlated or anticorrelated changes over three years."""
    landing = LandingZone(spark, data_dir)
    return search_matches(
        build_levels_from_downloads(landing.indicators()),
        build_bars_from_downloads(landing.prices()),
    )
