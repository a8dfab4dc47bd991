"""Larger inputs increase the task count rather than the task size, without changing the results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comove.catalog import get_all_queries
from comove.operators import partitioning
from comove.operators.reshape import union_all
from comove.sources import schemas
from comove.sources.landing import LandingZone
from tests.support import make_arrow_table, assert_same_rows, month

# Partition keys, by query, of the shuffles whose downstream tasks buffer their rows in memory.
HEAVY_SHUFFLES = {
    "frozen_quotes": ["symbol, ts", "symbol"],
    "approx_correlated_pairs": [
        "block_start, attempt, signature, tile_row, tile_column"
    ],
    "monthly_bars": ["symbol, _month", "symbol"],
    "monthly_indicators": ["series_id, ts", "series_id"],
    "market_breadth": ["market_id, period, kind"],
    "price_history": ["symbol, ts"],
    "measure_correlations": ["symbol, _month", "pair_id"],
    "approx_daily_move_quantiles": ["symbol, ts", "symbol"],
}


@pytest.mark.parametrize("name", HEAVY_SHUFFLES)
def test_shuffle_partitions_scale_with_input_size(
    spark, awkward_dir, monkeypatch, capsys, name
):
    query = get_all_queries()[name]
    expected = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr(partitioning, "LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "tasks_for", lambda df, weight: 13)
    result_df = query(spark, awkward_dir)
    result_df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    for keys in HEAVY_SHUFFLES[name]:
        assert f"hashpartitioning({keys}, 13), REPARTITION_BY_NUM" in plan
    assert_same_rows(result_df, expected)


def test_task_count_scales_linearly_with_input_size(spark, awkward, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    base_df = spark.read.parquet(awkward.path("prices"))
    monkeypatch.setattr(
        partitioning, "TASK_INPUT_BYTES", partitioning.input_bytes(base_df)
    )
    scaled_df = union_all([base_df] * 10)
    assert [
        partitioning.tasks_for(df, weight=cores) for df in (base_df, scaled_df)
    ] == [cores, 10 * cores]


def land_symbols(spark, folder, n_symbols):
    """Write one prices file with a row group per symbol; return a landing zone whose session can split small files."""
    rows = [
        (
            f"S{symbol_index}",
            month(i, 1977),
            1,
            2,
            1,
            1 + symbol_index + i * day / 7,
            i,
            f"2024-01-0{day}",
        )
        for symbol_index in range(n_symbols)
        for i in range(50)
        for day in (1, 2)
    ]
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schemas.PRICES_SCHEMA, rows),
        folder / "prices.parquet",
        row_group_size=100,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return LandingZone(session, str(folder))


def test_scan_task_size_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "SCAN_INPUT_BYTES", 8_000, raising=False)
    cores = spark.sparkContext.defaultParallelism
    max_partition_sizes = []
    for n_symbols in (8 * cores, 40 * cores):
        prices_df = land_symbols(spark, tmp_path / str(n_symbols), n_symbols).prices()
        partition_sizes = [
            row["count"]
            for row in prices_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 100 * n_symbols
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_smaller_scan_splits_preserve_rows_session_and_pushed_filters(
    spark, tmp_path, monkeypatch, capsys
):
    query = get_all_queries()["price_history"]
    landing = land_symbols(spark, tmp_path, 8 * spark.sparkContext.defaultParallelism)
    expected = query(landing.spark, landing.folder).toArrow()
    original_conf = landing.spark.conf.getAll
    monkeypatch.setattr(partitioning, "SCAN_INPUT_BYTES", 8_000)
    result_df = query(landing.spark, landing.folder)
    assert_same_rows(result_df, expected)
    assert result_df.sparkSession is landing.spark
    assert landing.spark.conf.getAll == original_conf
    result_df.select("close").explain()
    plan = capsys.readouterr().out
    assert "Union" not in plan
    assert "GreaterThanOrEqual(ts,1978-01-01)" in plan
    assert "struct<symbol:string,ts:date,close:double,fetched_at:timestamp_ntz>" in plan
