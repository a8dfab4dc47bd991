"""Skew-handling operators match their naive equivalents and distribute the work for hot keys."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from comove.operators.components import connected_components
from comove.operators.downloads import (
    filter_as_of,
    get_latest_records,
    build_month_versions,
    find_value_changes,
    with_previous_download,
)
from comove.operators.joins import SALT, HotKeys, salted_join
from comove.operators.medians import exact_median, median_by_counting
from comove.operators.tiles import TILE_KEYS, assign_tiles
from comove.sources import schemas
from tests.support import assert_same_rows, frame, month, collect_sorted_rows


@pytest.fixture(scope="module")
def downloads():
    """Return repeated downloads of two observations, sometimes several per day."""
    rng = random.Random(1)
    fetch_times = [
        datetime(2024, 1, 1) + timedelta(hours=hour)
        for hour in range(600)
        if rng.random() < 0.1
    ]
    return [
        ("A", month(i), rng.choice([1.0, 1.0, 2.0, None]), time)
        for i in range(2)
        for time in fetch_times
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 900 rows with one hot key and 300 rows spread over other keys, including null."""
    keys = ["hot"] * 900 + [None, *(f"cold{i}" for i in range(99))] * 3
    return frame(spark, "id bigint, name string", enumerate(keys))


def test_get_latest_records_keeps_entire_latest_row(spark):
    rows = [
        ("A", month(0), value, f"2024-01-0{day}")
        for day, value in [(1, 1.0), (3, None), (3, None), (2, 2.0)]
    ]
    latest_df = get_latest_records(
        frame(spark, schemas.INDICATORS_SCHEMA, rows), ["series_id", "ts"]
    )
    assert collect_sorted_rows(latest_df) == [
        ("A", "2020-01-01", None, "2024-01-03 00:00:00")
    ]


def test_with_previous_download_crosses_day_boundaries(spark, downloads):
    duplicated_df = frame(spark, schemas.INDICATORS_SCHEMA, downloads * 2)
    result_df = with_previous_download(
        duplicated_df, ["series_id", "ts"], "value", "before"
    )
    expected = [
        prev[2] if prev[1] == row[1] else None
        for prev, row in pairwise([(None,) * 4, *downloads])
    ]
    assert [row[-1] for row in collect_sorted_rows(result_df)] == expected


def test_find_value_changes_returns_first_row_of_each_run(spark, downloads):
    result_df = find_value_changes(
        frame(spark, schemas.INDICATORS_SCHEMA, downloads * 2),
        ["series_id", "ts"],
        "value",
    )
    run_starts = [next(run) for _, run in groupby(downloads, key=lambda row: row[:3])]
    assert_same_rows(
        result_df.select("series_id", "ts", "value", "fetched_at"),
        frame(spark, schemas.INDICATORS_SCHEMA, run_starts),
    )


def test_month_versions_match_as_of_query_for_each_snapshot(spark, downloads):
    df = frame(spark, schemas.INDICATORS_SCHEMA, downloads)
    snapshot_times = [
        datetime.min,
        downloads[3][3],
        downloads[3][3],
        datetime(2024, 1, 20),
        datetime.max,
    ]
    versions_df = build_month_versions(df, "series_id", snapshot_times)
    for snapshot, as_of in enumerate(snapshot_times):
        expected_df = get_latest_records(filter_as_of(df, as_of), ["series_id", "ts"])
        effective_df = versions_df.where(
            (F.col("snapshot") <= snapshot) & (F.col("until") > snapshot)
        )
        assert_same_rows(
            effective_df.select("series_id", "ts", "value"),
            expected_df.drop("fetched_at"),
        )


def test_day_is_replicated_only_to_snapshots_that_change_its_month(spark):
    snapshot_times = [datetime(2024, 1, day) for day in range(1, 9)]
    days = ["2020-01-01", "2020-02-01", "2020-02-02"]
    rows = [
        ("S", day, float(day == days[2] and as_of.day > 5), as_of)
        for day in days
        for as_of in snapshot_times
    ]
    assert collect_sorted_rows(
        build_month_versions(
            frame(spark, schemas.INDICATORS_SCHEMA, rows), "series_id", snapshot_times
        ),
        "ts",
        "snapshot",
    ) == [
        (days[0], 0),
        *((day, snapshot) for day in days[1:] for snapshot in (0, 5)),
    ]


def test_only_hot_keys_are_salted_and_replicated(skewed):
    hot_keys = HotKeys(skewed, "name")
    bucket_sizes = Counter(
        collect_sorted_rows(hot_keys.scatter(skewed, ["id"]), "name", SALT)
    )
    replica_counts = Counter(
        collect_sorted_rows(
            hot_keys.replicate(skewed.select("name").distinct()), "name"
        )
    )
    assert max(bucket_sizes.values()) < 60
    assert replica_counts.pop(("hot",)) == 30
    assert set(replica_counts.values()) == {1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    history_df = frame(
        spark, "name string, step int", product(["hot", "cold1", None], [1, 2])
    )
    salted_df = salted_join(
        skewed, history_df, HotKeys(skewed, "name"), ["id"], how=how
    )
    assert_same_rows(salted_df, skewed.join(history_df, "name", how))


def test_tiled_join_produces_each_pair_in_group_exactly_once(spark):
    left_df = frame(spark, "a int, market int", enumerate([1] * 60 + [2, 3, None]))
    right_df = frame(spark, "b int, market int", enumerate([1] * 45 + [2, 2, 4, None]))
    tiled_left_df, tiled_right_df = assign_tiles(
        left_df, right_df, ["market"], "a", "b", size=10
    )
    joined_df = tiled_left_df.join(tiled_right_df, ["market", *TILE_KEYS])
    assert collect_sorted_rows(joined_df, "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "market"), "a", "b"
    )
    assert (
        max(Counter(collect_sorted_rows(joined_df, "market", *TILE_KEYS)).values())
        < 300
    )


@pytest.mark.parametrize("large_group_rows", [1, 50, 10**9])
def test_median_is_exact_regardless_of_large_group_threshold(spark, large_group_rows):
    rng = random.Random(2)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(60_000)],
        "odd": [rng.expovariate(1) for _ in range(30_001)],
        "tied": [float(rng.randrange(2)) for _ in range(1000)],
        "split": [-1e9] * 500 + [3.0] * 500,
        "two": [1.0, 2.0],
        None: [5.0],
    }
    df = frame(
        spark,
        "name string, x double",
        [(name, x) for name in groups for x in groups[name]],
    ).repartition(5)
    result_df = exact_median(
        df, ["name"], "x", {"n_up": (F.col("x") > 0).cast("int")}, large_group_rows
    )
    assert {
        name: stats
        for name, *stats in collect_sorted_rows(
            result_df, "name", "median", "n_rows", "n_up"
        )
    } == {
        name: [statistics.median(values), len(values), sum(x > 0 for x in values)]
        for name, values in groups.items()
    }


def test_median_by_counting_weights_values_by_frequency(spark):
    df = frame(spark, "x double", [(1,), (1,), (1,), (2,), (9,), (9,)])
    assert collect_sorted_rows(median_by_counting(df, [], "x"), "median", "n_rows") == [
        (1.5, 6)
    ]


@pytest.mark.parametrize(
    "coalesce", [True, False], ids=["one partition", "many partitions"]
)
def test_connected_components_on_path_star_and_random_graphs(spark, coalesce):
    rng = random.Random(3)
    nodes = [
        f"{rng.choice('aZé😀ｚ')}{number}" for number in rng.sample(range(10**6), 900)
    ]
    edges = [*pairwise(nodes[:300]), *(("😀~hub", node) for node in nodes[300:600])]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(170)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    expected = {}
    for root in sorted(neighbours):
        frontier = {root} - expected.keys()
        while frontier:
            expected.update(dict.fromkeys(frontier, root))
            frontier = set().union(*map(neighbours.get, frontier)) - expected.keys()

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    edges_df = frame(
        session, "one string, other string", edges + edges[:50]
    ).repartition(8)
    assert collect_sorted_rows(
        connected_components(edges_df, "one", "other")
    ) == sorted(expected.items())
