"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from comove.catalog import get_all_queries
from comove.plans.panel import build_panel_from_landing
from comove.sources.feeds import FEEDS
from comove.sources.landing import LandingZone

QUERIES = get_all_queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("comove.plans")
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def large(spark):
    """A session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_cross_joins_and_single_partitions(
    large, awkward_dir, explain, name
):
    plan = explain(QUERIES[name](large, awkward_dir))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    # The only query allowed a single partition aggregates a histogram of at most 20,001 rows.
    assert ("SinglePartition" in plan) == (name == "approx_correlation_percentile")


def test_start_date_and_symbol_filters_are_pushed_down(large, awkward_dir, explain):
    plan = explain(QUERIES["monthly_bars"](large, awkward_dir).where("symbol = 'MAIN'"))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert "GreaterThanOrEqual(ts,1978-01-01)" in pushed_filters
    assert "EqualTo(symbol,MAIN)" in pushed_filters


def test_close_only_analysis_prunes_other_price_columns(large, awkward_dir, explain):
    plan = explain(QUERIES["correlation_bands"](large, awkward_dir))
    assert "struct<symbol:string,ts:date,close:double,fetched_at:timestamp_ntz>" in plan


def test_monthly_bars_partially_deduplicate_before_first_of_two_shuffles(
    large, awkward_dir, explain
):
    plan = explain(QUERIES["monthly_bars"](large, awkward_dir))
    assert plan.count("Exchange") == 2
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, ts#\d+.*\n.*HashAggregate.*partial_max_by",
        plan,
    )


def test_panel_scans_each_feed_once_and_broadcasts_only_hot_keys(
    large, awkward_dir, explain
):
    plan = explain(build_panel_from_landing(LandingZone(large, awkward_dir)))
    assert (plan.count("prices.parquet"), plan.count("indicators.parquet")) == (1, 1)
    assert plan.count("BroadcastExchange") == plan.count(
        "TakeOrderedAndProject(limit=4096"
    )
    assert len(re.findall(r"Exchange hashpartitioning\(pair_id", plan)) == 1


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_raw_bodies_are_parsed_without_a_shuffle(awkward, explain, feed):
    assert not re.search(
        "Exchange|Python", explain(feed.parse(awkward.read(feed.landed_as)))
    )
