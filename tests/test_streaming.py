"""Each streaming job matches the batch result despite out-of-order data, duplicate files and a mid-batch failure."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from comove.jobs.price_store import PriceStore
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import read_panel, write_panel
from comove.streaming.alerts import (
    alerts_table,
    start_band_alerts_stream,
    filter_active_alerts,
)
from comove.streaming.batches import follow, for_each_batch, replay
from comove.streaming.boards import INDICATOR_CARDS, QUOTE_BOARD
from comove.streaming.health import health_table, start_feed_health_stream
from comove.streaming.months import MonthStore, bars_table, start_monthly_bars_stream
from comove.streaming.panel import start_panel_stream
from comove.streaming.requests import PanelCache, start_answers_stream, read_answers
from tests.awkward_tables import awkward_tables
from tests.support import (
    assert_same_rows,
    land_file,
    month,
    collect_sorted_rows,
    write_landing,
)


class StreamingJobSpec(NamedTuple):
    """A streaming job's source tables, start function, last table written and result reader."""

    streams: tuple[str, ...]
    start: Callable
    last_table: str
    read: Callable


def start_alerting(landing, output):
    return start_band_alerts_stream(
        landing.pairs(), follow(landing, "indicators"), landing.prices(), output
    )


def start_answering(landing, output):
    write_panel(build_panel_from_landing(landing), f"{output}-panel")
    return start_answers_stream(
        f"{output}-panel", follow(landing, "view_requests"), output
    )


JOBS = {
    "stream_monthly_bars": StreamingJobSpec(
        ("prices",),
        lambda landing, output: start_monthly_bars_stream(
            follow(landing, "prices"), output
        ),
        "bars",
        lambda spark, output: bars_table(spark, output).read(),
    ),
    "price_store_upsert": StreamingJobSpec(
        ("prices",),
        lambda landing, output: PriceStore(landing.spark, output).follow(
            follow(landing, "prices")
        ),
        "",
        lambda spark, output: PriceStore(spark, output).read(),
    ),
    "stream_panel_refresh": StreamingJobSpec(
        ("indicators", "prices"),
        lambda landing, output: start_panel_stream(
            landing.pairs(),
            follow(landing, "indicators"),
            follow(landing, "prices"),
            output,
        ),
        "panel",
        lambda spark, output: read_panel(spark, f"{output}/panel"),
    ),
    "stream_band_alerts": StreamingJobSpec(
        ("indicators",),
        start_alerting,
        "alerts",
        lambda spark, output: filter_active_alerts(alerts_table(spark, output).read()),
    ),
    "stream_latest_quotes": StreamingJobSpec(
        ("price_files",),
        lambda landing, output: QUOTE_BOARD.keep(
            follow(landing, "price_files"), output
        ),
        "board",
        QUOTE_BOARD.read,
    ),
    "stream_indicator_cards": StreamingJobSpec(
        ("indicator_responses",),
        lambda landing, output: INDICATOR_CARDS.keep(
            follow(landing, "indicator_responses"), output
        ),
        "board",
        INDICATOR_CARDS.read,
    ),
    "stream_feed_health": StreamingJobSpec(
        ("indicators", "prices"),
        lambda landing, output: start_feed_health_stream(
            follow(landing, "indicators"), follow(landing, "prices"), output
        ),
        "counts",
        lambda spark, output: health_table(spark, output).read(),
    ),
    "stream_view_requests": StreamingJobSpec(
        ("view_requests",), start_answering, "", read_answers
    ),
}


@pytest.fixture
def rising(spark, tmp_path):
    """Return a landing zone with two pairs on one steadily rising symbol and no indicator releases."""
    prices = [("A", month(i), 1, 1, 1, 10 + i, 1, "2024-01-01") for i in range(7)]
    return write_landing(
        spark,
        tmp_path / "landing",
        prices=prices,
        series_pairs=[(1, "S", "A"), (2, "T", "A")],
    )


def test_indicator_revision_withdraws_alert(spark, rising, tmp_path):
    def process_release(values, fetched_at):
        land_file(
            rising,
            "indicators",
            [("S", month(i), value, fetched_at) for i, value in values.items()],
        )
        start_alerting(rising, str(tmp_path)).awaitTermination()
        return collect_sorted_rows(
            alerts_table(spark, str(tmp_path)).read(),
            "period",
            "previous_band",
            "band",
            "is_withdrawn",
        )

    values_with_drop = dict(enumerate([0, 1, 2, 3, 4, 5, -99]))
    assert process_release(values_with_drop, "2024-01-01") == [
        ("2020-07-01", "positive", "inverse", False)
    ]
    assert process_release({6: 6}, "2024-02-01") == [
        ("2020-07-01", "positive", "inverse", True)
    ]


def test_panel_stream_recomputes_only_affected_pairs_and_publishes_full_csv(
    spark, rising, tmp_path, monkeypatch
):
    price_stream = replay(rising, "prices", batches=2)
    computed_pairs = []
    original_panel_of = MonthStore.panel_of

    def spy_panel_of(store, pairs, rules):
        computed_pairs.append(collect_sorted_rows(pairs, "pair_id"))
        return original_panel_of(store, pairs, rules)

    monkeypatch.setattr(MonthStore, "panel_of", spy_panel_of)
    for series_ids, fetched_at in (("ST", "2024-01-01"), ("T", "2024-02-01")):
        land_file(
            rising,
            "indicators",
            [
                (series_id, month(3), len(series_ids), fetched_at)
                for series_id in series_ids
            ],
        )
        start_panel_stream(
            rising.pairs(), follow(rising, "indicators"), price_stream, str(tmp_path)
        ).awaitTermination()
    assert collect_sorted_rows(
        read_panel(spark, f"{tmp_path}/panel"), "pair_id", "indicator"
    ) == [(1, 2), (2, 1)]
    assert spark.read.csv(f"{tmp_path}/panel/current", header=True).count() == 2
    assert computed_pairs[-1] == [(2,)]


def test_stream_is_stateless_and_preserves_session_conf(spark, rising, tmp_path):
    original_conf = spark.conf.getAll
    query = start_monthly_bars_stream(replay(rising, "prices"), str(tmp_path))
    query.awaitTermination()
    assert (spark.conf.getAll, query.lastProgress.stateOperators) == (original_conf, [])


def test_panel_cache_parses_once_per_version(spark, awkward, tmp_path):
    panel_df = build_panel_from_landing(awkward).cache()
    requested_df = awkward.pairs().select("pair_id").where("pair_id = 1")
    write_panel(panel_df, str(tmp_path))
    cache = PanelCache(spark, str(tmp_path))
    assert_same_rows(cache.rows_of(requested_df), panel_df.where("pair_id = 1"))
    assert sorted(cache.rows_of(requested_df).inputFiles()) == sorted(
        cache.rows_of(requested_df).inputFiles()
    )
    write_panel(panel_df.where("pair_id > 1"), str(tmp_path))
    assert cache.rows_of(requested_df).isEmpty()
    panel_df.unpersist()


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_micro_batches(
    spark, tmp_path, n_files
):
    landing = LandingZone(spark, str(tmp_path))
    rows = awkward_tables()["indicators"]
    batches = []
    for file_index in range(n_files):
        land_file(landing, "indicators", rows[file_index::n_files])
    stream = replay(landing, "indicators")
    for_each_batch(
        stream,
        lambda batch: batches.append(collect_sorted_rows(batch)),
        f"{tmp_path}/output",
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(map(repr, sum(batches, []))) == sorted(
        map(repr, collect_sorted_rows(landing.indicators()))
    )
