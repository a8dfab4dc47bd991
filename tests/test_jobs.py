"""Tests for the batch jobs: validation, publishing, reporting, idempotency and recovery from interruptions."""

import logging
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.jobs.bar_store import BarStore
from comove.jobs.build import run_panel_build
from comove.jobs.cross_panel import run_cross_panel
from comove.jobs.explore import run_exploration
from comove.jobs.ingest import run_panel_from_downloads
from comove.jobs.price_store import PriceStore
from comove.jobs.refresh import panel_refresh, run_refresh
from comove.jobs.validation import run_validation
from comove.jobs.vintages import VintageStore
from comove.plans.bars import build_bars_from_downloads
from comove.plans.indicators import build_levels_from_downloads
from comove.plans.markets import cross_panel
from comove.plans.panel import PanelConfig
from comove.sources import schemas
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import read_panel
from comove.sources.rejects import quarantine_table
from tests.support import (
    assert_same_rows,
    frame,
    land_file,
    month,
    run_equivalent_sql,
    stopped_at_commit,
    collect_sorted_rows,
    write_landing,
)


def make_quote(day, close, fetched_at="2024-01-01", symbol="A"):
    return (symbol, day, close, close, close, close, 10, fetched_at)


def test_build_report_matches_published_panel(spark, awkward, tmp_path):
    report = run_panel_build(awkward, str(tmp_path))
    expected = run_equivalent_sql(awkward.folder, "panel_build").sort_by(
        [("pair_id", "ascending"), ("period", "ascending")]
    )
    assert_same_rows(read_panel(spark, str(tmp_path)), expected)
    assert report.n_rows == expected.num_rows
    assert report.n_missing == {
        measure: expected[measure].null_count for measure in schemas.PANEL_MEASURES
    }
    assert [row.asDict() for row in report.last_rows] == expected.to_pylist()[-5:]
    assert (
        f"{expected.num_rows} rows with 15 columns: pair_id, period, indicator"
        in str(report)
    )


def test_builds_single_pair_by_id_or_names(spark, awkward, tmp_path):
    expected = spark.createDataFrame(
        run_equivalent_sql(awkward.folder, "panel_build")
    ).where("pair_id = 1")
    assert_same_rows(run_panel_build(awkward, f"{tmp_path}/id", pair=1).panel, expected)
    run_panel_build(awkward, f"{tmp_path}/names", pair=("HHMOOD", "MAIN"))
    assert_same_rows(
        read_panel(spark, f"{tmp_path}/names", keys=()), expected.drop("pair_id")
    )
    assert len(list(tmp_path.glob("names/*/*.csv"))) == 1


def test_build_fails_fast_on_invalid_setup(spark, awkward, tmp_path):
    output = tmp_path / "panel"
    cases = {
        "output location is not set": (awkward, ""),
        "input folder is not set": (LandingZone(spark, ""), str(output)),
        "'prices' is missing": (LandingZone(spark, str(tmp_path)), str(output)),
        "no pair 999": (awkward, str(output), PanelConfig(), 999),
    }
    for message, arguments in cases.items():
        with pytest.raises(SetupError, match=message):
            run_panel_build(*arguments)
    assert not output.exists()


def test_interrupted_build_preserves_previous_panel(spark, awkward, tmp_path):
    previous_rows = collect_sorted_rows(
        run_panel_build(awkward, str(tmp_path), PanelConfig(start="2024-06-01")).panel
    )
    assert min(row[1] for row in previous_rows) == "2024-06-01"
    with stopped_at_commit(tmp_path):
        run_panel_build(awkward, str(tmp_path))
    assert collect_sorted_rows(read_panel(spark, str(tmp_path))) == previous_rows
    run_panel_build(awkward, str(tmp_path))
    assert_same_rows(
        read_panel(spark, str(tmp_path)),
        run_equivalent_sql(awkward.folder, "panel_build"),
    )


def test_refresh_publishes_only_when_panel_changes(spark, tmp_path):
    observations = [("S", month(i), 80 + i**2, "2024-01-01") for i in range(4)]
    pairs = [(1, "S", "A"), (2, "S", "B")]
    output = tmp_path / "panel"
    landing = write_landing(
        spark, tmp_path / "landing", indicators=observations, series_pairs=pairs
    )
    land_file(
        landing,
        "prices",
        [
            make_quote(month(i), 10 + i, symbol=symbol)
            for i in range(3)
            for symbol in "AB"
        ],
    )

    def refresh():
        changes, published = run_refresh(landing, str(output))
        return collect_sorted_rows(changes), published and published.number

    assert refresh() == ([(1, "new", 0, 3, 3, 0, 0), (2, "new", 0, 3, 3, 0, 0)], 1)

    files = sorted(output.rglob("*"))
    land_file(landing, "prices", [make_quote(month(1), 11 + 1e-11, "2024-02-01")])
    assert refresh() == (
        [(1, "unchanged", 3, 3, 0, 0, 0), (2, "unchanged", 3, 3, 0, 0, 0)],
        None,
    )
    assert sorted(output.rglob("*")) == files

    land_file(landing, "prices", [make_quote(month(3), 20, "2024-03-01")])
    write_landing(spark, tmp_path / "landing", series_pairs=pairs[:1])
    with stopped_at_commit(output):
        refresh()
    assert read_panel(spark, str(output)).count() == 6
    assert refresh() == (
        [(1, "changed", 3, 4, 1, 3, 0), (2, "removed", 3, 0, 0, 0, 3)],
        2,
    )


def test_exploration_logs_every_stage_and_publishes_same_panel_as_build(
    spark, awkward, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "comove"):
        profile = run_exploration(awkward, str(tmp_path))
    for stage, first_date, last_date in set(
        collect_sorted_rows(profile, "stage", "first_date", "last_date")
    ):
        assert re.search(f"{stage}, first rows\n.*\n{first_date} ", caplog.text)
        assert re.search(f"{stage}, last rows\n.*\n{last_date} ", caplog.text)
    assert_same_rows(
        read_panel(spark, str(tmp_path)),
        run_equivalent_sql(awkward.folder, "panel_build"),
    )


def test_interrupted_ingest_completes_on_rerun(spark, awkward, tmp_path):
    with stopped_at_commit(tmp_path / "prices"):
        run_panel_from_downloads(awkward, str(tmp_path))
    panel = run_panel_from_downloads(awkward, str(tmp_path))
    assert_same_rows(panel, run_equivalent_sql(awkward.folder, "panel_from_downloads"))
    quarantined = (
        quarantine_table(spark, f"{tmp_path}/quarantine").read().drop("raw_text")
    )
    assert_same_rows(
        quarantined, run_equivalent_sql(awkward.folder, "download_quarantine")
    )


def test_price_store_merge_is_order_independent_and_idempotent(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    newer = frame(
        spark,
        schemas.PRICES_SCHEMA,
        [
            make_quote("2020-01-02", None, "2024-02-01"),
            make_quote("2020-01-03", 3, symbol="B"),
        ],
    )
    older = frame(
        spark,
        schemas.PRICES_SCHEMA,
        [make_quote("2020-01-02", 1), make_quote("2020-01-01", 2)],
    )
    for batch in (newer, older, older, newer):
        store.merge(batch)
    assert len(store.table.versions()) == 2
    assert store.read().count() == 3
    assert collect_sorted_rows(
        store.read(["A"], "2020-01-02"), "close", "fetched_at", "first_fetched_at"
    ) == [(None, "2024-02-01 00:00:00", "2024-01-01 00:00:00")]


def test_late_arriving_download_splits_vintage(spark, tmp_path):
    def make_downloads(values_by_day):
        rows = [
            ("S", month(0), value, f"2024-01-0{day}")
            for day, value in values_by_day.items()
        ]
        return frame(spark, schemas.INDICATORS_SCHEMA, rows)

    store = VintageStore(spark, str(tmp_path))
    store.merge(make_downloads({1: 5, 3: 5, 4: 5}))
    with stopped_at_commit(tmp_path / "versions"):
        store.merge(make_downloads({2: None}))
    for _ in range(2):
        store.merge(make_downloads({2: None}))
    assert len(store.versions.versions()) == 2
    versions = store.versions.read().select(
        "version_no", "value", F.day("valid_from"), F.day("valid_to"), "is_current"
    )
    assert collect_sorted_rows(versions) == [
        (1, 5, 1, 2, False),
        (2, None, 2, 3, False),
        (3, 5, 3, None, True),
    ]
    snapshots = [
        collect_sorted_rows(store.as_of(cutoff, ["S"]), "version_no")
        for cutoff in ("2023-12-31", "2024-01-02", datetime.max)
    ]
    assert snapshots == [[], [(2,)], [(3,)]]


def test_bar_store_merge_recomputes_only_affected_months_and_is_idempotent(
    spark, tmp_path
):
    initial = frame(
        spark,
        schemas.PRICES_SCHEMA,
        [make_quote(month(i), 100) for i in range(4)]
        + [make_quote(month(0), 1, symbol="B")],
    )
    increment = frame(
        spark,
        schemas.PRICES_SCHEMA,
        [
            make_quote(month(1), 50, "2024-02-01"),
            make_quote(month(5), 70, "2024-02-01"),
        ],
    )
    prices = initial.union(increment)
    store = BarStore(spark, str(tmp_path))
    store.merge(initial)
    assert collect_sorted_rows(
        store.merge(increment), "period", "px_high", "px_return_pct", "merge_action"
    ) == [
        ("2020-02-01", 50, -50, "recomputed"),
        ("2020-03-01", 100, 100, "recomputed"),
        ("2020-05-01", None, None, "inserted"),
        ("2020-06-01", 70, None, "inserted"),
    ]
    store.merge(increment)
    assert_same_rows(store.read(), build_bars_from_downloads(prices))


def test_validation_counts_findings_per_check(spark, tmp_path):
    invalid_quote = ("A", month(3), None, 39, 42, 40, -1, "2024-01-01")
    rows = [
        make_quote(month(0), 10),
        make_quote(month(1), 0),
        make_quote(month(2), 41),
        invalid_quote,
    ]
    validation = run_validation(
        write_landing(spark, tmp_path / "landing", prices=rows), f"{tmp_path}/findings"
    )
    checks = [
        "bad_volume",
        "high_below_low",
        "jump",
        "missing_price",
        "not_positive",
        "outside_range",
    ]
    assert validation.per_check == dict.fromkeys(checks, 1)


def test_cross_panel_is_partitioned_by_market_and_independent_of_tile_size(
    awkward, tmp_path
):
    published = run_cross_panel(awkward, str(tmp_path))
    assert [folder.name for folder in tmp_path.glob("*/market_id=*")] == ["market_id=1"]
    facts = build_levels_from_downloads(
        awkward.indicators()
    ), build_bars_from_downloads(awkward.prices())
    dimensions = awkward.read("series_catalog"), awkward.read("instruments")
    assert_same_rows(cross_panel(*dimensions, *facts, tile_size=2), published)


def test_refresh_reads_prices_once_for_previous_and_current_panels(
    spark, awkward_dir, all_large, monkeypatch
):
    calls, read_prices = [], LandingZone.prices
    monkeypatch.setattr(
        LandingZone,
        "prices",
        lambda landing: calls.append(landing) or read_prices(landing),
    )
    assert_same_rows(
        panel_refresh(spark, awkward_dir),
        run_equivalent_sql(awkward_dir, "panel_refresh"),
    )
    assert len(calls) == 1
