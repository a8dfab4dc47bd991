"""Tests for versioned panel publishing to a stable path, the end-to-end single-pair pipeline and feed retention."""

import csv
import math
from pathlib import Path
from unittest.mock import patch

import pytest

from comove.cli import main
from comove.errors import SetupError
from comove.jobs.dashboard import Dashboard
from comove.jobs.retention import run_retention
from comove.jobs.single_pair import HEADLINE_PAIR, single_pair_run
from comove.plans.panel import build_panel_from_landing
from comove.sources import schemas
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import PanelTable, read_panel
from comove.workspace import Folder, get_shared_root
from tests.support import (
    NAN,
    assert_same_rows,
    frame,
    land_file,
    month,
    run_equivalent_sql,
    collect_sorted_rows,
    write_landing,
)


def panel(spark, *values):
    schema = f"pair_id bigint, period date, {schemas.double_columns_ddl(schemas.PANEL_MEASURES)}"
    return frame(
        spark,
        schema,
        [
            (pair_id, month(0), value, *[None] * 12)
            for pair_id, value in enumerate(values)
        ],
    )


def read_with_csv_reader(table_dir):
    files = (
        file.read_text().splitlines() for file in (table_dir / "current").glob("*.csv")
    )
    return sorted(
        float(row["indicator"]) for lines in files for row in csv.DictReader(lines)
    )


def test_publishes_only_changed_panels_and_expires_old_versions(spark, tmp_path):
    table = PanelTable(spark, str(tmp_path))
    scratch_dir = Path(get_shared_root(spark).removeprefix("file:"))
    for version, values in enumerate([(1, 2), (1, 3, 4), (0.0,)], 1):
        assert table.offer(panel(spark, *values)).number == version
        assert read_with_csv_reader(tmp_path) == list(values)

    files_before = sorted([*tmp_path.rglob("*"), *scratch_dir.glob("*/offered-*")])
    assert [table.offer(panel(spark, *values)) for values in [(-0.0,), ()]] == [
        None,
        None,
    ]
    assert (
        sorted([*tmp_path.rglob("*"), *scratch_dir.glob("*/offered-*")]) == files_before
    )
    assert sorted(path.name[:7] for path in tmp_path.iterdir() if path.is_dir()) == [
        "current",
        "v000002",
    ]
    assert collect_sorted_rows(table.read_version(2), "indicator") == [(1,), (3,), (4,)]
    with pytest.raises(SetupError, match="not kept"):
        table.read_version(1)


def test_next_run_completes_interrupted_swap(spark, tmp_path):
    PanelTable(spark, str(tmp_path)).offer(panel(spark, 1))
    original_rename = Folder.rename

    def fail_rename_to_current(folder, name, new_name):
        if new_name == "current":
            raise RuntimeError("stopped by the test")
        original_rename(folder, name, new_name)

    with patch.object(Folder, "rename", fail_rename_to_current), pytest.raises(
        RuntimeError, match="stopped"
    ):
        PanelTable(spark, str(tmp_path)).offer(panel(spark, 2))
    assert collect_sorted_rows(read_panel(spark, str(tmp_path)), "indicator") == [(2,)]
    assert PanelTable(spark, str(tmp_path)).offer(panel(spark, 2)) is None
    assert read_with_csv_reader(tmp_path) == [2]


def test_single_pair_build_refresh_and_dashboard_end_to_end(spark, tmp_path):
    indicator_rows = [
        ("S", month(offset), 10 * (offset + 1), "2024-01-01") for offset in range(4)
    ]
    landing = write_landing(spark, tmp_path / "landing", indicators=indicator_rows)
    output_dir = tmp_path / "panel"
    options = [
        "--input",
        landing.folder,
        "--output",
        str(output_dir),
        "--pair",
        "S",
        "A",
    ]
    for command, n_months in (("build", 3), ("refresh", 4), ("refresh", 4)):
        land_file(
            landing,
            "prices",
            [
                ("A", month(offset), 1, 1, 1, 1000, 1, "2024-01-01")
                for offset in range(n_months)
            ],
        )
        assert main([command, *options]) == 0
    assert PanelTable(spark, str(output_dir)).live_versions()[0].number == 2
    lines = (output_dir / "current/panel.csv").read_text().splitlines()
    assert [line.split(",")[0] for line in lines] == [
        "period",
        "2020-01",
        "2020-02",
        "2020-03",
        "2020-04",
    ]

    (tmp_path / "blank.csv").write_text("\n".join(lines).removeprefix("period"))
    request = (1, 77, "2024-01-01", True, ("2020-04", None), None, None, None)
    for path in (output_dir, tmp_path / "blank.csv"):
        dashboard = Dashboard(spark, str(path))
        assert collect_sorted_rows(
            dashboard.cards(), "indicator_diff_label", "px_close_label"
        ) == [("10.0 vs last month", "1,000")]
        charts_df = dashboard.charts(
            frame(spark, schemas.LANDING_SCHEMAS["view_requests"], [request])
        )
        assert collect_sorted_rows(charts_df)[0] == (1, "change", "2020-04", 0, 33.3333)

    view_args = [
        "view",
        "--panel",
        str(output_dir),
        "--change-range",
        "2020-02",
        "2020-03",
    ]
    for name, extra_args, expected_counts in (
        ("own", [], [2, 4, 4]),
        ("shared", ["--range", "2020-04", "2020-04"], [1, 1, 1]),
    ):
        assert main([*view_args, "--output", f"{tmp_path}/{name}", *extra_args]) == 0
        view_dfs = (
            spark.read.parquet(f"{tmp_path}/{name}/{view_name}/v*")
            for view_name in ("change", "zscore", "table")
        )
        assert [df.count() for df in view_dfs] == expected_counts


def test_single_pair_run_reports_both_refresh_outcomes_and_all_metrics(spark, tmp_path):
    series_id, symbol = HEADLINE_PAIR
    landing = write_landing(
        spark,
        tmp_path,
        indicators=[
            (series_id, month(offset), 50 + offset, str(month(offset + 1)))
            for offset in range(21)
        ],
        prices=[
            (symbol, month(offset), 1, 1, 1, 2000 + offset, 1, "2020-01-01")
            for offset in range(21)
        ],
        refresh_runs=[(1, "2021-01-01")],
    )
    rows = collect_sorted_rows(single_pair_run(spark, landing.folder))
    sections = [row[0] for row in rows]
    expected_counts = {
        "card": 7,
        "change": 42,
        "correlation": 21,
        "refresh": 2,
        "table": 260,
        "zscore": 42,
    }
    assert {section: sections.count(section) for section in sections} == expected_counts
    assert set(rows) >= {
        ("refresh", "first", None, None, "published"),
        ("refresh", "second", None, None, "skipped"),
        ("card", "px_close", "2021-09", 2020, "2,020"),
        ("correlation", "rolling_corr", "2020-05", None, None),
        ("table", "indicator", "2020-02", 51, None),
    }


def test_single_pair_run_skips_both_refreshes_for_empty_panel(spark, empty_dir):
    assert collect_sorted_rows(single_pair_run(spark, empty_dir), "item", "label") == [
        ("first", "skipped"),
        ("second", "skipped"),
    ]


def test_retention_preserves_panel_and_is_idempotent(spark, awkward, tmp_path):
    run_retention(awkward, f"{tmp_path}/once")
    compacted_landing = LandingZone(spark, f"{tmp_path}/once")
    assert_same_rows(
        build_panel_from_landing(compacted_landing),
        run_equivalent_sql(awkward.folder, "panel_build"),
    )
    assert (
        run_retention(compacted_landing, f"{tmp_path}/twice")
        .where("n_kept < n_rows")
        .isEmpty()
    )


def test_retention_preserves_state_as_of_cutoff_and_can_be_rerun(spark, tmp_path):
    indicator_rows = [
        ("S", month(0), value, f"2024-01-0{day}")
        for day, value in enumerate([1, NAN, 3, 4], 1)
    ]
    runs = [(1, "2024-01-01"), (2, "2024-01-02"), (3, "2024-01-09"), (4, "2024-01-09")]
    landing = write_landing(
        spark,
        tmp_path / "landing",
        indicators=indicator_rows * 2,
        prices=[],
        refresh_runs=runs,
    )
    output_dir = tmp_path / "shrunk"
    with patch.object(
        Folder, "rename", side_effect=RuntimeError("stopped by the test")
    ), pytest.raises(RuntimeError):
        run_retention(landing, str(output_dir), 2)
    for _ in range(2):
        report_df = run_retention(landing, str(output_dir), 2)
        assert collect_sorted_rows(report_df) == [
            ("indicators", "S", 8, 4, 1, 3, "2024-01-02 00:00:00")
        ]
        assert sorted(path.stem for path in output_dir.iterdir()) == [
            "indicators",
            "prices",
            "refresh_runs",
        ]
    assert math.isnan(
        LandingZone(spark, str(output_dir))
        .read_as_landed("indicators")
        .orderBy("fetched_at")
        .first()
        .value
    )
    with pytest.raises(SetupError, match="other rows"):
        run_retention(landing, str(output_dir), 1)
