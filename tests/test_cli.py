import pytest

from comove.catalog import get_all_queries
from comove.cli import main
from comove.sources.landing import LandingZone
from comove.sources.panel_csv import PanelTable, read_panel
from comove.streaming.months import bars_table
from tests.support import (
    assert_same_rows,
    land_file,
    month,
    run_equivalent_sql,
    collect_sorted_rows,
)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_build_then_refresh_then_dashboard(spark, awkward_dir, tmp_path):
    panel_path = f"{tmp_path}/panel"
    assert main(["build", "--input", awkward_dir, "--output", panel_path]) == 0
    assert main(["refresh", "--input", awkward_dir, "--output", panel_path]) == 0
    assert len(PanelTable(spark, panel_path).versions()) == 1
    assert (
        main(
            [
                "dashboard",
                "--input",
                awkward_dir,
                "--panel",
                panel_path,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    for table, name in {
        "cards": "metric_cards",
        "charts": "views",
        "recent_rows": "recent_rows",
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}/*"),
            run_equivalent_sql(awkward_dir, f"dashboard_{name}"),
        )


def test_build_filters_by_pair_and_start_date(spark, awkward_dir, tmp_path):
    options = ["--pair", "HHMOOD", "MAIN", "--start", "2024-11-01"]
    assert (
        main(["build", "--input", awkward_dir, "--output", str(tmp_path), *options])
        == 0
    )
    assert collect_sorted_rows(read_panel(spark, str(tmp_path), keys=()), "period") == [
        ("2024-11-01",),
        ("2024-12-01",),
    ]


def test_query_command_publishes_results(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "pair_coverage",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/*"),
        run_equivalent_sql(awkward_dir, "pair_coverage"),
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    land_file(
        LandingZone(spark, str(tmp_path)),
        "prices",
        [("A", month(0), 1, 2, 1, 2, 5, "2024-01-01")],
    )
    assert (
        main(
            ["stream", "bars", "--input", str(tmp_path), "--output", f"{tmp_path}/bars"]
        )
        == 0
    )
    assert collect_sorted_rows(
        bars_table(spark, f"{tmp_path}/bars").read(), "symbol", "px_range_pct"
    ) == [("A", 100)]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", [["build"], ["validate"], ["stream", "bars"]])
def test_missing_input_reports_error_without_traceback(tmp_path, capsys, command):
    assert (
        main([*command, "--input", str(tmp_path), "--output", f"{tmp_path}/out"]) == 2
    )
    assert "'prices'" in capsys.readouterr().err
