"""Incremental jobs read only the months in their batch and lose no data between runs."""

from datetime import date, timedelta

import pytest

from comove.jobs.bar_store import BarStore, run_bar_merge
from comove.jobs.ingest import load_downloads
from comove.jobs.price_store import PriceStore
from comove.jobs.vintages import VintageStore
from comove.operators.selection import build_pushdown_filter
from comove.plans.bars import build_bars_from_downloads, roll_up
from comove.sources import dated_table, schemas
from comove.sources.dated_table import DatedTable
from comove.sources.day_store import DayStore
from comove.sources.feeds import INDICATOR_FEED, PRICE_FEED
from tests.support import (
    assert_same_rows,
    frame,
    land_file,
    month,
    stopped_at_commit,
    collect_sorted_rows,
    write_landing,
)


def prices(days, close, fetched_at):
    return [("A", day, close, close, close, close, 10, fetched_at) for day in days]


def indicators(days, value, fetched_at):
    return [("S", day, value, fetched_at) for day in days]


def price_files(days, close, fetched_at):
    return [
        (
            close,
            fetched_at,
            "Price,Close\nTicker,A\nDate,\n"
            + "".join(f"{day},{close}\n" for day in days),
        )
    ]


def indicator_responses(days, value, fetched_at):
    observations = ", ".join(f'{{"date": "{day}", "value": "{value}"}}' for day in days)
    return [(value, "S", fetched_at, f'{{"observations": [{observations}]}}')]


MERGES = {
    "price store": (
        prices,
        lambda batch, path: PriceStore(batch.sparkSession, path).merge(batch),
    ),
    "vintages": (
        indicators,
        lambda batch, path: VintageStore(batch.sparkSession, path).merge(batch),
    ),
    "bars": (
        prices,
        lambda batch, path: BarStore(batch.sparkSession, path).merge(batch),
    ),
    "price loader": (
        price_files,
        lambda batch, path: load_downloads(PRICE_FEED, batch, path),
    ),
    "indicator loader": (
        indicator_responses,
        lambda batch, path: load_downloads(INDICATOR_FEED, batch, path),
    ),
}


@pytest.mark.parametrize("job", MERGES)
def test_single_day_batch_does_not_read_other_months(spark, tmp_path, job):
    make_rows, merge = MERGES[job]
    schema = schemas.LANDING_SCHEMAS[make_rows.__name__]
    merge(
        frame(spark, schema, make_rows([month(i) for i in range(24)], 1, "2024-01-01")),
        str(tmp_path),
    )

    # Corrupt the files of earlier months so that reading any of them fails.
    earlier_files = [
        file
        for file in tmp_path.rglob("span=*/*.parquet")
        if "2021-12" not in file.parent.name
    ]
    for file in earlier_files:
        file.write_bytes(b"not to be read")
    partitions_before = set(tmp_path.rglob("span=*"))
    merge(frame(spark, schema, make_rows([month(23)], 2, "2024-02-01")), str(tmp_path))
    assert earlier_files
    assert {
        folder.name for folder in set(tmp_path.rglob("span=*")) - partitions_before
    } == {"span=2021-12-01_2021-12-31"}


@pytest.mark.parametrize(
    ("folder_rows", "n_folders"),
    [(250_000, 8), (3, 100)],
    ids=["thin months", "full months"],
)
def test_date_partitioned_table_returns_only_requested_months_after_compaction(
    spark, tmp_path, monkeypatch, folder_rows, n_folders
):
    monkeypatch.setattr(dated_table, "FOLDER_ROWS", folder_rows)
    schema = "ts date, x int"
    days = [month(i) + timedelta(offset) for i in range(100) for offset in (0, 9, 27)]
    table = DatedTable(spark, str(tmp_path), schema, ["ts"])
    table.max_deltas = 2
    table.replace(frame(spark, schema, [(day, 0) for day in days]))
    assert len(list(tmp_path.glob("*/span=*"))) == n_folders

    requested_df = frame(spark, "ts date", [(month(i),) for i in range(0, 100, 2)])
    for change in ((days[0], 1), (date(9999, 12, 31), 2)):
        table.around(requested_df).upsert(frame(spark, schema, [change]))
    assert table.live_versions()[-1].kind == "folded"
    assert collect_sorted_rows(table.around(requested_df).read()) == [
        (str(day), day == days[0]) for day in days if day.month % 2
    ]
    assert table.read().count() == 301


def test_day_store_merge_avoids_sort_aggregate_and_pushes_down_date_filter(
    spark, tmp_path, capsys
):
    store = DayStore(spark, str(tmp_path), schemas.PRICES_SCHEMA, ["symbol"])
    store.merge(
        frame(
            spark,
            schemas.PRICES_SCHEMA,
            prices([month(0), "2020-01-02", month(1)], 1, "2024-02-01"),
        )
    )
    merged_df = store.merge(
        frame(
            spark,
            schemas.PRICES_SCHEMA,
            prices([month(0), "2020-01-03"], 2, "2024-01-01"),
        )
    )
    assert collect_sorted_rows(merged_df, "ts", "close") == [
        ("2020-01-01", 1),
        ("2020-01-02", 1),
        ("2020-01-03", 2),
    ]
    merged_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts,2020-01-01), LessThan(ts,2020-02-01)" in plan
    assert "SortAggregate" not in plan


def test_pushdown_filter_handles_special_characters_and_empty_strings(
    spark, tmp_path, capsys
):
    names_df = frame(
        spark, "name string", [("it's",), ("\\é",), ("",), (None,), ("other",)]
    )
    names_df.write.parquet(f"{tmp_path}/names")
    result_df = spark.read.parquet(f"{tmp_path}/names").where(
        build_pushdown_filter(names_df.where("name != 'other'"), "name")
    )
    assert collect_sorted_rows(result_df) == [("",), ("\\é",), ("it's",)]
    result_df.explain("formatted")
    assert "PushedFilters: [In(name" in capsys.readouterr().out


def test_bar_merge_processes_every_file_regardless_of_fetch_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "store"

    def merge(last_run, *downloads):
        landing = write_landing(spark, landing_dir, refresh_runs=[(1, last_run)])
        for rows in downloads:
            land_file(landing, "prices", rows)
        bars_df = run_bar_merge(landing, str(output_dir))
        assert_same_rows(
            bars_df.drop("merge_action"), build_bars_from_downloads(landing.prices())
        )
        return [
            action[0]
            for _, action in collect_sorted_rows(bars_df, "period", "merge_action")
        ]

    assert merge(
        "2020-02-01",
        prices([month(0)], 100, "2020-01-31"),
        prices([month(1)], 110, "2020-02-28"),
    ) == [*"ki"]
    march = prices([month(2)], 120, "2020-03-31")
    april = prices([month(3)], 130, "2020-04-30")
    assert merge("2020-04-01", march, april) == [*"kkii"]
    with stopped_at_commit(output_dir / "bars"):
        merge("2020-05-01", prices([month(0), "2020-01-20"], 90, "2020-01-20"))
    assert merge("2020-06-01") == [*"rrkk"]
    files_before = sorted(output_dir.rglob("*"))
    assert (merge("2020-07-01"), sorted(output_dir.rglob("*"))) == (
        [*"kkkk"],
        files_before,
    )


def test_merge_months_rolls_up_affected_months_with_single_shuffle(
    spark, tmp_path, capsys
):
    store = DayStore(spark, str(tmp_path), schemas.PRICES_SCHEMA, ["symbol"])
    store.merge(
        frame(
            spark,
            schemas.PRICES_SCHEMA,
            prices([month(i) for i in range(3)], 5, "2024-01-01"),
        )
    )
    batch = [
        *prices([month(0), "2020-03-02"], 2, "2024-02-01") * 2,
        ("B", month(1), 3, 3, 3, 3, 1, "2024-02-01"),
    ]
    for _ in range(2):
        monthly_df = store.merge_months(
            frame(spark, schemas.PRICES_SCHEMA, batch), roll_up
        )
        monthly_df.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning(symbol") == 1
        assert collect_sorted_rows(
            monthly_df, "symbol", "period", "n_days", "px_high"
        ) == [
            ("A", "2020-01-01", 1, 2),
            ("A", "2020-03-01", 2, 5),
            ("B", "2020-02-01", 1, 3),
        ]
