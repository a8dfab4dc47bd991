"""Tests for landing tables, wide-format price downloads and the published panel CSV."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.sources import schemas
from comove.sources.landing import FORMATS, LandingZone, read_indicators, read_prices
from comove.sources.panel_csv import read_panel, write_panel
from comove.sources.schemas import PANEL_MEASURES
from comove.sources.wide_prices import flatten_prices
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    frame,
    month,
    collect_sorted_rows,
    write_landing,
)

PANEL_SCHEMA = (
    f"pair_id bigint, period date, {schemas.double_columns_ddl(PANEL_MEASURES)}"
)


@pytest.mark.parametrize("fmt", FORMATS)
def test_read_prices_filters_by_symbol_and_start_date_in_every_format(
    spark, tmp_path, fmt
):
    rows = [
        ("A", "1977-12-30", 1, 1, 1, 1, 1, "2024-01-01"),
        ("A", "1978-01-01", NAN, INF, -INF, 0, -1, "2024-01-01 10:30:00.250"),
        ("a", "1978-01-01", 1, 1, 1, 1, 1, "2024-01-01"),
    ]
    landing = LandingZone(spark, str(tmp_path), fmt)
    frame(spark, schemas.PRICES_SCHEMA, rows).write.save(
        landing.path("prices"), fmt, header=True
    )
    landing.require("prices")
    assert collect_sorted_rows(
        read_prices(spark, landing.path("prices"), ["A"], "1978-01-01", fmt)
    ) == [("A", "1978-01-01", None, None, None, 0, -1, "2024-01-01 10:30:00.250000")]


def test_read_indicators_keeps_missing_values_as_null(spark, tmp_path):
    rows = [("A", month(0), NAN, "2024-01-01"), ("B", month(0), 1, "2024-01-01")]
    landing = write_landing(spark, tmp_path, indicators=rows)
    assert collect_sorted_rows(
        read_indicators(spark, landing.path("indicators"), ["A"]), "series_id", "value"
    ) == [("A", None)]


def test_require_reports_missing_tables_and_columns(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    with pytest.raises(SetupError, match="'indicators' is missing"):
        landing.require("indicators")
    frame(spark, "series_id string, ts date", [("A", month(0))]).write.parquet(
        landing.path("indicators")
    )
    with pytest.raises(SetupError, match="lacks these columns: value, fetched_at"):
        landing.require("indicators")


def test_flatten_prices_accepts_arbitrary_column_names(spark):
    schema = "ts date, `Close ^A.B` double, `Close C` double, `Vol C` bigint"
    wide_df = frame(spark, schema, [(month(0), 1, NAN, None), (month(1), 0, INF, 5)])
    column_mapping = {
        "Close ^A.B": ("close", "^A.B"),
        "Close C": ("close", "C"),
        "Vol C": ("volume", "C"),
    }
    assert collect_sorted_rows(
        flatten_prices(wide_df, ["ts"], column_mapping),
        "symbol",
        "ts",
        "open",
        "close",
        "volume",
    ) == [
        ("C", "2020-02-01", None, None, 5),
        ("^A.B", "2020-01-01", None, 1, None),
        ("^A.B", "2020-02-01", None, 0, None),
    ]


def test_panel_csv_has_published_layout_and_round_trips(spark, tmp_path):
    measures = (None, 0.0001, -1234.5678, 17225683100.3333, *[0.0] * 9)
    panel_df = frame(
        spark,
        PANEL_SCHEMA,
        [
            (pair_id, month(i), *measures)
            for i in (11, 0, 12, 1)
            for pair_id in range(20)
        ],
    )
    write_panel(panel_df.select(*reversed(panel_df.columns)), str(tmp_path))
    assert collect_sorted_rows(read_panel(spark, str(tmp_path))) == collect_sorted_rows(
        panel_df
    )

    file_lines = [file.read_text().splitlines() for file in tmp_path.glob("*/*.csv")]
    assert {lines[0] for lines in file_lines} == {
        ",".join(["pair_id", "period", *PANEL_MEASURES])
    }
    (pair_7_lines,) = filter(
        None,
        ([line for line in lines if line.startswith("7,")] for lines in file_lines),
    )
    periods = ["2020-01", "2020-02", "2020-12", "2021-01"]
    assert [line.split(",")[1:3] for line in pair_7_lines] == [
        [period, ""] for period in periods
    ]


def test_string_keys_round_trip_through_csv(spark, tmp_path):
    panel_df = frame(spark, PANEL_SCHEMA, [(1, month(0), *[1.0] * 13)]).withColumn(
        "pair_id", F.lit(' a "b", c ')
    )
    written_df = write_panel(panel_df, str(tmp_path), single_file=True)
    assert_same_rows(written_df, panel_df)
    assert len(written_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("keys", "header", "cells"),
    [((), "", "1978-01"), (("pair_id bigint",), "id,", "4,1978-01")],
)
def test_plain_csv_with_blank_month_header_is_read_by_position(
    spark, tmp_path, keys, header, cells
):
    path = Path(tmp_path / "panel.csv")
    path.write_text(
        f"{header},{','.join(f'column{i}' for i in range(13))}\n{cells},83.7{',' * 12}\n"
    )
    panel_df = read_panel(spark, str(path), keys)
    assert collect_sorted_rows(panel_df, "period", "indicator", "rolling_corr") == [
        ("1978-01-01", 83.7, None)
    ]


def test_read_panel_raises_when_not_published(spark, tmp_path):
    with pytest.raises(SetupError, match="No panel"):
        read_panel(spark, str(tmp_path / "nowhere"))
