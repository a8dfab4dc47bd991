"""Tests for parsing and loading raw downloads. All payloads, valid or malformed, are synthetic."""

import pytest

from comove.jobs.ingest import load_downloads
from comove.sources import schemas
from comove.sources.feeds import INDICATOR_FEED, PRICE_FEED
from comove.sources.rejects import quarantine_table
from tests.support import frame, collect_sorted_rows

HEADER = "Price,Close,Volume\nTicker,A,A\nDate,,\n"


def price_files(spark, *bodies, fetched_at="2026-01-01", first_id=0):
    rows = [
        (file_id, fetched_at, body) for file_id, body in enumerate(bodies, first_id)
    ]
    return frame(spark, schemas.LANDING_SCHEMAS["price_files"], rows)


def responses(spark, *bodies):
    rows = [
        (response_id, "S", "2026-01-01", body)
        for response_id, body in enumerate(bodies)
    ]
    return frame(spark, schemas.LANDING_SCHEMAS["indicator_responses"], rows)


def outcome(feed, downloads_df, *columns):
    """Parse downloads and return the given columns of accepted rows, and the position and reason of each reject."""
    parsed_df = feed.parse(downloads_df)
    return collect_sorted_rows(feed.accepted(parsed_df), *columns), collect_sorted_rows(
        feed.rejected(parsed_df), "download_id", "item_no", "reason"
    )


def test_accepts_swapped_header_rows_and_missing_or_unknown_metrics(spark):
    body = (
        "Ticker,A,B,A,B,Ticker\r\nPrice,Close,Open,Adj Close,close,Low\r\nanything\r\n"
        "2026-05-19,70.88,,1,2,\r\n\r\n2026-05-20,nan,-3e0,1,2,4"
    )
    assert outcome(
        PRICE_FEED,
        price_files(spark, body),
        "symbol",
        "ts",
        "open",
        "low",
        "close",
        "volume",
    ) == (
        [
            ("A", "2026-05-19", None, None, 70.88, None),
            ("B", "2026-05-20", -3, None, None, None),
            ("Ticker", "2026-05-20", None, 4, None, None),
        ],
        [],
    )


def test_malformed_header_rejects_entire_file(spark):
    line = "\nDate,\n2026-05-19,1"
    malformed_headers = [
        "\n",
        "Price,Close",
        "price,Close\nTicker,A",
        "Price,Close\nPrice,A",
        "Price,Close\nTicker,A,B",
    ]
    files_df = price_files(
        spark,
        None,
        "",
        *(header + line for header in malformed_headers),
        "Price,X,X\nTicker,A,A",
        "Price,Close",
    )
    reasons = ["empty_body"] * 2 + ["bad_body"] * 7
    assert outcome(PRICE_FEED, files_df) == (
        [],
        [(download_id, 0, reason) for download_id, reason in enumerate(reasons)],
    )


def test_file_without_data_rows_or_columns_is_not_rejected(spark):
    assert outcome(
        PRICE_FEED,
        price_files(spark, "Price,Close\nTicker,A", "Price\nTicker\n\n2026-05-19"),
    ) == ([], [])


def test_rejected_lines_report_line_number_and_first_failure_reason(spark):
    reason_by_line = {
        "nonsense,1": "bad_width",
        "2026-05-19,1,200,5": "bad_width",
        " ": "bad_width",
        "": None,
        "2026-02-30,n/a,1": "bad_date",
        "2026-05-19,1 ,1": "bad_value",
        "2026-05-19,NaN,1": "bad_value",
        "2026-05-19,+inf,1": "bad_value",
        "2026-05-19,1,1e999": "bad_value",
        f"2026-05-19,{'9' * 309},1": "bad_value",
        "2026-05-20,-inf,12.9": None,
    }
    accepted, rejected = outcome(
        PRICE_FEED,
        price_files(spark, HEADER + "\n".join(reason_by_line)),
        "ts",
        "close",
        "volume",
    )
    assert accepted == [("2026-05-20", None, 12)]
    assert rejected == [
        (0, line_no, reason)
        for line_no, reason in enumerate(reason_by_line.values(), 4)
        if reason
    ]


def test_deduplication_breaks_ties_by_highest_file_id_then_last_line_with_a_value(
    spark,
):
    first_body = HEADER + "\n" * 9 + "2026-05-19,9,9"
    second_body = HEADER + "2026-05-19,8,8\n2026-05-19,,7\n2026-05-19,,"
    files_df = price_files(spark, first_body, second_body)
    assert outcome(PRICE_FEED, files_df, "close", "volume", "file_id")[0] == [
        (None, 7, 1)
    ]


def test_parses_all_columns_of_wide_file(spark):
    symbols = [f"S{i}" for i in range(3000)]
    body = f"Price{',Close' * 3000}\nTicker,{','.join(symbols)}\n\n2026-05-19{',1.5' * 3000}"
    assert outcome(PRICE_FEED, price_files(spark, body), "symbol") == (
        [(symbol,) for symbol in sorted(symbols)],
        [],
    )


def test_response_must_be_single_strict_json_object_with_array_of_observations(spark):
    valid_body = '{"observations": [{"date": "2026-01-01", "value": "1"}]}'
    malformed_bodies = [
        " ",
        "null",
        '{"error_code": 400}',
        '{"Observations": []}',
        *(f'{{"observations": {value}}}' for value in ("null", "{}", '""', '"[]"')),
        *(
            f'{{"observations": [{item}]}}'
            for item in ("null", "1", '""', '"{}"', "[]")
        ),
        '{"observations": [{"date": "2026-01-01"}, [{"date": "2026-01-01"}]]}',
        '{"observations": [{"date": "2026-01-01", "value": NaN}]}',
        '{"observations": [{"date": "2026-01-01", "value": 01}]}',
        '{"observations": [{"date": "2026-01-01"},]}',
        '{"notes": {"a" 1}, "observations": []}',
        '{"observations": [{"date": "2026-01-01", "value": tru}]}',
        '{"observations": [{"date": "2026-01-01", "value": "\\q"}]}',
        '{"observations": [{"date": "2026-01-01", "value": "1\n"}]}',
        valid_body.replace('"', "'"),
        valid_body[:-1],
        f"[{valid_body}]",
        *(valid_body + suffix for suffix in ("x", valid_body, "]", ",{}", ",{}]")),
    ]
    accepted, rejected = outcome(
        INDICATOR_FEED,
        responses(spark, None, "", *malformed_bodies, ' {"observations": []}\n'),
    )
    reasons = ["empty_body"] * 2 + ["bad_body"] * len(malformed_bodies)
    assert (accepted, rejected) == (
        [],
        [(download_id, 0, reason) for download_id, reason in enumerate(reasons)],
    )


def test_accepts_missing_values_and_rejects_malformed_observations(spark):
    valid_values = {
        '"4.2"': 4.2,
        "-1.5e2": -150,
        "7": 7,
        '"."': None,
        '""': None,
        "null": None,
    }
    invalid_values = ['"n/a"', '" 1"', '"nan"', "true", "[1]", "{}", "1e999"]
    items = [
        f'{{"date": "2026-01-{day:02}", "value": {value}}}'
        for day, value in enumerate([*valid_values, *invalid_values], 1)
    ]
    items += [
        '{"date": 20260101, "value": "x"}',
        "{}",
        '{"date": "2026-02-01", "note": {"value": 1}}',
    ]
    body = f'{{"observations": [{",".join(items)}]}}'
    accepted, rejected = outcome(INDICATOR_FEED, responses(spark, body), "ts", "value")
    assert [value for _, value in accepted] == [*valid_values.values(), None]
    assert rejected == [
        (0, item_no, reason)
        for item_no, reason in enumerate(["bad_value"] * 7 + ["bad_date"] * 2, 7)
    ]


def test_deduplication_keeps_last_observation_per_date_even_if_null(spark):
    body = '{"observations": [{"date": "2026-01-01", "value": "1"}, {"date": "2026-01-01", "value": "."}]}'
    assert outcome(INDICATOR_FEED, responses(spark, body), "value")[0] == [(None,)]


@pytest.mark.parametrize(
    ("feed", "downloads", "body", "raw_text"),
    [
        (PRICE_FEED, price_files, HEADER + "oops,1,2", "oops,1,2"),
        (
            INDICATOR_FEED,
            responses,
            '{"observations": [{"date":"soon","note":"é"}]}',
            '{"date":"soon","note":"é"}',
        ),
    ],
)
def test_quarantine_stores_rejected_raw_text_without_duplicates(
    spark, tmp_path, feed, downloads, body, raw_text
):
    downloads_df = downloads(spark, body, "<html>")
    load_downloads(feed, downloads_df.union(downloads_df), str(tmp_path))
    quarantined_df = quarantine_table(spark, f"{tmp_path}/quarantine").read()
    assert collect_sorted_rows(quarantined_df, "download_id", "raw_text") == [
        (0, raw_text),
        (1, "<html>"),
    ]


def test_load_is_idempotent_and_ignores_stale_downloads(spark, tmp_path):
    def load(*bodies, **kwargs):
        return collect_sorted_rows(
            load_downloads(
                PRICE_FEED, price_files(spark, *bodies, **kwargs), str(tmp_path)
            ),
            "ts",
            "close",
        )

    def list_commit_markers():
        return sorted(tmp_path.glob("*/*/_COMMITTED"))

    first_body = HEADER + "2026-05-19,1,1\nbroken"
    assert load(first_body) == [("2026-05-19", 1)]
    markers_before = list_commit_markers()
    assert (
        load(first_body)
        == load(HEADER + "2026-05-19,2,2", fetched_at="2025-01-01", first_id=5)
        == [("2026-05-19", 1)]
    )
    assert list_commit_markers() == markers_before
    assert load(HEADER + "2026-05-19,3,3\n2026-05-20,4,4", first_id=6) == [
        ("2026-05-19", 3),
        ("2026-05-20", 4),
    ]
