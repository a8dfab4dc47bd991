"""Fuzz both parsers against pure Python reference parsers, using thousands of randomly corrupted synthetic downloads."""

import json
import math
import random
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from comove.sources import schemas
from comove.sources.feeds import INDICATOR_FEED, PRICE_FEED
from comove.sources.price_files import NULL_MARKERS
from tests.support import frame, collect_sorted_rows

PRICE_FILE = (
    "Price,Close,Close,Volume,Low\nTicker,A,B,A,B\nDate,,,,\n2024-02-28,1.5,nan,100.0,-2e1\r\n"
    "2024-02-29,,3,9223372036854775807,inf\n\n2024-02-28,.5,,1e2,\n2024-12-31,7,8,9,10\n"
)
INDICATOR_RESPONSE = (
    '{"units": "a\\"b", "more": [1, {"x": null}], "observations": [{"date": "2024-02-29", "value": "1.5"}, '
    '{"value": -2e1, "note": [true], "date": "2024-01-31"}, {"date": "2024-02-29", "value": "."}, {}], "count": 4}'
)


def generate_corrupted_copies(text, tokens, seed):
    """Yield copies of the text, each with up to two random deletions, replacements or insertions."""
    rng = random.Random(seed)
    for _ in range(6000):
        corrupted = text
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:pos]
                + rng.choice(["", "", *tokens])
                + corrupted[pos + rng.choice([0, 1, 1, 5]) :]
            )
        yield corrupted


def is_date(text):
    try:
        return str(date.fromisoformat(text)) == text
    except (TypeError, ValueError):
        return False


def is_number(text):
    return bool(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
    ) and math.isfinite(float(text))


def read_price_file(body):
    """Return (close, low, volume) by symbol and date, and the rejection reasons by line number."""
    lines = [line.split(",") for line in re.split("\r?\n", body)]
    header = {line[0]: line[1:] for line in lines[:2]}
    labels = list(zip(header.get("Price", []), header.get("Ticker", []), strict=False))
    if (
        header.keys() != {"Price", "Ticker"}
        or not len(set(labels)) == len(lines[0]) - 1 == len(lines[1]) - 1
    ):
        return {}, {0: "bad_body"}
    quotes, rejects = {}, {}
    for line_no, (day, *cells) in enumerate(lines[3:], 4):
        non_null_cells = {
            label: cell
            for label, cell in zip(labels, cells, strict=False)
            if cell not in NULL_MARKERS
        }
        if [day, *cells] == [""]:
            continue
        if len(cells) != len(labels):
            rejects[line_no] = "bad_width"
        elif not is_date(day):
            rejects[line_no] = "bad_date"
        elif not all(map(is_number, non_null_cells.values())):
            rejects[line_no] = "bad_value"
        else:
            for symbol in set(header["Ticker"]):
                close, low, volume = (
                    non_null_cells.get((metric, symbol))
                    for metric in ("Close", "Low", "Volume")
                )
                fits_int64 = volume and -(2**63) <= int(Decimal(volume)) < 2**63
                quote = (
                    close and float(close),
                    low and float(low),
                    int(Decimal(volume)) if fits_int64 else None,
                )
                if quote != (None, None, None):
                    quotes[symbol, day] = quote
    return quotes, rejects


def read_reply(body):
    """Return the values by date, and the rejection reasons by observation number."""
    try:
        observations = json.loads(
            body, parse_float=str, parse_int=str, parse_constant=int
        )["observations"]
    except (KeyError, TypeError, ValueError):
        observations = None
    if not isinstance(observations, list) or not all(
        isinstance(item, dict) for item in observations
    ):
        return {}, {0: "bad_body"}
    values, rejects = {}, {}
    for item_no, item in enumerate(observations, 1):
        day, value = item.get("date"), item.get("value")
        if not is_date(day):
            rejects[item_no] = "bad_date"
        elif value in (None, "", "."):
            values[day,] = (None,)
        elif isinstance(value, str) and is_number(value):
            values[day,] = (float(value),)
        else:
            rejects[item_no] = "bad_value"
    return values, rejects


def assert_matches_reference_parser(feed, downloads, expected, columns):
    parsed = feed.parse(downloads)
    rejects = [
        (download_id, *reject)
        for download_id, (_, rejected) in enumerate(expected)
        for reject in rejected.items()
    ]
    rows = [
        (download_id, *key, *row)
        for download_id, (accepted, _) in enumerate(expected)
        for key, row in accepted.items()
    ]
    assert (
        collect_sorted_rows(feed.rejected(parsed), "download_id", "item_no", "reason")
        == rejects
    )
    # Add the download ID to the key so that rows are not deduplicated across downloads.
    keyed_by_download = parsed.withColumn(
        feed.key, F.struct(feed.key, feed.download_id)
    )
    accepted = feed.accepted(keyed_by_download).withColumn(
        feed.key, F.col(feed.key)[feed.key]
    )
    assert collect_sorted_rows(accepted, feed.download_id, *columns) == sorted(rows)


def test_price_parser_matches_reference_on_corrupted_files(spark):
    bodies = list(
        generate_corrupted_copies(
            PRICE_FILE, [*',.-+eE09 \n\r"Aé', "nan", "e999"], seed=1
        )
    )
    files = frame(
        spark,
        schemas.LANDING_SCHEMAS["price_files"],
        [(i, "2026-01-01", body) for i, body in enumerate(bodies)],
    )
    expected = list(map(read_price_file, bodies))
    assert_matches_reference_parser(
        PRICE_FEED, files, expected, ["symbol", "ts", "close", "low", "volume"]
    )


def test_indicator_parser_matches_reference_on_corrupted_responses(spark):
    bodies = list(
        generate_corrupted_copies(
            INDICATOR_RESPONSE,
            [*"{}[],:\"'\\ \n\t.-+e09/é", "null", "NaN", "\\u0031"],
            seed=2,
        )
    )
    rows = [(i, "S", "2026-01-01", body) for i, body in enumerate(bodies)]
    responses = frame(spark, schemas.LANDING_SCHEMAS["indicator_responses"], rows)
    assert_matches_reference_parser(
        INDICATOR_FEED, responses, list(map(read_reply, bodies)), ["ts", "value"]
    )
