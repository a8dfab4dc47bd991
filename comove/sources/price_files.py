"""Parser for raw price downloads: comma-separated text with a two-level header.

::

    Price,Close,Close,Volume,Volume
    Ticker,AAA,BBB,AAA,BBB
    Date,,,,
    2026-05-19,70.88,,1200,

The first two lines may come in either order. Parsing is case-sensitive, with no quote handling or trimming.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.text import DECIMAL_NUMBER, parse_strict_date, whole_part
from comove.operators.downloads import get_latest_records
from comove.sources.rejects import body_rejection_reason
from comove.sources.schemas import PRICE_FIELDS, QUOTE_FIELDS

HEADER_LINES = 3

# Cell values that are parsed as null.
NULL_MARKERS = ("", "nan", "inf", "-inf")

# Matches a cell that is neither a null marker nor a number. One regex search per line is much faster than one per cell.
_MALFORMED_CELL = rf",(?!(?:{'|'.join(NULL_MARKERS)}|{DECIMAL_NUMBER})(?:,|\z))"


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Parse price files into one row per valid line and symbol, plus one per rejected line or file.

    ``item_no`` is the line number, or 0 for a rejected file. Rejected rows have ``reason`` and ``raw_text`` set.
    Parsing uses only narrow transformations, so file bodies are never shuffled.
    """
    text, cells = F.col("text"), F.col("cells")
    rejection_reason = (
        F.when(F.col("item_no") == 0, body_rejection_reason(text))
        .when(F.size(cells) != F.col("width"), "bad_width")
        .when(F.isnull("ts"), "bad_date")
        .when(text.rlike(_MALFORMED_CELL) | _overflows(text), "bad_value")
    )
    lines_df = (
        _explode_data_lines(files_df)
        .withColumn("cells", F.split(text, ","))
        .withColumn("ts", parse_strict_date(F.get(cells, 0)))
        .withColumn("reason", rejection_reason)
    )

    def get_cell_value(field: str) -> Column:
        value = F.get(cells, field)
        return F.when(~value.isin(*NULL_MARKERS), value)

    return lines_df.select(
        "*", F.inline_outer(F.when(F.isnull("reason"), F.col("layout")))
    ).select(
        "file_id",
        "fetched_at",
        "item_no",
        "reason",
        F.when(F.isnotnull("reason"), text).alias("raw_text"),
        "symbol",
        "ts",
        *(get_cell_value(field).cast("double").alias(field) for field in PRICE_FIELDS),
        whole_part(get_cell_value("volume")).alias("volume"),
    )


def _overflows(line: Column) -> Column:
    """Check whether a number in a well-formed line overflows a double, which requires an exponent or 309+ digits."""
    candidates = F.regexp_extract_all(
        line, F.lit(r",[+-]?+([\d.]++[eE][^,]++|[\d.]{309,})")
    )
    may_overflow = (
        line.contains("e") | line.contains("E") | (F.octet_length(line) > 309)
    )
    return may_overflow & F.array_contains(candidates.cast("array<double>"), math.inf)


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, each with its line number and the file's ``width`` and ``layout``."""
    first_header, second_header = (
        F.split(F.get("lines", index), ",") for index in (0, 1)
    )
    is_metrics_first = F.get(first_header, 0) == "Price"
    metrics = F.col("metrics")
    symbols = F.col("symbols")
    labels = F.col("labels")
    is_valid_header = (
        (F.get(metrics, 0) == "Price")
        & (F.get(symbols, 0) == "Ticker")
        & (F.size(metrics) == F.size(symbols))
        & (F.size(F.array_distinct(labels)) == F.size(labels))
    )
    combined_header = F.zip_with(
        metrics, symbols, lambda metric, symbol: F.concat_ws(",", metric, symbol)
    )
    with_header_df = (
        files_df.withColumn("lines", F.split("body", "\r?\n"))
        .withColumns(
            {
                "metrics": F.when(is_metrics_first, first_header).otherwise(
                    second_header
                ),
                "symbols": F.when(is_metrics_first, second_header).otherwise(
                    first_header
                ),
            }
        )
        .withColumn("labels", F.slice(combined_header, 2, F.size(metrics)))
        .withColumn("is_sound", F.coalesce(is_valid_header, F.lit(False)))
    )
    with_layout_df = with_header_df.select(
        "file_id",
        "fetched_at",
        "is_sound",
        F.size(metrics).alias("width"),
        F.when(F.col("is_sound"), _parse_column_layout(symbols, labels)).alias(
            "layout"
        ),
        F.when(F.col("is_sound"), F.col("lines"))
        .otherwise(F.array("body"))
        .alias("texts"),
    )
    lines_df = with_layout_df.select(
        "*", F.posexplode_outer("texts").alias("index", "text")
    ).drop("texts")
    is_data_line = (F.col("index") >= HEADER_LINES) & (F.col("text") != "")
    item_no = F.when(F.col("is_sound"), F.col("index") + 1).otherwise(0)
    return lines_df.where(~F.col("is_sound") | is_data_line).withColumn(
        "item_no", item_no
    )


def _parse_column_layout(symbols: Column, labels: Column) -> Column:
    """Return one struct per symbol with the column index of each metric, or null if the metric is missing."""

    def find_column_index(field: str, symbol: Column) -> Column:
        position = F.array_position(
            labels, F.concat(F.lit(f"{field.title()},"), symbol)
        )
        return F.when(position > 0, position.cast("int")).alias(field)

    def build_symbol_layout(symbol: Column) -> Column:
        return F.struct(
            symbol.alias("symbol"),
            *(find_column_index(field, symbol) for field in QUOTE_FIELDS),
        )

    return F.transform(
        F.array_distinct(F.slice(symbols, 2, F.size(symbols))), build_symbol_layout
    )


def accepted_prices(parsed_df: DataFrame) -> DataFrame:
    """Return the latest downloaded valid row per symbol and day, breaking ties by highest file ID, then last line."""
    valid_df = parsed_df.dropna(how="all", subset=QUOTE_FIELDS).select(
        "symbol", "ts", *QUOTE_FIELDS, "fetched_at", "file_id", "item_no"
    )
    return get_latest_records(
        valid_df, ["symbol", "ts"], tiebreak=["file_id", "item_no"]
    ).drop("item_no")
