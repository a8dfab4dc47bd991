"""Wide-format price downloads, with one column per metric and symbol."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.functions.numeric import quoted
from comove.sources.landing import LandingZone, missing_as_null, reader_options
from comove.sources.schemas import QUOTE_FIELDS

WideColumns = Mapping[str, tuple[str, str]]


def parse_wide_columns(names: Iterable[str]) -> dict[str, tuple[str, str]]:
    """Map each column named like ``close_abc`` to its metric and upper-case symbol."""
    parts = {name: name.partition("_") for name in names}
    return {
        name: (metric, symbol.upper())
        for name, (metric, _, symbol) in parts.items()
        if metric in QUOTE_FIELDS and symbol
    }


def read_wide_prices(landing: LandingZone) -> DataFrame:
    """Read the wide landing table, discovering symbols from the files and using each metric's declared type."""
    wide_columns = parse_wide_columns(landing.columns("prices_wide"))
    fields = [
        f"{quoted(name)} {_get_metric_type(metric)}"
        for name, (metric, _) in wide_columns.items()
    ]
    schema = ", ".join(["ts date", "fetched_at timestamp_ntz", *fields])
    return landing.spark.read.load(
        landing.path("prices_wide"), landing.fmt, schema, **reader_options(landing.fmt)
    )


def flatten_prices(
    df: DataFrame, id_cols: Sequence[str], wide_columns: WideColumns | None = None
) -> DataFrame:
    """Unpivot to one row per input row and symbol, dropping all-null quotes. Requires no shuffle.

    ``id_cols`` lists the columns shared by all symbols. ``wide_columns`` maps each remaining column to its metric
    and symbol, and is inferred from the column names by default.
    """
    name_by_label = {
        label: name
        for name, label in (wide_columns or parse_wide_columns(df.columns)).items()
    }
    if not name_by_label:
        raise SetupError("The wide table has no column named like <metric>_<symbol>.")

    def get_metric_column(metric: str, symbol: str) -> Column:
        value = (
            F.col(quoted(name_by_label[metric, symbol]))
            if (metric, symbol) in name_by_label
            else F.lit(None)
        )
        return value.cast(_get_metric_type(metric)).alias(metric)

    quote_structs = [
        F.struct(
            F.lit(symbol).alias("symbol"),
            *(get_metric_column(metric, symbol) for metric in QUOTE_FIELDS),
        )
        for symbol in dict.fromkeys(symbol for _, symbol in name_by_label)
    ]
    long_df = missing_as_null(df.select(*id_cols, F.inline(F.array(*quote_structs))))
    return long_df.dropna(how="all", subset=list(QUOTE_FIELDS)).select(
        "symbol", *id_cols, *QUOTE_FIELDS
    )


def _get_metric_type(metric: str) -> str:
    return "bigint" if metric == "volume" else "double"
