"""Schema definitions for the landing tables and the panel."""

from __future__ import annotations

from collections.abc import Iterable

PRICE_FIELDS = ("open", "high", "low", "close")
QUOTE_FIELDS = (*PRICE_FIELDS, "volume")

# Bar levels are aggregated directly from daily rows; the remaining measures are derived from the levels.
BAR_LEVELS = (
    "px_open",
    "px_high",
    "px_low",
    "px_close",
    "px_avg_close",
    "px_avg_volume",
)
BAR_MEASURES = (*BAR_LEVELS, "px_return_pct", "px_range_pct")

# Panel measures in published column order.
PANEL_MEASURES = (
    "indicator",
    *BAR_MEASURES,
    "indicator_z",
    "px_close_z",
    "indicator_change_pct",
    "rolling_corr",
)

# In-memory size per stored byte of source data, relative to daily prices.
OBSERVATIONS_WEIGHT = 3
BARS_WEIGHT = 1 / 8
PANEL_WEIGHT = 1 / 2

PRICES_SCHEMA = (
    "symbol string, ts date, open double, high double, low double, close double, volume bigint, "
    "fetched_at timestamp_ntz"
)
INDICATORS_SCHEMA = "series_id string, ts date, value double, fetched_at timestamp_ntz"

_MONTH_RANGE_TYPE = "struct<first_month: string, last_month: string>"

LANDING_SCHEMAS = {
    "prices": PRICES_SCHEMA,
    "indicators": INDICATORS_SCHEMA,
    "price_files": "file_id bigint, fetched_at timestamp_ntz, body string",
    "indicator_responses": "response_id bigint, series_id string, fetched_at timestamp_ntz, body string",
    "series_pairs": "pair_id bigint, series_id string, symbol string",
    "instruments": "symbol string, market_id bigint, kind string, sector string, title string",
    "series_catalog": (
        "series_id string, market_id bigint, frequency string, units string, title string, notes string"
    ),
    "view_requests": (
        "request_id bigint, pair_id bigint, requested_at timestamp_ntz, sync_all boolean, "
        f"global_range {_MONTH_RANGE_TYPE}, z_range {_MONTH_RANGE_TYPE}, corr_range {_MONTH_RANGE_TYPE}, pct_range {_MONTH_RANGE_TYPE}"
    ),
    "refresh_runs": "run_id bigint, run_at timestamp_ntz",
}


def double_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)
