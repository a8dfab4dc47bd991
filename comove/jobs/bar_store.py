"""Incrementally update stored monthly bars, recomputing only the months affected by new downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import DateLike, clock_literal
from comove.operators.downloads import filter_as_of
from comove.operators.partitioning import partition_by
from comove.operators.selection import build_pushdown_filter, filter_since
from comove.operators.windows import ordered_window
from comove.plans.bars import SYMBOL, fill_bars_and_add_returns, roll_up
from comove.plans.history import START_DATE
from comove.sources.day_store import DayStore
from comove.sources.landing import LANDED_FILES_SCHEMA, LandingZone, check_setup
from comove.sources.schemas import (
    BAR_LEVELS,
    BAR_MEASURES,
    PRICES_SCHEMA,
    double_columns_ddl,
)
from comove.sources.table import Table
from comove.workspace import released_stashes, materialize, make_work_path

_BAR_KEY = ["symbol", "period"]
_INTRA_MONTH_COLUMNS = ["n_days", *BAR_LEVELS, "px_range_pct"]


class BarStore:
    """Storage for monthly bars from ``start`` onward, their current daily prices, and a log of processed files."""

    def __init__(
        self, spark: SparkSession, path: str, start: DateLike | None = START_DATE
    ):
        self.start = start
        bars_schema = f"symbol string, period date, n_days bigint, {double_columns_ddl(BAR_MEASURES)}, merge_action string"
        self.bars = Table(spark, f"{path}/bars", bars_schema, _BAR_KEY)
        self.days = DayStore(spark, f"{path}/days", PRICES_SCHEMA, SYMBOL)
        self.files = Table(spark, f"{path}/files", LANDED_FILES_SCHEMA)

    def read(self) -> DataFrame:
        return self.bars.read().drop("merge_action")

    @released_stashes()
    def merge(self, downloads: DataFrame) -> DataFrame:
        """Merge new, late-arriving or duplicate price downloads and return the upserted bars.

        Each bar has a ``merge_action`` of 'inserted' or 'recomputed'. An affected month is recomputed from all its
        daily rows, since a correction can lower a high. The next month is also recomputed, as its return may change.
        """
        recomputed = materialize(
            self.days.merge_months(filter_since(downloads, "ts", self.start), roll_up),
            "redone-bars",
        )
        symbols = recomputed.select("symbol").distinct()
        return self.bars.upsert(
            _diff_bars(
                self.bars.lookup(symbols, build_pushdown_filter(symbols, "symbol")),
                recomputed,
            )
        )


def _diff_bars(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    def tag_bars(bars: DataFrame, is_recomputed: bool) -> DataFrame:
        return bars.select(
            *_BAR_KEY,
            F.struct(*_INTRA_MONTH_COLUMNS).alias("bar"),
            F.lit(is_recomputed).alias("is_redone"),
        )

    combined = partition_by(
        tag_bars(stored, False).unionByName(tag_bars(recomputed, True)), "symbol"
    )
    merged = combined.groupBy(*_BAR_KEY).agg(
        F.max_by("bar", "is_redone").alias("bar"),
        F.bool_or("is_redone").alias("is_redone"),
        F.bool_or(~F.col("is_redone")).alias("was_stored"),
    )
    bars = fill_bars_and_add_returns(
        merged.select(*_BAR_KEY, "bar.*", "is_redone", "was_stored")
    )
    is_affected = F.col("is_redone") | F.lag("is_redone").over(ordered_window(SYMBOL))
    action = F.when(F.col("was_stored"), F.when(is_affected, "recomputed")).otherwise(
        "inserted"
    )
    return bars.select(
        *_BAR_KEY, "n_days", *BAR_MEASURES, action.alias("merge_action")
    ).dropna(subset="merge_action")


def run_bar_merge(landing: LandingZone, output: str) -> DataFrame:
    """Merge unprocessed price files into the store at ``output``, regardless of when their rows were fetched.

    A new store is first seeded with the bars as of the last refresh, so the result shows what has changed since.
    Files are marked as processed only after their bars are written, so they are reprocessed after an interrupted
    run. Returns all bars, with unaffected ones marked 'kept'.
    """
    check_setup(landing, output, "prices")
    store = BarStore(landing.spark, output)
    landed_files = landing.files("prices")
    new_files = landed_files.join(store.files.read(), landed_files.columns, "left_anti")
    new_prices = landing.read_files(
        "prices", [file.path for file in new_files.select("path").collect()]
    )
    if not store.days.live_versions():
        last_refresh = landing.last_refresh()
        store.merge(filter_as_of(new_prices, last_refresh))
        new_prices = new_prices.where(F.col("fetched_at") > clock_literal(last_refresh))
    changes = store.merge(new_prices)
    store.files.upsert(new_files)
    return (
        store.read()
        .join(changes.select(*_BAR_KEY, "merge_action"), _BAR_KEY, "left")
        .fillna({"merge_action": "kept"})
    )


@query
def bars_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all later downloads into the bars as of the last refresh and return each bar with its merge action."""
    return run_bar_merge(LandingZone(spark, data_dir), make_work_path(spark, "bars"))
