"""Plan price backfills by finding the trading days on which a symbol's close is missing.

No exchange calendar is available, so each market's trading days are inferred from its symbols. Numbering those
days makes a gap show up as a jump in the sequence between a symbol's consecutive closes, which avoids joining
each symbol to its market's full calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import to_month
from comove.operators.downloads import get_latest_records
from comove.operators.partitioning import partition_by
from comove.operators.selection import filter_since
from comove.operators.windows import before, ordered_window, expanding_window
from comove.plans.bars import SYMBOL
from comove.plans.history import START_DATE
from comove.sources.landing import LandingZone, check_setup
from comove.sources.table import publish
from comove.workspace import released_stashes, materialize, make_work_path

_MARKET_KEY = ["market_id"]


def listed_days(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per symbol and date, based on the latest download, for symbols that have a market.

    Flags mark whether the row has a close and whether it is the symbol's first or last date.
    """
    latest_prices = get_latest_records(
        filter_since(prices, "ts", START_DATE).select(
            "symbol", "ts", "close", "fetched_at"
        ),
        ["symbol", "ts"],
    )
    markets = instruments.select("symbol", "market_id").dropna()
    symbol_window = ordered_window(SYMBOL, "ts")
    return (
        partition_by(latest_prices, "symbol")
        .join(markets, "symbol")
        .select(
            "market_id",
            "symbol",
            "ts",
            F.isnotnull("close").alias("has_close"),
            F.lag("ts").over(symbol_window).isNull().alias("is_first"),
            F.lead("ts").over(symbol_window).isNull().alias("is_last"),
        )
    )


def build_market_calendars(symbol_days: DataFrame) -> DataFrame:
    """Return the nearest trading days and their sequence numbers for each date on which a market has rows.

    A date is a trading day if at least half of the symbols whose date range includes it have a close. ``upcoming``
    and ``latest`` include the date itself, while ``following`` and ``preceding`` exclude it.
    """
    counts = symbol_days.groupBy("market_id", "ts").agg(
        *(F.count_if(flag).alias(flag) for flag in symbol_days.columns[3:])
    )
    cumulative_window = expanding_window(_MARKET_KEY, "ts")
    preceding_window = before(_MARKET_KEY, "ts")
    following_window = (
        Window.partitionBy(*_MARKET_KEY)
        .orderBy(F.desc("ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_listed = F.sum("is_first").over(cumulative_window) - F.zeroifnull(
        F.sum("is_last").over(preceding_window)
    )
    dates = counts.select(
        "market_id", "ts", (2 * F.col("has_close") >= n_listed).alias("is_trading")
    )

    next_trading_day_month = to_month(
        F.min(F.when(F.col("is_trading"), F.col("ts"))).over(following_window)
    )
    dates = dates.withColumn(
        "ends_month",
        F.col("is_trading") & ~next_trading_day_month.eqNullSafe(to_month("ts")),
    )
    trading_day = F.struct(
        "ts",
        F.count_if("is_trading").over(cumulative_window).alias("number"),
        F.count_if("ends_month").over(preceding_window).alias("ends_before"),
        F.count_if("ends_month").over(cumulative_window).alias("ends_through"),
    )
    numbered = dates.withColumn("day", F.when(F.col("is_trading"), trading_day))
    neighbours = {
        "preceding": F.max("day").over(preceding_window),
        "following": F.min("day").over(following_window),
    }
    nearest = {
        "latest": F.coalesce("day", "preceding"),
        "upcoming": F.coalesce("day", "following"),
    }
    return (
        numbered.withColumns(neighbours).withColumns(nearest).drop("ends_month", "day")
    )


def find_price_gaps(symbol_days: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return one row per gap: a maximal run of trading days without a close, within a symbol's date range."""
    has_trading_close = F.col("is_trading") & F.col("has_close")
    symbol_window = ordered_window(SYMBOL, "ts")
    with_calendar = partition_by(
        symbol_days.join(calendars, ["market_id", "ts"]), "symbol"
    )
    n_null_closes = F.count_if(F.col("is_trading") & ~F.col("has_close"))
    boundaries = with_calendar.select(
        "symbol",
        "ts",
        (has_trading_close | F.col("is_first")).alias("opens"),
        (has_trading_close | F.col("is_last")).alias("closes"),
        F.when(has_trading_close, F.col("following"))
        .otherwise(F.col("upcoming"))
        .alias("start"),
        F.when(has_trading_close, F.col("preceding"))
        .otherwise(F.col("latest"))
        .alias("end"),
        n_null_closes.over(before(SYMBOL, "ts")).alias("blanks_before"),
        n_null_closes.over(expanding_window(SYMBOL, "ts")).alias("blanks_through"),
    ).where("opens OR closes")

    # A gap is bounded by trading-day closes or by the symbol's first or last date. One row can be both boundaries.
    end_boundary = F.struct("end", "blanks_through")
    candidate_gaps = boundaries.withColumn(
        "next", F.coalesce(F.lead(end_boundary).over(symbol_window), end_boundary)
    ).where("opens")
    n_days = F.col("next.end.number") - F.col("start.number") + 1
    return candidate_gaps.where(n_days > 0).select(
        "symbol",
        F.col("start.ts").alias("first_ts"),
        F.col("next.end.ts").alias("last_ts"),
        n_days.alias("n_days"),
        (n_days - F.col("next.blanks_through") + F.col("blanks_before")).alias(
            "n_absent"
        ),
        (F.col("next.end.ends_through") - F.col("start.ends_before")).alias(
            "n_month_ends"
        ),
    )


@released_stashes()
def run_refetch_plan(landing: LandingZone, output: str) -> DataFrame:
    """Publish the date ranges to refetch. A missing month end also leaves that month's close stale."""
    check_setup(landing, output, "prices", "instruments")
    symbol_days = materialize(
        listed_days(landing.prices(), landing.read("instruments")), "listed-days"
    )
    return publish(
        find_price_gaps(symbol_days, build_market_calendars(symbol_days)),
        output,
        key=["symbol", "first_ts"],
    )


@query
def price_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading days to refetch because a symbol's close is missing."""
    return run_refetch_plan(
        LandingZone(spark, data_dir), make_work_path(spark, "refetch-plan")
    )
