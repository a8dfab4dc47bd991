"""Data quality checks for the feeds: invalid quotes, conflicting files and restated history."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import month_end
from comove.functions.statistics import first_present
from comove.operators.downloads import get_latest_records, with_previous_download
from comove.operators.partitioning import partition_by
from comove.operators.windows import before, ordered_window, expanding_window
from comove.plans.bars import SYMBOL
from comove.plans.history import get_latest_prices
from comove.sources.landing import LandingZone
from comove.sources.price_files import accepted_prices, parse_price_files
from comove.sources.schemas import PRICE_FIELDS, QUOTE_FIELDS

# Prices that differ by less than half a unit in the last published decimal place are treated as equal.
PRICE_TOLERANCE = 0.00005
JUMP_FACTOR = 4
MIN_STALE_DAYS = 10


def find_failed_checks(daily_prices: DataFrame) -> DataFrame:
    """Return one row per current daily record and failed ``check_name``. Null comparisons are not failures."""
    close = F.col("close")
    previous_close = F.col("_previous_close")
    checks = {
        "missing_price": reduce(or_, map(F.isnull, PRICE_FIELDS)),
        "not_positive": F.least(*PRICE_FIELDS) <= 0,
        "high_below_low": F.col("high") < F.col("low"),
        "outside_range": (F.greatest("open", "close") > F.col("high"))
        | (F.least("open", "close") < F.col("low")),
        "bad_volume": F.isnull("volume") | (F.col("volume") < 0),
        "jump": (close > 0)
        & (
            (close > JUMP_FACTOR * previous_close)
            | (previous_close > JUMP_FACTOR * close)
        ),
    }
    last_positive_close = F.last(F.when(close > 0, close), ignorenulls=True).over(
        before(SYMBOL, "ts")
    )
    invalid_rows = daily_prices.withColumn(
        "_previous_close", last_positive_close
    ).where(reduce(or_, checks.values()))
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    ).alias("check_name")
    return invalid_rows.select("symbol", "ts", failed_check, "fetched_at").where(
        F.isnotnull("check_name")
    )


def find_stale_quotes(
    daily_prices: DataFrame, min_days: int = MIN_STALE_DAYS
) -> DataFrame:
    """Find streaks of at least ``min_days`` quoted days with an unchanged close. Null closes are skipped."""
    symbol_window = ordered_window(SYMBOL, "ts")
    quotes = daily_prices.where(F.isnotnull("close")).withColumns(
        {
            "has_moved": ~F.col("close").eqNullSafe(F.lag("close").over(symbol_window)),
            "next_ts": F.lead("ts").over(symbol_window),
        }
    )
    last_change_ts = F.max(F.when(F.col("has_moved"), F.col("ts"))).over(
        expanding_window(SYMBOL, "ts")
    )
    return (
        quotes.withColumn("first_ts", last_change_ts)
        .groupBy("symbol", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_days"),
            F.max("close").alias("close"),
            F.bool_or(F.isnull("next_ts")).alias("is_ongoing"),
        )
        .where(F.col("n_days") >= min_days)
    )


def reconcile(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each symbol's incoming daily records that are new, match the stored record, or conflict with it."""
    # Deduplication already partitioned both sides by symbol and day, so a sort-merge join needs no extra shuffle.
    existing = stored.select(
        "symbol", "ts", F.struct(*QUOTE_FIELDS).alias("stored")
    ).hint("merge")
    stored_quote = F.col("stored")
    price_matches = [
        F.coalesce(
            F.abs(F.col(field) - stored_quote[field]) < PRICE_TOLERANCE,
            F.col(field).eqNullSafe(stored_quote[field]),
        )
        for field in PRICE_FIELDS
    ]
    is_match = reduce(
        and_, price_matches, F.col("volume").eqNullSafe(stored_quote["volume"])
    )
    compared = incoming.join(existing, ["symbol", "ts"], "left").withColumn(
        "agrees", F.when(stored_quote.isNotNull(), is_match)
    )
    conflict_ts = F.when(~F.col("agrees"), F.col("ts"))
    return compared.groupBy("symbol").agg(
        F.count("*").alias("n_incoming"),
        F.count_if(F.isnull("agrees")).alias("n_new"),
        F.count_if("agrees").alias("n_same"),
        F.count(conflict_ts).alias("n_conflict"),
        F.min(conflict_ts).alias("first_conflict"),
        F.max(conflict_ts).alias("last_conflict"),
    )


def find_restatements(prices: DataFrame) -> DataFrame:
    """Return one row per symbol and download that restated a previously downloaded close.

    A ``median_ratio`` far from 1 over many days indicates a stock split. A download has one row per day, so the
    median's aggregation buffer is bounded by the number of days.
    """
    closes = with_previous_download(
        prices.where(F.col("close") > 0), ["symbol", "ts"], "close", "previous"
    )
    is_restated = F.abs(F.col("close") - F.col("previous")) >= PRICE_TOLERANCE
    restated_ts = F.when(is_restated, F.col("ts"))
    return (
        closes.where(F.isnotnull("previous"))
        .groupBy("symbol", "fetched_at")
        .agg(
            F.count("*").alias("n_compared"),
            F.count(restated_ts).alias("n_restated"),
            F.min(restated_ts).alias("first_ts"),
            F.max(restated_ts).alias("last_ts"),
            F.median(F.when(is_restated, F.col("close") / F.col("previous"))).alias(
                "median_ratio"
            ),
        )
        .where(F.col("n_restated") > 0)
    )


def measure_revisions(indicators: DataFrame) -> DataFrame:
    """Count each series' initial values that were withdrawn or revised up or down, with mean and max revision size."""
    observations = indicators.groupBy("series_id", "ts").agg(
        first_present("value", "fetched_at").alias("first"),
        F.max_by("value", "fetched_at").alias("current"),
    )
    initial = F.col("first")
    current = F.col("current")
    abs_revision = F.when(current != initial, F.abs(current - initial))
    return (
        observations.where(initial.isNotNull())
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_observations"),
            F.count_if(current.isNull()).alias("n_withdrawn"),
            F.count_if(current > initial).alias("n_raised"),
            F.count_if(current < initial).alias("n_lowered"),
            F.avg(abs_revision).alias("mean_revision"),
            F.max(abs_revision).alias("max_revision"),
        )
    )


def measure_release_lags(indicators: DataFrame) -> DataFrame:
    """Summarise each series' lag in days from month end to the month's first downloaded value (negative if earlier).

    Months that ended before the series' first download are excluded, as backfilled data does not reflect release lag.
    """
    releases = indicators.groupBy("series_id", month_end("ts").alias("month_end")).agg(
        F.min("fetched_at").alias("first_fetched"),
        F.min(F.when(F.isnotnull("value"), F.col("fetched_at"))).alias("released"),
    )
    first_download_date = F.min(F.to_date("first_fetched")).over(
        Window.partitionBy("series_id")
    )
    lag_days = F.when(
        F.col("month_end") >= first_download_date,
        F.datediff(F.to_date("released"), "month_end"),
    )
    return (
        partition_by(releases, "series_id")
        .withColumn("lag_days", lag_days)
        .where(F.isnotnull("lag_days"))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_releases"),
            F.min("lag_days").alias("min_lag_days"),
            F.avg("lag_days").alias("mean_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


@query
def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes unchanged for ten or more days. Stale quotes understate volatility and cause null correlations."""
    return find_stale_quotes(
        get_latest_prices(LandingZone(spark, data_dir).prices(), start=None)
    )


@query
def indicator_release_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's release lag after month end, which indicates the panel's look-ahead bias."""
    return measure_release_lags(LandingZone(spark, data_dir).indicators())


@query
def price_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's new, matching and conflicting days in the raw price files before they are loaded."""
    landing = LandingZone(spark, data_dir)
    incoming = accepted_prices(parse_price_files(landing.read("price_files")))
    return reconcile(incoming, get_latest_records(landing.prices(), ["symbol", "ts"]))


@query
def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List downloads that restated earlier closes, such as corrections and splits, to explain changes in history."""
    return find_restatements(LandingZone(spark, data_dir).prices())


@query
def indicator_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and magnitude of revisions to each indicator's first downloaded values."""
    return measure_revisions(LandingZone(spark, data_dir).indicators())
