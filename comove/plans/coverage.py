"""Monthly data coverage for each series, symbol and pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.calendar import (
    DateLike,
    date_literal,
    month_label,
    months_apart,
    to_month,
)
from comove.operators.joins import HotKeys, salted_join
from comove.operators.profiling import compute_coverage
from comove.operators.resample import resample
from comove.operators.selection import filter_since
from comove.plans.alignment import PAIR_KEYS
from comove.plans.history import START_DATE, get_latest_observations
from comove.plans.indicators import SERIES
from comove.sources.landing import LandingZone


def check_cutoff(indicators: DataFrame, cutoff: DateLike = START_DATE) -> DataFrame:
    """Compute each series' coverage over all dates and count its null values on or after ``cutoff``."""
    is_missing_since_cutoff = F.isnull("value") & (F.col("ts") >= date_literal(cutoff))
    aggregations = [F.count_if(is_missing_since_cutoff).alias("n_missing_since_cutoff")]
    return compute_coverage(
        get_latest_observations(indicators, start=None),
        "ts",
        "value",
        SERIES,
        aggregations,
    )


def check_cadence(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count monthly cadence violations by type for each series in ``observations`` or ``catalog``."""
    monthly_aggregations = {
        "n_dates": F.count("*"),
        "n_missing": F.count_if(F.isnull("value")),
        "n_off_first": F.count_if(F.dayofmonth("ts") > 1),
    }
    counts = (
        resample(observations, "ts", monthly_aggregations, SERIES)
        .groupBy(*SERIES)
        .agg(
            *(F.sum(name).alias(name) for name in monthly_aggregations),
            F.count_if(F.col("n_dates") > 1).alias("crowded_months"),
            (months_apart(F.max("period"), F.min("period")) + 1 - F.count("*")).alias(
                "absent_months"
            ),
        )
    )
    max_violation_count = F.greatest(
        "n_missing", "n_off_first", "crowded_months", "absent_months"
    )
    joined = (
        catalog.select("series_id", "frequency")
        .join(counts, "series_id", "full")
        .fillna(0)
    )
    return joined.withColumn(
        "is_clean_monthly", (F.col("n_dates") > 0) & (max_violation_count == 0)
    )


def summarise_pair_months(
    pairs: DataFrame,
    indicators: DataFrame,
    prices: DataFrame,
    start: DateLike | None = START_DATE,
) -> DataFrame:
    """Return each pair's ``indicator_months``, first and last price month, and ``joined_months``.

    Only dates are used, so downloads need no deduplication. Each scan aggregates directly to one row per series
    or symbol, with array size bounded by the number of months.
    """
    by_series = filter_since(indicators, "ts", start).groupBy("series_id")
    by_symbol = filter_since(prices, "ts", start).groupBy("symbol")
    indicator_months = by_series.agg(
        F.sort_array(F.collect_set(to_month("ts"))).alias("indicator_months")
    )
    date_ranges = by_symbol.agg(
        to_month(F.min("ts")).alias("first_price"),
        to_month(F.max("ts")).alias("last_price"),
    )
    with_date_ranges = salted_join(
        pairs, date_ranges, HotKeys(pairs, "symbol"), PAIR_KEYS, how="left"
    )
    joined = salted_join(
        with_date_ranges,
        indicator_months,
        HotKeys(pairs, "series_id"),
        PAIR_KEYS,
        how="left",
    )
    overlap = F.filter(
        "indicator_months",
        lambda month: month.between(F.col("first_price"), F.col("last_price")),
    )
    return joined.withColumn("joined_months", overlap)


def list_slider_options(pair_months: DataFrame) -> DataFrame:
    """Return the month labels, month count, and first and last month of each non-empty panel.

    Expects the output of :func:`summarise_pair_months`.
    """
    labelled = pair_months.where(F.size("joined_months") > 0).withColumn(
        "month_labels", F.transform("joined_months", month_label)
    )
    return labelled.select(
        "pair_id",
        F.size("month_labels").cast("long").alias("n_months"),
        F.element_at("month_labels", 1).alias("first_month"),
        F.element_at("month_labels", -1).alias("last_month"),
        "month_labels",
    )


def report_join_coverage(pair_months: DataFrame) -> DataFrame:
    """Count each pair's matched and unmatched months, and report which side is missing or lagging.

    Expects the output of :func:`summarise_pair_months`.
    """
    counts = pair_months.select(
        "pair_id",
        F.zeroifnull(F.array_size("joined_months")).cast("long").alias("n_joined"),
        F.zeroifnull(F.array_size("indicator_months")).alias("n_indicator"),
        F.zeroifnull(months_apart("last_price", "first_price") + 1).alias("n_price"),
        F.array_max("indicator_months").alias("last_indicator"),
        "last_price",
    )
    status = (
        F.when(F.isnull("last_indicator"), "no_indicator")
        .when(F.isnull("last_price"), "no_prices")
        .when(F.col("n_joined") == 0, "no_overlap")
        .when(F.col("last_indicator") < F.col("last_price"), "indicator_behind")
        .when(F.col("last_price") < F.col("last_indicator"), "prices_behind")
        .otherwise("level")
    )
    return counts.select(
        "pair_id",
        "n_joined",
        (F.col("n_indicator") - F.col("n_joined")).alias("n_indicator_only"),
        (F.col("n_price") - F.col("n_joined")).alias("n_price_only"),
        "last_indicator",
        "last_price",
        status.alias("status"),
    )


def _load_pair_months(landing: LandingZone) -> DataFrame:
    return summarise_pair_months(
        landing.pairs(), landing.indicators(), landing.prices()
    )


@query
def coverage_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date from which each indicator has no missing values, and validate the default start date."""
    return check_cutoff(LandingZone(spark, data_dir).indicators())


@query
def indicator_cadence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each series has exactly one value per month, dated the first, as the monthly join assumes."""
    landing = LandingZone(spark, data_dir)
    return check_cadence(
        get_latest_observations(landing.indicators()), landing.read("series_catalog")
    )


@query
def slider_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's slider options (sorted months) and default range (first and last month)."""
    return list_slider_options(_load_pair_months(LandingZone(spark, data_dir)))


@query
def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months each pair's join drops, and which pairs are empty or have a lagging side."""
    return report_join_coverage(_load_pair_months(LandingZone(spark, data_dir)))
