"""Dataset-wide statistics computed from fixed-size sketches and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.operators.windows import expanding_window, unbounded_window
from comove.plans.history import union_feeds
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import LandingZone

# A sketch of 2**14 buckets takes 16 kB and has a standard error of 0.8 percent.
SKETCH_BITS = 14

_DISTINCT_COUNT_KEYS = {
    "n_names": ["name"],
    "n_observations": ["name", "ts"],
    "n_downloads": ["name", "fetched_at"],
}


def estimate_feed_cardinality(feeds: DataFrame) -> DataFrame:
    """Count rows and estimate distinct names, observations and downloads per feed, by year and over 'all' years.

    A single scan builds yearly HyperLogLog sketches, which are merged to get the totals.
    """
    yearly_sketches = feeds.groupBy("feed", F.year("ts").alias("year")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name)
            for name, columns in _DISTINCT_COUNT_KEYS.items()
        ),
    )
    return (
        yearly_sketches.withColumn(
            "ts_year", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("feed", "ts_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_KEYS
            ),
        )
    )


def rank_latest_correlations(panel: DataFrame) -> DataFrame:
    """Return each pair's latest correlation and its cumulative distribution value over all pairs and months.

    Rounded correlations have at most 20,001 distinct values. Their histogram therefore fits in a single task, can
    be broadcast at any scale, and gives an exact result.
    """
    correlations = panel.where(F.isnotnull("rolling_corr"))
    cumulative_share = F.sum("count").over(
        expanding_window([], "rolling_corr")
    ) / F.sum("count").over(unbounded_window([], "rolling_corr"))
    cdf = (
        correlations.groupBy("rolling_corr")
        .count()
        .select("rolling_corr", cumulative_share.alias("share_at_or_below"))
    )
    latest = correlations.groupBy("pair_id").agg(
        F.max("period").alias("period"),
        F.max_by("rolling_corr", "period").alias("rolling_corr"),
    )
    return latest.join(F.broadcast(cdf), "rolling_corr").select(
        *latest.columns, "share_at_or_below"
    )


@query
def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct names, observations and downloads in the raw feeds, per year and overall."""
    landing = LandingZone(spark, data_dir)
    return estimate_feed_cardinality(
        union_feeds(landing.prices(), landing.indicators())
    )


@query
def approx_correlation_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile rank of each pair's latest correlation across all pairs and months."""
    return rank_latest_correlations(
        build_panel_from_landing(LandingZone(spark, data_dir))
    )
