"""Clustering of correlated indicators and symbols using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.functions.numeric import round_half_even
from comove.functions.statistics import pearson
from comove.operators.components import connected_components
from comove.operators.joins import HotKeys, salted_join
from comove.plans.alignment import CHANGE_COLUMNS, load_aligned_pairs
from comove.sources.landing import LandingZone
from comove.workspace import materialize

LINK_CORRELATION = 0.5
MIN_LINK_MONTHS = 12

# A node key is a type prefix followed by an id. Both prefixes have the same length, and series sort first.
_SERIES, _SYMBOL = "series", "symbol"


def find_strong_links(
    aligned: DataFrame, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Return distinct (series, symbol) pairs whose monthly changes have an absolute correlation >= ``threshold``."""
    pairs = aligned.groupBy("pair_id", "series_id", "symbol").agg(
        pearson(*CHANGE_COLUMNS, MIN_LINK_MONTHS).alias("swing_corr")
    )
    return (
        pairs.where(F.abs(round_half_even("swing_corr")) >= threshold)
        .select("series_id", "symbol")
        .distinct()
    )


def cluster_links(links: DataFrame) -> DataFrame:
    """Return each linked series and symbol with its degree, cluster size and cluster name (the smallest series id)."""
    endpoints = [
        F.concat(F.lit(_SERIES), "series_id").alias("one"),
        F.concat(F.lit(_SYMBOL), "symbol").alias("other"),
    ]
    edges = materialize(links.select(*endpoints), "links")
    degrees = (
        edges.select(F.explode(F.array("one", "other")).alias("node"))
        .groupBy("node")
        .count()
    )
    components = connected_components(edges, "one", "other")
    cluster_sizes = components.groupBy("root").agg(F.count("*").alias("cluster_size"))
    id_start = F.lit(len(_SERIES) + 1)
    return (
        salted_join(
            components, cluster_sizes, HotKeys(components, "root"), spread_by=["node"]
        )
        .join(degrees, "node")
        .select(
            F.substring("node", 1, len(_SERIES)).alias("kind"),
            F.substr("node", id_start).alias("name"),
            F.col("count").alias("n_links"),
            F.substr("root", id_start).alias("cluster_name"),
            "cluster_size",
        )
    )


@query
def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster indicators and symbols that are linked, directly or transitively, by strongly correlated changes."""
    return cluster_links(
        find_strong_links(load_aligned_pairs(LandingZone(spark, data_dir)))
    )
