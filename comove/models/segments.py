"""Segment pairs with k-means on the mean, standard deviation and latest value of their rolling correlation.

The features are bounded, so a coarse grid summarises any number of pairs in a few thousand cells. Building the grid
takes one Spark pass, and k-means is restarted many times on it. The best result is then refined with Lloyd iterations
over all pairs, usually in two or three more passes. Rows are not sampled, so the result does not depend on how the
input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comove.catalog import query
from comove.plans.panel import build_panel_from_landing
from comove.sources.landing import PANEL_INPUTS, LandingZone, check_setup
from comove.sources.table import publish
from comove.workspace import materialize, make_work_path

NUM_SEGMENTS = 4
MIN_CORRELATIONS = 12

# K-means has converged once at most this fraction of the pairs would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005

_FEATURES = ("mean_corr", "corr_std", "latest_corr")
_GRID_CELL_SIZE = 0.1
_NUM_RESTARTS = 16
_GRID_ITERATIONS = 30

Centroids = Sequence[Sequence[float]]


def summarise_correlations(panel: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and latest correlation for each pair with enough correlations."""
    return (
        panel.where(F.isnotnull("rolling_corr"))
        .groupBy("pair_id")
        .agg(
            F.count("*").alias("n_months"),
            F.avg("rolling_corr").alias("mean_corr"),
            F.stddev_samp("rolling_corr").alias("corr_std"),
            F.max_by("rolling_corr", "period").alias("latest_corr"),
        )
        .where(F.col("n_months") >= MIN_CORRELATIONS)
        .drop("n_months")
    )


def assign_segments(points: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment``, numbered 1 to ``k`` by ascending mean correlation.

    There are fewer than ``k`` segments if there are fewer than ``k`` distinct points.
    """
    centroids = _init_centroids_on_grid(points, k)
    if not centroids:
        return points.withColumn("segment", F.lit(1))
    clusters = _run_kmeans_step(points, centroids, centroids)
    while True:
        while len(clusters) < k and any(
            cluster.lowest != cluster.highest for cluster in clusters
        ):
            centroids = _split_widest_cluster(clusters)
            clusters = _run_kmeans_step(points, centroids, centroids)
        centroids, means = [centroids[cluster.centre] for cluster in clusters], [
            cluster.mean for cluster in clusters
        ]
        # The next iteration also counts reassignments, so the convergence check needs no separate pass.
        clusters = _run_kmeans_step(points, means, centroids)
        if sum(c.n_moved for c in clusters) <= CONVERGENCE_THRESHOLD * sum(
            c.n_points for c in clusters
        ):
            return points.withColumn(
                "segment",
                F.get(F.lit(_rank_centroids(means)), _nearest_centroid(centroids)),
            )
        centroids = means


def _split_widest_cluster(clusters: Sequence[Row]) -> Centroids:
    """Add a centroid by replacing the mean of the cluster with the highest inertia with two of its points."""
    widest = max(
        (c for c in clusters if c.lowest != c.highest), key=lambda c: c.scatter
    )
    return [
        *(cluster.mean for cluster in clusters if cluster is not widest),
        widest.lowest,
        widest.highest,
    ]


def _rank_centroids(centroids: Centroids) -> list[int]:
    """Return each centroid's 1-based ascending rank. Rounding stops floating-point noise from breaking ties."""
    return (np.lexsort(np.round(centroids, 12).T[::-1]).argsort() + 1).tolist()


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to each row. Ties go to the lowest index."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (F.col(feature) - coord) ** 2
            for feature, coord in zip(_FEATURES, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _run_kmeans_step(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Assign points to their nearest centroid and collect per-cluster statistics in one pass.

    ``n_moved`` counts the points that ``prev_centroids`` assigned to a different cluster.
    """
    point = F.array(*_FEATURES)
    labelled = points.withColumns(
        {
            "centre": _nearest_centroid(centroids),
            "earlier": _nearest_centroid(prev_centroids),
        }
    )
    clusters = labelled.groupBy("centre").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("centre") != F.col("earlier")).alias("n_moved"),
        F.when(F.min(point) == F.max(point), F.min(point))
        .otherwise(F.array(*map(F.avg, _FEATURES)))
        .alias("mean"),
        (sum(map(F.var_pop, _FEATURES)) * F.count("*")).alias("scatter"),
        F.min(point).alias("lowest"),
        F.max(point).alias("highest"),
    )
    return sorted(clusters.collect())


def _init_centroids_on_grid(points: DataFrame, k: int) -> Centroids:
    """Return the best centroids from several weighted k-means++ runs on the occupied cells (at most 21 x 11 x 21)."""
    cell_counts = (
        points.groupBy(
            *(F.rint(F.col(feature) / _GRID_CELL_SIZE) for feature in _FEATURES)
        )
        .count()
        .collect()
    )
    grid = np.array(sorted(cell_counts), dtype=float).reshape(-1, len(_FEATURES) + 1)
    cells = grid[:, :-1] * _GRID_CELL_SIZE
    weights = grid[:, -1]
    if len(cells) <= k:
        return cells.tolist()

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_kmeans(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids = cells[:0]
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        map(fit_kmeans, range(_NUM_RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    ).tolist()


def run_segmentation(landing: LandingZone, output: str) -> DataFrame:
    """Publish the segment centroids and sizes to ``output``, and return each pair's segment."""
    check_setup(landing, output, *PANEL_INPUTS)
    segmented = assign_segments(
        materialize(
            summarise_correlations(build_panel_from_landing(landing)), "coupling"
        )
    )
    means = [F.avg(feature).alias(feature) for feature in _FEATURES]
    centroids = segmented.groupBy("segment").agg(F.count("*").alias("n_pairs"), *means)
    publish(centroids, output, key=["segment"])
    return segmented


@query
def pair_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairs into four segments by the mean, standard deviation and latest value of their correlation."""
    return run_segmentation(
        LandingZone(spark, data_dir), make_work_path(spark, "segments")
    )
