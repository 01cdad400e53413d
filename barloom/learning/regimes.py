"""Cluster all market days by their return and trading range.

Implements Lloyd's k-means with one aggregation per iteration. Spark ML's version initializes from
a random sample that depends on the partitioning, and needs dozens of iterations. This version
initializes from a histogram, so it is deterministic and usually converges in two iterations.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.functions.numbers import all_positive, clamp
from barloom.operators.bars import DAY_KEY, PRICE_COLUMNS
from barloom.storage import materialize

log = logging.getLogger(__name__)

Centroid = tuple[float, float]

_FEATURE_COLUMNS = ("move_pct", "range_pct")

# Both features span 40 percentage points, so the histogram has at most 401 * 401 bins.
_HISTOGRAM_DECIMALS = 1
_HISTOGRAM_MAX_ITERATIONS = 300

# Points within this squared distance are treated as identical.
_DISTANCE_EPSILON = 1e-18


@dataclass(frozen=True)
class Regimes:
    """Labelled market days (``rows``), plus each regime's size and centroid (mean move, range)."""

    rows: DataFrame
    sizes: list[int]
    centres: list[Centroid]


def market_regimes(
    daily: DataFrame, num_regimes: int = 4, tolerance: float = 0.005
) -> Regimes:
    """Assign a ``regime``, numbered by ascending mean return, to days with all prices positive.

    Iterates until the fraction of days that would change cluster is at most ``tolerance``.
    """
    features_df = daily.filter(all_positive(*PRICE_COLUMNS)).select(
        *DAY_KEY,
        clamp("daily_return_pct", -20.0, 20.0).alias("move_pct"),
        clamp((F.col("high") - F.col("low")) / F.col("open") * 100, 0.0, 40.0).alias(
            "range_pct"
        ),
    )
    features_df = materialize(features_df, "market-days")
    centroids = _fit_histogram_centroids(features_df, num_regimes)
    if not centroids:
        return Regimes(
            features_df.withColumn("regime", F.lit(None).cast("long")), [], []
        )

    clusters = _summarize_clusters(features_df, centroids, F.lit(None))
    while True:
        cluster_order = F.lit([cluster.number for cluster in clusters])
        regime = (
            F.array_position(cluster_order, _nearest_centroid(centroids).number) - 1
        )
        centroids = [(cluster.move_pct, cluster.range_pct) for cluster in clusters]
        sizes = [cluster.days for cluster in clusters]

        clusters = _summarize_clusters(features_df, centroids, regime)
        distance, *outlier = max(cluster.outlier for cluster in clusters)
        if len(centroids) < num_regimes and distance > _DISTANCE_EPSILON:
            centroids.append(tuple(outlier))
            clusters = _summarize_clusters(features_df, centroids, regime)
        elif sum(cluster.moved for cluster in clusters) <= tolerance * sum(sizes):
            break

    for regime_id, (size, centroid) in enumerate(zip(sizes, centroids, strict=True)):
        log.info(
            "regime %d: %d days, move %.2f%%, range %.2f%%", regime_id, size, *centroid
        )
    return Regimes(features_df.withColumn("regime", regime), sizes, centroids)


def _fit_histogram_centroids(df: DataFrame, num_regimes: int) -> list[Centroid]:
    """Run weighted k-means on histogram bins, initializing the clusters from return quantiles."""
    bins = (
        df.groupBy(*[F.round(name, _HISTOGRAM_DECIMALS) for name in _FEATURE_COLUMNS])
        .count()
        .collect()
    )
    if not bins:
        return []
    histogram = np.array(sorted(bins), dtype=float)
    points = histogram[:, :2]
    weights = histogram[:, 2]
    labels = ((np.cumsum(weights) - weights / 2) / weights.sum() * num_regimes).astype(
        int
    )
    for _ in range(_HISTOGRAM_MAX_ITERATIONS):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
        previous, labels = labels, ((points[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if np.array_equal(labels, previous):
            break
    return [tuple(centroid) for centroid in centroids.tolist()]


def _summarize_clusters(
    df: DataFrame, centroids: list[Centroid], prev_label: Column
) -> list[Row]:
    """Assign days to their nearest centroid and return cluster statistics, sorted by mean return.

    Means use decimal arithmetic so that they don't depend on row order.
    """
    assigned = df.withColumn("nearest", _nearest_centroid(centroids)).select(
        *_FEATURE_COLUMNS, "nearest.*"
    )
    clusters = assigned.groupBy("number").agg(
        *[
            F.avg(F.col(name).cast("decimal(15, 12)")).cast("double").alias(name)
            for name in _FEATURE_COLUMNS
        ],
        F.count("*").alias("days"),
        F.count_if(F.col("number") != prev_label).alias("moved"),
        F.max(F.struct("distance", *_FEATURE_COLUMNS)).alias("outlier"),
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (cluster.move_pct, cluster.range_pct)
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``number``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        dx, dy = (
            F.col(name) - coord
            for name, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        distance = dx * dx + dy * dy
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("number"))
        )
    return F.array_min(F.array(*candidates))
