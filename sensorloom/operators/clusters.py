"""Unsupervised clustering of movement levels, using k-means on two features per window.

MLlib's k-means initialises randomly and may leave clusters empty. This version of Lloyd's algorithm
initialises from intensity quantile buckets, can only improve on that split, and reseeds empty
clusters. Each iteration is one aggregation that returns k rows.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorloom.functions.times import floor_to
from sensorloom.operators.activity import WINDOW_KEY, WINDOW_MS
from sensorloom.schemas import SERIES_KEYS

Point = tuple[float, float]


def movement_points(samples: DataFrame, min_samples: int = 8) -> DataFrame:
    """Return the log-scaled mean (`intensity`) and stddev (`variation`) of magnitude per window."""
    return (
        samples.groupBy(*SERIES_KEYS, floor_to("time_ms", WINDOW_MS).alias("window_ms"))
        .agg(
            F.count("*").alias("n_samples"),
            F.log(F.avg("magnitude") + 0.01).alias("intensity"),
            F.log(F.stddev_pop("magnitude") + 0.01).alias("variation"),
        )
        .filter(F.col("n_samples") >= min_samples)
        .select(*WINDOW_KEY, "intensity", "variation")
    )


def fit_centroids(
    points: DataFrame, k: int = 5, tolerance: float = 0.005
) -> list[Point]:
    """Return `k` sorted centroids, each within `tolerance` of the mean of its assigned points.

    Returns fewer only if there are fewer than `k` distinct points. Checkpoint `points` first.
    """
    centroids = [
        _cluster_mean(bucket)
        for bucket in _summarise(points, _quantile_bucket(points, k), F.lit(0.0))
    ]
    while centroids:
        nearest = _nearest_centroid(centroids)
        clusters = _summarise(points, nearest.cluster_no, nearest.distance)
        nonempty_centroids = [centroids[cluster.cluster_no] for cluster in clusters]
        means = [_cluster_mean(cluster) for cluster in clusters]
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(nonempty_centroids) < k and max_distance > 0:
            centroids = sorted([*nonempty_centroids, tuple(farthest_point)])
        elif max(map(math.dist, nonempty_centroids, means)) <= tolerance:
            return nonempty_centroids
        else:
            centroids = sorted(means)
    return []


def with_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the index and coordinates of each point's nearest centroid."""
    assigned_points = points.withColumn(
        "cluster_no", _nearest_centroid(centroids).cluster_no
    )
    return assigned_points.withColumns(
        {
            f"centre_{name}": F.get(
                _centroid_coordinates(centroids, axis), F.col("cluster_no")
            )
            for axis, name in enumerate(("intensity", "variation"))
        }
    )


def _quantile_bucket(points: DataFrame, k: int) -> Column:
    """Assign each point to one of `k` roughly equal-sized buckets, ordered by intensity.

    Approximate quantiles would vary between runs. Exact ones are cheap here because the logarithm
    of a float has fewer than 100,000 distinct values when rounded to three decimals.
    """
    rounded_intensity = F.round("intensity", 3)
    boundaries = points.agg(
        F.percentile(rounded_intensity, [i / k for i in range(1, k + 1)])
    ).first()[0]
    return sum(
        ((rounded_intensity > boundary).cast("int") for boundary in boundaries or []),
        F.lit(0),
    )


def _centroid_coordinates(centroids: list[Point], axis: int) -> Column:
    return F.lit([centroid[axis] for centroid in centroids]).cast("array<double>")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = F.zip_with(
        _centroid_coordinates(centroids, 0),
        _centroid_coordinates(centroids, 1),
        lambda x, y: F.hypot(F.col("intensity") - x, F.col("variation") - y),
    )
    return F.array_min(
        F.transform(
            distances, lambda d, i: F.struct(d.alias("distance"), i.alias("cluster_no"))
        )
    )


def _summarise(points: DataFrame, cluster_no: Column, distance: Column) -> list[Row]:
    clusters = points.withColumn("cluster_no", cluster_no).groupBy("cluster_no")
    summary = clusters.agg(
        F.avg("intensity").alias("x"),
        F.avg("variation").alias("y"),
        F.max(F.struct(distance, "intensity", "variation")).alias("farthest"),
    )
    return sorted(summary.collect())


def _cluster_mean(cluster: Row) -> Point:
    """Return the cluster mean, rounded to remove floating-point noise from task completion order."""
    return round(cluster.x, 9), round(cluster.y, 9)
