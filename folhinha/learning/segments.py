"""Account segmentation by day-of-week activity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    struct,
)

from folhinha.learning import kernels
from folhinha.operators.calendar import Calendar
from folhinha.plans.lineage import materialize

_WEEKDAY_SHARE_COLUMNS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# At this resolution, seven shares that sum to 1 occupy at most 19,448 grid cells.
_GRID_STEPS = 10
_NUM_INITIALIZATIONS = 10
_REASSIGNMENT_TOLERANCE = 0.005
_SQUARED_DISTANCE_EPSILON = 1e-24


def cluster_weekday_profiles(
    entries: DataFrame, calendar: Calendar, num_segments: int = 4
) -> DataFrame:
    """Cluster accounts into ``num_segments`` segments using k-means on their seven weekday shares.

    ``distance`` is the squared distance from an account's shares to its segment's mean. Multiple
    initializations run on a fixed-size grid summary of all accounts, so only a few refinement
    iterations need to scan the account profiles.
    """
    profiles = materialize(
        _build_weekday_profiles(entries, calendar), "weekday-profiles"
    )
    centroids, means = _refine_centroids(
        profiles, _initialize_centroids(profiles, num_segments), num_segments
    )
    return profiles.withColumn("segment", _nearest_centroid(centroids)).select(
        "account_id",
        "entry_count",
        (col("saturday") + col("sunday")).alias("weekend_share"),
        "segment",
        get(_centroid_distances(means), "segment").alias("distance"),
    )


def _build_weekday_profiles(entries: DataFrame, calendar: Calendar) -> DataFrame:
    shares = (
        (count_if(F.weekday("Data") == weekday) / count("*")).alias(name)
        for weekday, name in enumerate(_WEEKDAY_SHARE_COLUMNS)
    )
    return (
        calendar.covered(entries.filter(col("account_id").isNotNull()), "booked_at")
        .groupBy("account_id")
        .agg(count("*").alias("entry_count"), *shares)
    )


def _initialize_centroids(profiles: DataFrame, num_segments: int) -> np.ndarray:
    grid_key = array(
        *(floor(col(share) * _GRID_STEPS) for share in _WEEKDAY_SHARE_COLUMNS)
    )
    grid_cells = sorted(
        profiles.groupBy(grid_key).agg(*_cluster_aggregates()).collect()
    )
    if not grid_cells:
        return np.zeros((1, len(_WEEKDAY_SHARE_COLUMNS)))
    points, weights = (
        np.array([row[name] for row in grid_cells]) for name in ("mean", "accounts")
    )
    return kernels.fit_best_centroids(
        points, weights, num_segments, _NUM_INITIALIZATIONS
    )


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until reassignments are within tolerance; return the centroids and cluster means.

    Each iteration runs one aggregation. If there are too few clusters, the account farthest from
    its centroid seeds a new one.
    """
    prev_centroids = None
    while True:
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids) != col("segment")
        )
        seed_candidate = struct(
            array_min(_centroid_distances(centroids)), array(*_WEEKDAY_SHARE_COLUMNS)
        )
        clusters = sorted(
            profiles.withColumn("segment", _nearest_centroid(centroids))
            .groupBy("segment")
            .agg(
                *_cluster_aggregates(),
                count_if(is_reassigned).alias("moved"),
                F.max(seed_candidate).alias("far"),
            )
            .collect()
        )
        if not clusters:
            return centroids, centroids
        means = np.array([cluster.mean for cluster in clusters])
        reassignment_rate = sum(cluster.moved for cluster in clusters) / sum(
            c.accounts for c in clusters
        )
        max_distance, farthest_point = max(cluster.far for cluster in clusters)
        if len(clusters) < len(centroids):
            prev_centroids, centroids = None, means
        elif reassignment_rate > _REASSIGNMENT_TOLERANCE:
            prev_centroids, centroids = centroids, means
        elif len(centroids) < num_segments and max_distance > _SQUARED_DISTANCE_EPSILON:
            prev_centroids = None
            centroids = np.vstack([centroids, farthest_point])
        else:
            return prev_centroids, centroids


def _cluster_aggregates() -> list[Column]:
    return [
        count("*").alias("accounts"),
        array(*map(avg, _WEEKDAY_SHARE_COLUMNS)).alias("mean"),
    ]


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Return an array column of squared distances from a row's weekday shares to each centroid."""

    def squared_distance_sql(centroid: list[float]) -> str:
        diffs = (
            f"({share} - {value!r}D)"
            for share, value in zip(_WEEKDAY_SHARE_COLUMNS, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return array(
        *(expr(squared_distance_sql(centroid)) for centroid in centroids.tolist())
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
