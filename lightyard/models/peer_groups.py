"""K-means clustering of wave shapers into peer groups with similar usage."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from lightyard.operators import history

FEATURES = ["mean_attenuation", "attenuation_range", "readings_per_poll", "n_ports"]

# Differences beyond this many decimal places are floating-point noise from summation order.
_DIGITS = 9
_DEVICES_PER_PARTITION = 20_000
_FINE_CLUSTERS = 64
_N_INIT = 200
_ITERATIONS = 12


def usage_features(wss_profile: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` for each wave shaper that has any finite attenuation."""
    per_poll = history.aggregate_snapshots(
        history.measured_readings(wss_profile),
        n=count("*"),
        total=F.sum("attenuation"),
        low=F.min("attenuation"),
        high=F.max("attenuation"),
        ports=collect_set("port_number"),
    ).select("*", posexplode("ports").alias("place", "port"))

    def once_per_poll(name: str) -> Column:
        return when(col("place") == 0, col(name))

    return per_poll.groupBy("device_id").agg(
        (F.sum(once_per_poll("total")) / F.sum(once_per_poll("n"))).alias(
            "mean_attenuation"
        ),
        (F.max("high") - F.min("low")).alias("attenuation_range"),
        avg(once_per_poll("n")).alias("readings_per_poll"),
        count_distinct("port").cast("int").alias("n_ports"),
    )


def with_clusters(devices: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id`` using k-means on standardized features, numbered by lowest device id.

    A single k-means run often converges to a poor local optimum, and restarts over all devices are
    expensive. Spark therefore preclusters the devices into a fixed number of fine clusters, and
    the restarts run on their centers (Guha et al., "Clustering data streams", 2003).
    """
    n_devices = devices.count()
    if not n_devices:
        return devices.withColumn("cluster_id", lit(0))
    points = devices.withColumn("point", _standardize_features(devices))
    centers = _fit_weighted_kmeans(*_precluster(points, n_devices), n_clusters)

    distances = array(*(_squared_distance(col("point"), center) for center in centers))
    clustered = points.withColumn(
        "group", array_position(distances, array_min(distances))
    )
    min_device_ids = dict(clustered.groupBy("group").agg(F.min("device_id")).collect())
    cluster_id = (
        array_position(
            lit(sorted(min_device_ids, key=min_device_ids.get)), col("group")
        )
        - 1
    )
    return clustered.select(
        *devices.columns, cluster_id.cast("int").alias("cluster_id")
    )


def _squared_distance(point: Column, center: np.ndarray) -> Column:
    return sum((point[axis] - value) ** 2 for axis, value in enumerate(center.tolist()))


def _standardize_features(devices: DataFrame) -> Column:
    moments = devices.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return array(
        *(
            (
                F.round((col(name) - mean) / stddev, _DIGITS)
                if round(stddev or 0.0, _DIGITS) > 0
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, moments)
        )
    )


def _precluster(points: DataFrame, n_devices: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centers and sizes of the non-empty fine clusters."""
    # Seeding samples per partition, so partitioning must not depend on files or Spark cluster size.
    repartitioned = (
        points.repartition(n_devices // _DEVICES_PER_PARTITION + 1, "device_id")
        .sortWithinPartitions("device_id")
        .select(array_to_vector("point").alias("features"))
    )
    # Unlike the default solver, "row" handles fewer distinct points than clusters.
    model = KMeans(k=_FINE_CLUSTERS, seed=0, initSteps=4, maxIter=5, solver="row").fit(
        repartitioned
    )
    sizes = np.array(model.summary.clusterSizes)
    non_empty = np.flatnonzero(sizes)
    return np.array(model.clusterCenters())[non_empty], sizes[non_empty]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centers across restarts of weighted k-means with k-means++ seeding."""
    rng = np.random.default_rng(0)

    def squared_distances(centers: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)

    def run_kmeans() -> list[np.ndarray]:
        centers, sampling_weights = [], weights
        while len(centers) < n_clusters and sampling_weights.any():
            centers.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(centers).min(axis=1)
        for _ in range(_ITERATIONS):
            nearest = squared_distances(centers).argmin(axis=1)
            for cluster in np.unique(nearest):
                centers[cluster] = np.average(
                    points, axis=0, weights=weights * (nearest == cluster)
                )
        return centers

    runs = (run_kmeans() for _ in range(_N_INIT))
    return np.array(
        min(runs, key=lambda centers: weights @ squared_distances(centers).min(axis=1))
    )
