"""Nearest-neighbour search and clustering on ten-year death rate trajectories, to find peers and forecasting analogues."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.numbers import total
from panelworks.operators.figures import build_recent_trajectories
from panelworks.operators.neighbours import find_nearest_neighbours
from panelworks.presets import DEATH_RATE
from panelworks.sources.tables import Inputs
from panelworks.storage.scratch import materialize

TRAJECTORY_YEARS = 10


def _dct_basis(size: int) -> np.ndarray:
    """Return the orthonormal DCT-II basis, which concentrates a smooth series in its first few components."""
    basis = np.cos(np.pi * np.outer(np.arange(size), np.arange(size) + 0.5) / size)
    return basis / np.linalg.norm(basis, axis=1, keepdims=True)


def similar_trajectories(
    spark: SparkSession, input_dir: str, peers: int = 5, closest_cells: int = 6
) -> DataFrame:
    """Find each place's `peers` nearest neighbours by its log death rates over the last ten years.

    The search is approximate: each place is compared with at most a few thousand candidates, so large inputs may
    occasionally miss a true neighbour. Distances are exact. Places missing any of these years are excluded.
    """
    trajectories = build_recent_trajectories(
        Inputs(spark, input_dir).series(DEATH_RATE), TRAJECTORY_YEARS
    )
    points = trajectories.select(
        F.col("country").alias("name"), F.col("trajectory").alias("vector")
    )
    neighbours = find_nearest_neighbours(
        points, peers, _dct_basis(TRAJECTORY_YEARS), closest_cells=closest_cells
    )
    return neighbours.toDF("country", "peer_rank", "peer", "distance")


def trajectory_clusters(
    spark: SparkSession, input_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster places with k-means on their mean-centred log death rates over the last ten years."""
    trajectories = build_recent_trajectories(
        Inputs(spark, input_dir).series(DEATH_RATE), TRAJECTORY_YEARS
    )
    with_mean = trajectories.withColumn(
        "mean",
        F.aggregate("trajectory", F.lit(0.0), lambda acc, x: acc + x)
        / TRAJECTORY_YEARS,
    )
    centred = materialize(
        with_mean.select(
            "country",
            F.transform("trajectory", lambda value: value - F.col("mean")).alias(
                "shape"
            ),
        )
    )
    if centred.isEmpty():
        centroids = [np.zeros(TRAJECTORY_YEARS)]
    else:
        # The block solver fails if there are fewer distinct vectors than clusters.
        k_means = KMeans(k=clusters, seed=1, solver="row")
        centroids = k_means.fit(
            centred.select(array_to_vector("shape").alias("features"))
        ).clusterCenters()
    candidates = (
        F.struct(
            F.sqrt(
                total(
                    (F.col("shape")[i] - value) ** 2 for i, value in enumerate(centroid)
                )
            ).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
            F.lit(centroid).alias("centre"),
        )
        for cluster_id, centroid in enumerate(
            centroid.tolist() for centroid in centroids
        )
    )
    assigned = centred.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assigned.select(
        "country", "shape", "nearest.cluster_id", "nearest.centre", "nearest.distance"
    )
