"""Cluster cohesion and separation metrics, computed for several clusterings of the same customers at once."""

import math
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import to_matrix
from tillwise.functions.frames import collect_at_most, join_skewed
from tillwise.functions.numeric import stable_mean, stable_sum
from tillwise.functions.tasks import hash_bucket, replicate_to_tiles
from tillwise.functions.vectors import squared_distance
from tillwise.schema import FEATURES
from tillwise.sources.workspace import materialize

# Default limit on the number of centroids sent to every task.
MAX_CLUSTERS = 1_000_000
BLOCK_CLUSTERS = 1000
# Distances below this are floating-point noise and are treated as zero.
DISTANCE_EPSILON = 1e-12
_CLUSTER_KEY = ("grouping", "cluster_id")


@dataclass(frozen=True)
class ClusteringSummary:
    """Cluster sizes and centroids for one clustering, in ascending cluster id order."""

    cluster_ids: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray

    def centres_by_id(self) -> dict[int, list[float]]:
        """Return the centroids keyed by cluster id, as K-Means expects."""
        return dict(zip(self.cluster_ids.tolist(), self.centres.tolist()))


class ClusteringMetrics(NamedTuple):
    """Metrics for one clustering. `calinski_harabasz` and `davies_bouldin` are None unless 2 <= clusters < members."""

    members: int
    clusters: int
    inertia: float
    calinski_harabasz: float | None
    davies_bouldin: float | None


def label_by_segments(vectors: DataFrame, segments: DataFrame) -> DataFrame:
    """Return `customer_id`, `vector` and `labels` for customers in `segments`, with their segment as the only label."""
    return vectors.join(segments, "customer_id").select(
        "customer_id", "vector", F.array("cluster_id").alias("labels")
    )


def explode_cluster_labels(labelled: DataFrame) -> DataFrame:
    """Explode `labels` into one row per customer and clustering: the index as `grouping`, the value as `cluster_id`."""
    return labelled.select(
        "*", F.posexplode("labels").alias("grouping", "cluster_id")
    ).drop("labels")


def _aggregate_clusters(labelled: DataFrame) -> DataFrame:
    centroid = F.array(
        *(stable_mean(F.col("vector")[index]) for index in range(len(FEATURES)))
    )
    return (
        explode_cluster_labels(labelled)
        .groupBy(*_CLUSTER_KEY)
        .agg(F.count("*").alias("size"), centroid.alias("centre"))
    )


def summarize_clusterings(
    labelled: DataFrame, max_clusters: int = MAX_CLUSTERS
) -> list[ClusteringSummary]:
    """Collect cluster sizes and centroids for each clustering. Raise if there are over `max_clusters` in total."""
    rows = sorted(
        collect_at_most(_aggregate_clusters(labelled), max_clusters, "clusters")
    )
    return [
        ClusteringSummary(*map(np.array, zip(*(row[1:] for row in cluster_rows))))
        for _, cluster_rows in groupby(rows, key=lambda row: row.grouping)
    ]


def compute_clustering_metrics(labelled: DataFrame) -> list[ClusteringMetrics]:
    """Compute inertia and the Calinski-Harabasz (1974) and Davies-Bouldin (1979) scores for each clustering.

    Centroids stay distributed, so their number is not limited. `labelled` is read twice; materialize it first.
    """
    squared_dist = squared_distance(F.col("vector"), F.col("centre"), len(FEATURES))
    clusters = materialize(
        join_skewed(
            explode_cluster_labels(labelled),
            _aggregate_clusters(labelled),
            _CLUSTER_KEY,
        )
        .withColumn("square", squared_dist)
        .groupBy(*_CLUSTER_KEY, "size", "centre")
        .agg(
            stable_sum(F.col("square")).alias("inertia"),
            stable_mean(F.sqrt("square")).alias("radius"),
        )
    )
    num_blocks = max(1, math.ceil(clusters.count() / BLOCK_CLUSTERS))
    tiles = replicate_to_tiles(
        clusters.withColumn("block", hash_bucket("cluster_id", num_blocks)), num_blocks
    ).groupBy("tile")
    tile_ratios = tiles.applyInArrow(
        _max_davies_bouldin_ratios, "grouping int, cluster_id bigint, overlap double"
    )
    max_ratios = tile_ratios.groupBy(*_CLUSTER_KEY).agg(
        F.max("overlap").alias("overlap")
    )
    weighted_centroid = [
        F.col("size") * F.col("centre")[index] for index in range(len(FEATURES))
    ]
    totals = (
        clusters.unionByName(max_ratios, allowMissingColumns=True)
        .groupBy("grouping")
        .agg(
            F.sum("size"),
            F.count("size"),
            F.when(
                F.max("radius") > DISTANCE_EPSILON, stable_sum(F.col("inertia"))
            ).otherwise(0.0),
            stable_mean(F.col("overlap")),
            stable_sum(
                sum(value * value for value in weighted_centroid) / F.col("size")
            ),
            F.array(*map(stable_sum, weighted_centroid)),
        )
    )
    return [_build_metrics(*row[1:]) for row in sorted(totals.collect())]


def _max_davies_bouldin_ratios(tile: pa.Table) -> pa.Table:
    """Return each cluster's maximum ratio of summed radii to centroid distance within its clustering and tile."""
    centroids = to_matrix(tile["centre"])
    radii = tile["radius"].to_numpy()
    clustering_ids = tile["grouping"].to_numpy()
    max_ratios = []
    for centroid, radius, clustering_id in zip(centroids, radii, clustering_ids):
        distances = np.linalg.norm(centroids - centroid, axis=1)
        is_comparable = (distances > DISTANCE_EPSILON) & (
            clustering_ids == clustering_id
        )
        max_ratios.append(
            ((radius + radii[is_comparable]) / distances[is_comparable]).max(
                initial=0.0
            )
        )
    return tile.select(_CLUSTER_KEY).append_column("overlap", pa.array(max_ratios))


def _build_metrics(
    n: int,
    k: int,
    inertia: float,
    davies_bouldin: float,
    centroid_ss: float,
    sums: list[float],
) -> ClusteringMetrics:
    if not 2 <= k < n:
        return ClusteringMetrics(n, k, inertia, None, None)
    between_ss = max(0.0, centroid_ss - math.sumprod(sums, sums) / n)
    return ClusteringMetrics(
        n,
        k,
        inertia,
        (between_ss / (k - 1)) / (inertia / (n - k)) if inertia else 1.0,
        davies_bouldin,
    )
