"""Column expressions over short `array<double>` vectors.

Sums are unrolled, which Spark evaluates several times faster than `aggregate`.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Create an `array<double>` literal. All values must be finite."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def dot(vector: Column, weights: Iterable[float]) -> Column:
    """Compute the dot product of a vector column and constant weights."""
    return sum(vector[i] * float(weight) for i, weight in enumerate(weights))


def squared_distance(left: Column, right: Column, dimensions: int) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    diffs = (left[i] - right[i] for i in range(dimensions))
    return sum(diff * diff for diff in diffs)


def nearest_centroid(
    vector: Column, centroids: Mapping[int, Sequence[float]]
) -> Column:
    """Return a (`squared_distance`, `cluster_id`) struct for the nearest centroid, breaking ties by lowest ID."""
    (dimensions,) = {len(centroid) for centroid in centroids.values()}

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        distance = squared_distance(vector, centroid, dimensions)
        return F.struct(
            distance.alias("squared_distance"), cluster_id.alias("cluster_id")
        )

    cluster_ids = F.lit(list(centroids)).cast("array<bigint>")
    return F.array_min(
        F.zip_with(
            F.array(*map(vector_literal, centroids.values())),
            cluster_ids,
            build_candidate,
        )
    )
