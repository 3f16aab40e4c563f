"""Customer feature vectors and multi-pass aggregation over them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import (
    nearest_centroid_indices,
    to_single_row_list,
    sum_rows_by_label,
    to_matrix,
)
from tillwise.functions.numeric import stable_sum
from tillwise.functions.tasks import task_count

TASK_POINTS = (250, 500_000)
# Up to this many tasks, partial sums are collected directly to the driver; above it, a shuffle reduces them first.
DIRECT_TASKS = 64


@dataclass(frozen=True)
class CustomerVectors:
    """A DataFrame with `customer_id` and `vector` columns, and its row count."""

    table: DataFrame
    count: int

    def draw_distinct(self, size: int, seed: int) -> np.ndarray:
        """Sample up to `size` distinct vectors. The sample depends on customer ids, never on row order."""
        hashed = self.table.groupBy("vector").agg(
            F.min(F.xxhash64(F.lit(seed), "customer_id")).alias("lot")
        )
        return np.array(
            [row.vector for row in hashed.orderBy("lot", "vector").take(size)]
        )

    def ordered(self) -> "OrderedPoints":
        """Partition and sort the vectors by customer id so that sums over them are bitwise reproducible."""
        num_tasks = task_count(self.table, self.count, *TASK_POINTS)
        ordered = self.table.repartition(num_tasks, "customer_id").sortWithinPartitions(
            "customer_id"
        )
        return OrderedPoints(ordered.select("vector"), num_tasks)

    @contextmanager
    def cached(self) -> Iterator["OrderedPoints"]:
        """Cache the `ordered` vectors for multiple passes. Lost partitions are recomputed in the same order."""
        ordered = self.ordered()
        ordered.vectors.persist()
        try:
            yield ordered
        finally:
            ordered.vectors.unpersist()


@dataclass(frozen=True)
class OrderedPoints:
    """Vectors in a deterministic order across `tasks` partitions."""

    vectors: DataFrame
    tasks: int

    def total(self, batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `batch_fn` to each batch's point matrix and sum the flattened results in a single pass."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                batch_fn(to_matrix(batch["vector"])).ravel() for batch in batches
            )
            if isinstance(sums, np.ndarray):
                yield pa.record_batch({"sums": to_single_row_list(sums)})

        partials = self.vectors.mapInArrow(sum_partition, "sums array<double>")
        if self.tasks <= DIRECT_TASKS:
            return to_matrix(partials.toArrow()["sums"]).sum(axis=0)
        sums = (
            partials.select(F.posexplode("sums"))
            .groupBy("pos")
            .agg(stable_sum(F.col("col")).alias("total"))
        )
        return sums.toArrow().sort_by("pos")["total"].to_numpy()

    def summarize(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and count of the points nearest to each centroid."""

        def sum_by_centroid(points: np.ndarray) -> np.ndarray:
            with_counts = np.column_stack([points, np.ones(len(points))])
            return sum_rows_by_label(
                nearest_centroid_indices(points, centroids), with_counts, len(centroids)
            )

        sums = self.total(sum_by_centroid).reshape(len(centroids), -1)
        return compute_group_means(centroids, sums[:, :-1], sums[:, -1]), sums[:, -1]


def compute_group_means(
    fallback: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute group means from sums and sizes, using the `fallback` row for empty groups."""
    return np.divide(
        sums, sizes[:, None], out=fallback.astype(float), where=sizes[:, None] > 0
    )
