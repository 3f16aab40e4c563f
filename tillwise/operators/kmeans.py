"""K-Means with restarts, fitted for multiple values of k at once.

MLlib fits one initialization of one k per job, and its result depends on partitioning. Here all runs
for all k share each pass over the customers, and only per-centroid sums are collected. As in
k-means|| (Bahmani et al. 2012), a first pass reduces the customers to weighted summaries from which
the initial centroids are sampled. Each run then iterates to convergence on the full dataset.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import NotEnoughDataError
from tillwise.functions.arrays import (
    nearest_centroid_indices,
    sum_rows_by_label,
    to_list_array,
    to_matrix,
)
from tillwise.functions.vectors import nearest_centroid
from tillwise.operators.points import (
    OrderedPoints,
    CustomerVectors,
    compute_group_means,
)
from tillwise.operators.seeding import starting_centres

DEFAULT_SEED = 42
NUM_STARTS = 10
MAX_ITERATIONS = 300
# A run has converged when the sum of squared centroid shifts is at most this value.
TOLERANCE = 1e-4
SUMMARIES = 512
MOMENTUM = 0.8

Centroids = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class KMeansResult:
    """Centroids by cluster ID, and the inertia (sum of squared distances to the nearest centroid)."""

    centres: Centroids
    inertia: float


@dataclass(frozen=True)
class _Iteration:
    """A set of centroids and its cluster statistics from one pass over the customers."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    @property
    def movements(self) -> np.ndarray:
        return ((self.means - self.centres) ** 2).sum(axis=1)


def _iterate(cached: OrderedPoints, centre_sets: list[np.ndarray]) -> list[_Iteration]:
    """Run one Lloyd iteration for every set of centroids in a single pass over the customers."""

    def compute_cluster_sums(points: np.ndarray) -> np.ndarray:
        point_stats = np.asfortranarray(
            np.column_stack([points, np.ones(len(points)), (points**2).sum(axis=1)])
        )
        return np.vstack(
            [
                sum_rows_by_label(
                    nearest_centroid_indices(points, centroids),
                    point_stats,
                    len(centroids),
                )
                for centroids in centre_sets
            ]
        )

    def build_iteration(centroids: np.ndarray, totals: np.ndarray) -> _Iteration:
        sums = totals[:, :-2]
        sizes = totals[:, -2]
        squared_norm_sums = totals[:, -1]
        inertia = (
            squared_norm_sums.sum()
            - 2 * (sums * centroids).sum()
            + sizes @ (centroids**2).sum(axis=1)
        )
        return _Iteration(
            centroids,
            compute_group_means(centroids, sums, sizes),
            sizes,
            max(0.0, float(inertia)),
        )

    end_offsets = np.cumsum([len(centroids) for centroids in centre_sets])
    return list(
        map(
            build_iteration,
            centre_sets,
            np.split(
                cached.total(compute_cluster_sums).reshape(end_offsets[-1], -1),
                end_offsets[:-1],
            ),
        )
    )


def fit_kmeans(
    points: CustomerVectors,
    ks: Iterable[int],
    seed: int = DEFAULT_SEED,
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    min_distinct: int = 0,
) -> dict[int, KMeansResult]:
    """Return the best of `num_starts` runs for each k, with clusters numbered by their first coordinate.

    Raises `NotEnoughDataError` if there are fewer distinct vectors than the largest k or `min_distinct`.
    """
    ks = sorted(set(ks))
    pivots = points.draw_distinct(max(SUMMARIES, 2 * ks[-1]), seed)
    if len(pivots) < max(ks[-1], min_distinct):
        raise NotEnoughDataError(
            f"{len(pivots)} distinct customer vectors are too few for {ks[-1]} clusters"
        )
    with points.cached() as cached:
        summaries, weights = cached.summarize(pivots)
        initializations = []
        for k in ks:
            rng = np.random.default_rng([abs(seed), k])
            initializations.extend(
                starting_centres(summaries, weights, k, num_starts, rng)
            )
        finished_runs = _run_until_converged(
            cached, initializations, pivots, max_iterations
        )
    best_by_k = {
        len(step.centres): step
        for step in sorted(finished_runs, key=lambda step: -step.inertia)
    }
    return {
        k: KMeansResult(
            dict(enumerate(sorted(best_by_k[k].centres.tolist()))), best_by_k[k].inertia
        )
        for k in ks
    }


def _run_until_converged(
    cached: OrderedPoints,
    initializations: list[np.ndarray],
    pivots: np.ndarray,
    max_iterations: int,
) -> list[_Iteration]:
    """Run each initialization until convergence or `max_iterations` and return its final iteration.

    Centroids move to the cluster means plus `MOMENTUM` times the means' last shift, saving about two thirds of passes.
    A momentum step that increases inertia is reverted. The convergence criterion is that of standard Lloyd iteration.
    """
    finished_runs: list[_Iteration] = []
    active_runs: list[tuple[np.ndarray, _Iteration | None]] = [
        (centroids, None) for centroids in initializations
    ]
    for remaining in reversed(range(max_iterations)):
        (centre_sets, previous_steps), active_runs = zip(*active_runs), []
        for step, previous_step in zip(
            _iterate(cached, list(centre_sets)), previous_steps
        ):
            if not remaining or (
                step.sizes.all() and step.movements.sum() <= TOLERANCE
            ):
                finished_runs.append(step)
            elif previous_step and step.inertia > previous_step.inertia:
                active_runs.append((previous_step.means, None))
            elif not step.sizes.all():
                active_runs.append((_reseed_empty_cluster(step, pivots), None))
            else:
                active_runs.append(
                    (
                        step.means
                        + MOMENTUM * (step.means - (previous_step or step).means),
                        step,
                    )
                )
        if not active_runs:
            break
    return finished_runs


def _reseed_empty_cluster(step: _Iteration, pivots: np.ndarray) -> np.ndarray:
    """Move an empty cluster's centroid to the sampled point farthest from its nearest centroid."""
    centroids = step.means.copy()
    squared_distances = (
        (pivots - centroids[nearest_centroid_indices(pivots, centroids)]) ** 2
    ).sum(axis=1)
    centroids[step.sizes.argmin()] = pivots[squared_distances.argmax()]
    return centroids


def refit_kmeans(
    points: CustomerVectors, start: Centroids, max_iterations: int = MAX_ITERATIONS
) -> Centroids:
    """Run standard Lloyd iterations from `start`, preserving cluster IDs. Empty clusters keep their centroids."""
    cluster_ids = sorted(start)
    centroids = np.array([start[cluster_id] for cluster_id in cluster_ids], dtype=float)
    with points.cached() as cached:
        for _ in range(max_iterations):
            (step,) = _iterate(cached, [centroids])
            centroids = step.means
            if step.movements.sum() <= TOLERANCE:
                break
    return dict(zip(cluster_ids, centroids.tolist()))


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_id` of the centroid nearest to `vector` and the `distance` to it, without a shuffle."""
    # The generator blocks predicate pushdown, so a later filter on the cluster does not repeat the centroid search.
    nearest = vectors.select(
        "*", F.inline(F.array(nearest_centroid(F.col("vector"), centroids)))
    )
    return nearest.select(
        *vectors.columns, "cluster_id", F.sqrt("squared_distance").alias("distance")
    )


def nearest_labels(models: Iterable[Centroids]) -> Column:
    """Return an array column with the ID of the centroid nearest to `vector` in each model."""
    model_arrays = [
        (np.array(list(centroids)), np.array(list(centroids.values())))
        for centroids in models
    ]

    @F.arrow_udf("array<bigint>")
    def predict_labels(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_list_array(
            np.column_stack(
                [
                    cluster_ids[nearest_centroid_indices(matrix, centroids)]
                    for cluster_ids, centroids in model_arrays
                ]
            )
        )

    return predict_labels("vector")
