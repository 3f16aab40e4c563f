"""Brute-force reference implementations used to verify the distributed clustering computations."""

import numpy as np


def pairwise_distances(left, right):
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def silhouette_samples(points, labels):
    distances = pairwise_distances(points, points)
    scores = []
    for row, label in enumerate(labels):
        n_peers = (labels == label).sum() - 1
        intra = distances[row, labels == label].sum() / max(n_peers, 1)
        inter = min(
            distances[row, labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_peers and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def clustering_scores(points, labels):
    """Return the silhouette, Calinski-Harabasz and Davies-Bouldin scores."""
    ids = np.unique(labels)
    centroids = compute_centroids(points, labels)
    within_ss = inertia(points, labels)
    between_ss = points.var(axis=0).sum() * len(points) - within_ss
    radii = np.array(
        [
            pairwise_distances(points[labels == label], centroid[None]).mean()
            for label, centroid in zip(ids, centroids)
        ]
    )
    centroid_distances = pairwise_distances(centroids, centroids) + np.diag(
        np.full(len(ids), np.inf)
    )
    return (
        silhouette_samples(points, labels).mean(),
        between_ss / (len(ids) - 1) / (within_ss / (len(points) - len(ids))),
        ((radii[:, None] + radii) / centroid_distances).max(axis=1).mean(),
    )


def run_lloyd(points, centroids):
    """Run Lloyd's algorithm and return the final centroids."""
    for _ in range(300):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else old
                for i, old in enumerate(centroids)
            ]
        )
        shift, centroids = ((updated - centroids) ** 2).sum(), updated
        if shift <= 1e-4:
            break
    return centroids


def best_inertia(points, k, n_init=10):
    """Return the lowest inertia over `n_init` k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(
            (
                pairwise_distances(points, run_lloyd(points, centroids)).min(axis=1)
                ** 2
            ).sum()
        )
    return min(inertias)


def ward_clustering(points):
    """Return Ward cluster labels for every k. Each label is the index of the cluster's first member."""
    centroids = points.astype(float)
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    costs = pairwise_distances(points, points) ** 2 / 2 + np.diag(
        np.full(len(points), np.inf)
    )
    labels_by_k = {len(points): labels}
    for k in range(len(points) - 1, 0, -1):
        a, b = sorted(np.unravel_index(costs.argmin(), costs.shape))
        centroids[a] = (sizes[a] * centroids[a] + sizes[b] * centroids[b]) / (
            sizes[a] + sizes[b]
        )
        sizes[a], sizes[b] = sizes[a] + sizes[b], 0
        new_costs = (
            sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * ((centroids - centroids[a]) ** 2).sum(axis=1)
        )
        costs[a] = costs[:, a] = np.where(sizes > 0, new_costs, np.inf)
        costs[b] = costs[:, b] = costs[a, a] = np.inf
        labels_by_k[k] = labels = np.where(labels == b, a, labels)
    return labels_by_k
