"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays (Friedman 2001; Ke et al. 2017)."""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `bins` caps the bins per feature, and `l2` regularizes leaves with few rows."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    bins: int = 256
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, in heap order: node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the logit for each row, traversing all trees level by level with vectorized operations."""
        num_trees, num_internal = self.features.shape
        row_ids = np.arange(len(feature_matrix))[:, None]
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(feature_matrix), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    feature_matrix[row_ids, self.features[tree_ids, nodes]]
                    > self.thresholds[tree_ids, nodes]
                )
            )
        return self.base + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit an ensemble by minimizing log loss with Newton steps. With no training rows, it predicts probability 0.5."""
    bin_edges = [_compute_bin_edges(column, params.bins) for column in feature_matrix.T]
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix.T)
        ]
    )
    base_logit = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    num_internal = 2**params.depth - 1
    row_ids = np.arange(len(labels))
    logits = np.full(len(labels), base_logit)
    features, thresholds, leaves = [], [], []
    for _ in range(params.trees):
        probabilities = sigmoid(logits)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, 2**level, residuals, hessians, params
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_ids] > split_bins[nodes]
            )
            features.extend(split_features)
            thresholds.extend(
                bin_edges[f][b] if b < len(bin_edges[f]) else np.inf
                for f, b in zip(split_features, split_bins)
            )
        newton_steps = np.bincount(nodes, residuals, num_internal + 1) / (
            np.bincount(nodes, hessians, num_internal + 1) + params.l2
        )
        leaves.append(params.learning_rate * newton_steps)
        logits += leaves[-1][nodes]
    return TreeEnsemble(
        np.reshape(features, (-1, num_internal)),
        np.reshape(thresholds, (-1, num_internal)),
        np.array(leaves),
        base_logit,
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return fewer than `max_bins` midpoints between adjacent values, chosen at quantiles and in the widest gaps."""
    sorted_values = np.sort(values)
    gap_indices = np.flatnonzero(np.diff(sorted_values))
    if len(gap_indices) >= max_bins:
        quantile_indices = gap_indices[
            np.searchsorted(
                gap_indices, np.linspace(0, gap_indices[-1], max_bins * 3 // 4 - 1)
            )
        ]
        gap_indices = np.union1d(
            quantile_indices,
            np.argsort(-np.diff(sorted_values), kind="stable")[: max_bins // 4],
        )
    return (sorted_values[gap_indices] + sorted_values[gap_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. All bins go left if no split has any gain."""
    histogram_indices = binned + nodes * params.bins
    histogram_size = num_nodes * params.bins
    histograms = [
        [np.bincount(indices, weights, histogram_size) for indices in histogram_indices]
        for weights in (residuals, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), num_nodes, params.bins))
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    total = left[..., -1:]

    def score_leaf(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.l2)

    has_min_rows = np.minimum(left[2], total[2] - left[2]) >= params.min_leaf_rows
    gains = (
        has_min_rows * (score_leaf(left) + score_leaf(total - left) - score_leaf(total))
    ).reshape(num_nodes, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins)
