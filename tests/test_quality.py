"""Tests for clustering metrics and the two-dimensional PCA projection."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tests.support import collect_points, pad_features
from tillwise.functions.frames import create_local_df
from tillwise.operators import quality
from tillwise.queries import features
from tillwise.schema import FEATURES


def make_labelled_points(spark, points, *clusterings):
    rows = zip(
        range(len(points)),
        pad_features(points).tolist(),
        np.array(clusterings).T.tolist(),
    )
    df = create_local_df(
        spark, rows, "customer_id bigint, vector array<double>, labels array<bigint>"
    )
    return df, quality.summarize_clusterings(df)


def test_metrics_handle_degenerate_clusterings(spark):
    df, _ = make_labelled_points(spark, [0.1] * 3, [0, 0, 1], [0, 0, 0], [0, 1, 2])
    assert quality.compute_clustering_metrics(df) == [
        (3, 2, 0, 1, 0),
        (3, 1, 0, None, None),
        (3, 3, 0, None, None),
    ]


def test_pca_matches_numpy_svd(spark, shop_dir, shop_points):
    _, points = collect_points(shop_points)
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    variance_ratios = singular_values[:2] ** 2 / (singular_values**2).sum()
    for component, feature, *values in features.pca_components(
        spark, shop_dir
    ).collect():
        loading = axes[component - 1, FEATURES.index(feature)]
        assert values == pytest.approx(
            [loading, variance_ratios[component - 1], variance_ratios.sum()]
        )

    coordinates = (
        features.pca_coordinates(spark, shop_dir).toPandas().sort_values("customer_id")
    )
    assert coordinates[["pc1", "pc2"]].to_numpy() == pytest.approx(
        points @ axes.T, abs=1e-9
    )
    centroids = (
        features.pca_centroids(spark, shop_dir).toPandas().sort_values("cluster_id")
    )
    cluster_means = coordinates.groupby("cluster_id")[["pc1", "pc2"]].mean()
    assert centroids[["pc1", "pc2"]].to_numpy() == pytest.approx(
        cluster_means.to_numpy()
    )
