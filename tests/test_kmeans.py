"""Tests for K-Means and the selection of k."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import pad_features, create_points_df, collect_sorted_rows
from tillwise.errors import NotEnoughDataError
from tillwise.operators import kmeans
from tillwise.operators.points import CustomerVectors


def test_centroids_are_independent_of_row_order_and_other_k_values(shop_points):
    shuffled = CustomerVectors(
        shop_points.table.repartition(7).sortWithinPartitions(F.rand(1)),
        shop_points.count,
    )
    assert (
        kmeans.fit_kmeans(shuffled, [3, 5])[5] == kmeans.fit_kmeans(shop_points, [5])[5]
    )


def test_ten_initializations_per_k_converge_on_all_customers_and_lowest_inertia_is_selected(
    shop_points, monkeypatch
):
    iterations, original_iterate = [], kmeans._iterate
    monkeypatch.setattr(
        kmeans,
        "_iterate",
        lambda *args: iterations.append(original_iterate(*args)) or iterations[-1],
    )
    for k, fit in kmeans.fit_kmeans(shop_points, [2, 8]).items():
        steps = [
            step
            for iteration in iterations
            for step in iteration
            if len(step.centres) == k
        ]
        converged_steps = [
            step for step in steps if step.movements.sum() <= kmeans.TOLERANCE
        ]
        assert (
            sum(len(step.centres) == k for step in iterations[0])
            == len(converged_steps)
            == 10
        )
        assert {step.sizes.sum() for step in steps} == {shop_points.count}
        assert fit.inertia == min(step.inertia for step in converged_steps)


def test_finds_rare_vectors_among_many_duplicates(spark, tiny_limits):
    points = create_points_df(spark, [0] * 900 + [1, 2, 3])
    assert np.array(
        list(kmeans.fit_kmeans(points, [4])[4].centres.values())
    ) == pytest.approx(pad_features([0, 1, 2, 3]))
    with pytest.raises(NotEnoughDataError, match="4 distinct"):
        kmeans.fit_kmeans(points, [5])


def test_recovers_from_initialization_with_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "starting_centres", lambda *_: [pad_features([0, 10, 999])]
    )
    fit = kmeans.fit_kmeans(create_points_df(spark, [0, 0, 10, 10, 20]), [3])[3]
    assert (list(fit.centres.values()), fit.inertia) == (
        pad_features([0, 10, 20]).tolist(),
        0,
    )


def test_refit_preserves_ids_and_empty_clusters_and_breaks_ties_by_lowest_id(spark):
    initial_centroids = dict(zip([30, 20, 10], pad_features([99, 1, 1]).tolist()))
    refitted = kmeans.refit_kmeans(create_points_df(spark, [0, 2]), initial_centroids)
    assert refitted == initial_centroids
    assert collect_sorted_rows(
        kmeans.assign_clusters(create_points_df(spark, [0, 2]).table, refitted),
        "cluster_id",
    ) == [(10,), (10,)]
