"""Approximate affinities from truncated neighbour lists, for catalogues too large to score every candidate.

Assuming zero similarity for unlisted pairs fails when one large buyer makes all products somewhat similar.
Instead, an unlisted pair is estimated as the purchased product's `floor` (the lowest similarity on its list)
times the candidate's `appeal`, a scale factor calibrated to preserve each product's true similarity total.
The lists are approximate and the totals need no pairwise work, so the full similarity matrix is never built.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.frames import join_skewed
from tillwise.functions.numeric import clamp, safe_divide, stable_sum
from tillwise.operators.affinity import AffinityFunction
from tillwise.operators.baskets import Baskets
from tillwise.operators.neighbor_lists import (
    NeighborLists,
    Scored,
    pack_lists,
    score_from_lists,
)
from tillwise.operators.neighbor_search import (
    SearchParams,
    search_neighbors,
    normalize_interactions,
)
from tillwise.sources.workspace import materialize

LIST_DEPTH = 64
# `products_per_buyer` must be large enough for a single buyer's top products to fill a neighbour list.
NEIGHBOR_SEARCH_PARAMS = SearchParams(buyers_per_product=16, products_per_buyer=72)


def estimate_affinities(
    interactions: DataFrame,
    depth: int = LIST_DEPTH,
    search: SearchParams = NEIGHBOR_SEARCH_PARAMS,
) -> AffinityFunction:
    """Approximate `exact_affinities`, taking candidates from each product's `depth` nearest neighbours under `search`."""
    normalized = normalize_interactions(interactions)
    last_similarity = F.when(F.col("rank_no") == depth, F.col("similarity")).otherwise(
        0.0
    )
    floor = F.max(last_similarity).over(Window.partitionBy("stock_code"))
    neighbors = materialize(
        search_neighbors(normalized, depth, search).withColumn("floor", floor)
    )
    tail_factors = materialize(
        _estimate_tail_similarities(neighbors, _similarity_totals(normalized))
    )
    appeals = tail_factors.select(F.col("owner").alias("neighbor"), "appeal")
    neighbor_lists = pack_lists(
        join_skewed(neighbors, appeals, "neighbor"), "similarity", "appeal"
    ).join(tail_factors, "owner")
    num_products = tail_factors.count()
    return lambda entries, n: score_from_lists(
        entries,
        neighbor_lists,
        num_products,
        depth,
        partial(_AffinityEstimator, depth=depth, n=n),
    )


def _similarity_totals(normalized: DataFrame) -> DataFrame:
    """Compute each product's `total` similarity to all others as dot(unit vector, sum of unit vectors) - 1."""
    customer_sums = normalized.groupBy("customer_id").agg(
        stable_sum(F.col("share")).alias("all_shares")
    )
    total = stable_sum(F.col("share") * F.col("all_shares")) - 1
    return (
        join_skewed(normalized, customer_sums, "customer_id")
        .groupBy("stock_code")
        .agg(total.alias("total"))
    )


def _estimate_tail_similarities(neighbors: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the `floor` (0 if the list is complete) and `appeal` for the `owner` of each neighbour list."""
    floors = neighbors.filter(F.col("rank_no") == 1).select("stock_code", "floor")
    listed_totals = neighbors.groupBy(F.col("neighbor").alias("stock_code")).agg(
        stable_sum(F.col("similarity")).alias("listed_total"),
        stable_sum(F.col("floor")).alias("listing_floors"),
    )
    unlisted_floor_sum = (
        floors.agg(stable_sum(F.col("floor"))).scalar()
        - F.col("floor")
        - F.col("listing_floors")
    )
    appeal = clamp(
        safe_divide(F.col("total") - F.col("listed_total"), unlisted_floor_sum),
        0.0,
        1.0,
    )
    products = (
        floors.join(totals, "stock_code")
        .join(listed_totals, "stock_code", "left")
        .fillna(0.0)
    )
    return products.select(
        F.col("stock_code").alias("owner"), "floor", appeal.alias("appeal")
    )


class _AffinityEstimator:
    """Estimates each customer's top `n` affinities and any explicitly requested ones."""

    def __init__(
        self, neighbor_lists: NeighborLists, tail_factors: pa.Table, depth: int, n: int
    ):
        self.lists = neighbor_lists
        self.depth = depth
        self.n = n
        self.floors, self.appeals = np.zeros((2, neighbor_lists.width))
        self.floors[neighbor_lists.owners], self.appeals[neighbor_lists.owners] = (
            tail_factors["floor"].to_numpy(),
            tail_factors["appeal"].to_numpy(),
        )
        self.appeals[neighbor_lists.neighbors] = neighbor_lists.values["appeal"]

    def __call__(self, baskets: Baskets) -> Scored:
        neighbor_lists = self.lists
        is_purchased = ~np.isnan(baskets.weights)
        customers, entry_cells = neighbor_lists.cells_of(baskets)
        purchased_cells = entry_cells[is_purchased]
        requested_cells = entry_cells[~is_purchased]
        weights = baskets.weights[is_purchased]
        floors = self.floors[purchased_cells % neighbor_lists.width]
        source_idx, neighbor_cells, neighbor_idx = neighbor_lists.unowned(
            purchased_cells, self.depth
        )
        cells, inverse_idx = np.unique(
            np.r_[neighbor_cells, requested_cells], return_inverse=True
        )
        customer_idx, product_idx = np.divmod(cells, neighbor_lists.width)

        baseline_scores = (
            np.bincount(
                purchased_cells // neighbor_lists.width,
                weights * floors,
                len(customers),
            )[customer_idx]
            * self.appeals[product_idx]
        )
        residuals = (
            neighbor_lists.values["similarity"][neighbor_idx]
            - floors[source_idx] * neighbor_lists.values["appeal"][neighbor_idx]
        )
        scores = baseline_scores + np.bincount(
            inverse_idx[: len(neighbor_cells)],
            weights[source_idx] * residuals,
            len(cells),
        )
        keep_mask = (
            neighbor_lists.mark_best(cells, scores, self.n)
            | np.isin(cells, requested_cells)
        ) & (scores > 0)
        return (
            customers[customer_idx[keep_mask]],
            product_idx[keep_mask],
            scores[keep_mask],
        )
