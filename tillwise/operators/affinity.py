"""Exact affinity scores: the weighted sum of an unpurchased product's similarities to a customer's basket.

A join would produce one row per purchased product and neighbour. Instead, this module multiplies the basket
and similarity matrices on a grid of stripes (customer partitions) by panels (candidate product partitions).
Each task keeps one panel in memory, streams the stripes, and emits only the products that could still be in
a customer's top N. No neighbours are dropped, and both panels and stripes are bounded in size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import islice, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import (
    concatenated_ranges,
    from_blob,
    nonzero_indices,
    to_single_row_list,
    ranks_in_runs,
    run_starts,
    index_in,
    to_blob,
    iter_weighted_chunks,
)
from tillwise.functions.frames import join_skewed
from tillwise.functions.tasks import (
    hash_bucket,
    group_by_task,
    explode_range,
    lane_count,
    parallelism,
    stream_cogroups,
)
from tillwise.operators.baskets import PACKED_SCHEMA, Baskets
from tillwise.operators.similarity import RANK_DECIMALS, ItemSimilarity, item_similarity
from tillwise.operators.tiles import Tile

# Minimum basket entries that justify a separate stripe, and maximum entries per stripe.
STRIPE_ENTRIES = (5_000, 1_000_000)
PANEL_CELLS = 7_000_000
PIECE_ENTRIES = 600
AFFINITY_SCHEMA = "customer_id bigint, stock_code string, affinity double"

_CONTRIBUTION_SCHEMA = (
    "customer_id bigint, stock_code string, because_of string, affinity_share double"
)
_PATCH_SCHEMA = "panel int, source_block int, sources array<string>, candidates array<string>, cosines binary"

# A scoring function fitted on purchases. Takes (entries, n) and returns the same output as `leading_affinities`.
AffinityFunction = Callable[[DataFrame, int], DataFrame]
_Sums = Iterator[tuple[np.ndarray, float]]


def exact_affinities(interactions: DataFrame) -> AffinityFunction:
    """Return `leading_affinities` bound to the item similarities of the materialized `interactions`."""
    return partial(leading_affinities, item_similarity(interactions))


def leading_affinities(
    similarity: ItemSimilarity, entries: DataFrame, n: int, chain: int = 1
) -> DataFrame:
    """Return positive affinities covering each customer's top `n` products and all requested products.

    `entries` has `customer_id`, `stock_code` and a `weight` for each purchased product. A null weight
    requests the affinity of an unpurchased product. `entries` is read twice, so materialize it first.

    IDs with the same `customer_id // chain` form a cumulative basket: each adds its weights to those of lower IDs.
    """
    num_panels, num_stripes = _compute_grid_shape(similarity, entries)
    stripe = hash_bucket(F.expr(f"customer_id DIV {chain}"), num_stripes)
    packed = group_by_task(
        entries.withColumn("stripe", stripe), "stripe", num_stripes
    ).applyInArrow(
        lambda rows: pa.table(
            {"stripe": rows["stripe"][:1], **Baskets.from_entries(rows).pack()}
        ),
        f"stripe int, {PACKED_SCHEMA}",
    )
    replicated = packed.withColumn("panel", explode_range(num_panels))
    return _cogroup_with_panels(
        similarity,
        replicated,
        num_panels,
        num_stripes,
        lambda patches: partial(_SimilarityPanel(patches, n).score, chain),
        AFFINITY_SCHEMA,
    )


def find_top_contributions(
    similarity: ItemSimilarity, purchases: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the top contributing product (`because_of`) and its `affinity_share` for each offer with positive affinity.

    Both inputs have `customer_id` and `stock_code` and are read twice. `purchases` also has a positive `weight`.
    A basket is sent only to panels containing one of its offers, so the cost does not grow with catalogue size.
    """
    num_panels, num_stripes = _compute_grid_shape(
        similarity, purchases.unionByName(offers, allowMissingColumns=True)
    )
    panels_per_block = num_panels // similarity.blocks

    def assign_panels(tile: Tile) -> Iterator[dict]:
        panel_offsets = (
            np.arange(len(tile.right.codes), dtype=np.int32) % panels_per_block
        )
        yield {
            "stock_code": tile.right.codes,
            "panel": tile.right.block * panels_per_block + panel_offsets,
        }

    diagonal = replace(
        similarity,
        tiles=similarity.tiles.filter(F.col("left_block") == F.col("right_block")),
    )
    offers_with_panel = join_skewed(
        offers,
        diagonal.map_tiles(assign_panels, "stock_code string, panel int"),
        "stock_code",
    )
    entries = purchases.unionByName(offers_with_panel, allowMissingColumns=True)
    packed = group_by_task(
        entries.withColumn("stripe", hash_bucket("customer_id", num_stripes)),
        "stripe",
        num_stripes,
    ).applyInArrow(_pack_by_panel, f"stripe int, panel int, {PACKED_SCHEMA}")
    return _cogroup_with_panels(
        similarity,
        packed,
        num_panels,
        num_stripes,
        lambda patches: _SimilarityPanel(patches, 0).explain,
        _CONTRIBUTION_SCHEMA,
    )


def _compute_grid_shape(
    similarity: ItemSimilarity, entries: DataFrame
) -> tuple[int, int]:
    """Return the panel and stripe counts that keep both within their size limits."""
    num_entries, (min_entries, max_entries) = entries.count(), STRIPE_ENTRIES
    num_panels = similarity.blocks * max(
        1, math.ceil(similarity.products**2 / (similarity.blocks * PANEL_CELLS))
    )
    return num_panels, max(
        1,
        math.ceil(num_entries / max_entries),
        min(parallelism(entries) // num_panels, math.ceil(num_entries / min_entries)),
    )


def _cogroup_with_panels(
    similarity: ItemSimilarity,
    packed: DataFrame,
    num_panels: int,
    num_stripes: int,
    make_processor: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup each packed `stripe` with its similarity `panel` using `stream_cogroups`."""
    panels_per_block = num_panels // similarity.blocks
    num_lanes = lane_count(packed, num_panels, num_stripes)
    patches = similarity.map_tiles(
        lambda tile: _split_into_patches(tile, panels_per_block), _PATCH_SCHEMA
    )
    stripes_with_lane = packed.withColumn("lane", F.col("stripe") % num_lanes)
    return stream_cogroups(
        patches,
        stripes_with_lane,
        "panel",
        num_panels,
        num_lanes,
        make_processor,
        schema,
    )


def _pack_by_panel(stripe: pa.Table) -> pa.Table:
    """Pack a stripe into one row per panel, containing the baskets of customers with an offer in that panel."""
    baskets = Baskets.from_entries(stripe)
    offers = stripe.filter(stripe["panel"].is_valid())
    customer_ids = offers["customer_id"].to_numpy()
    panel_ids = offers["panel"].to_numpy()
    packed = []
    for panel in np.unique(panel_ids):
        panel_baskets = baskets.take(
            concatenated_ranges(
                *baskets.spans(np.unique(customer_ids[panel_ids == panel]))
            )
        )
        packed.append(
            pa.table(
                {
                    "stripe": stripe["stripe"][:1],
                    "panel": [panel],
                    **panel_baskets.pack(),
                }
            )
        )
    return pa.concat_tables(packed) if packed else pa.table({})


def _split_into_patches(tile: Tile, panels_per_block: int) -> Iterator[dict]:
    """Distribute a tile's columns round-robin across their block's panels, dropping all-zero rows."""
    for oriented_tile in tile.both_ways():
        cosines = oriented_tile.cosines()
        for panel_offset in range(panels_per_block):
            patch = cosines[:, panel_offset::panels_per_block]
            nonzero_rows = patch.any(axis=1)
            yield {
                "panel": pa.array(
                    [oriented_tile.right.block * panels_per_block + panel_offset],
                    pa.int32(),
                ),
                "source_block": pa.array([oriented_tile.left.block], pa.int32()),
                "sources": to_single_row_list(
                    oriented_tile.left.codes.filter(nonzero_rows)
                ),
                "candidates": to_single_row_list(
                    oriented_tile.right.codes[panel_offset::panels_per_block]
                ),
                "cosines": to_blob(patch[nonzero_rows]),
            }


class _SimilarityPanel:
    """Similarities between all source products and a subset of candidates, used to select each customer's top `n`."""

    def __init__(self, patches: pa.Table, n: int):
        sorted_patches = sorted(
            patches.to_struct_array(), key=lambda patch: patch["source_block"].as_py()
        )
        self.sources = pa.concat_arrays(
            [patch["sources"].values for patch in sorted_patches]
        )
        self.candidates = sorted_patches[0]["candidates"].values
        self.n = n
        cosines = np.concatenate(
            [from_blob(patch["cosines"]) for patch in sorted_patches]
        )
        self.cosines = cosines.reshape(len(self.sources), len(self.candidates))

    def score(self, chain: int, stripes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the top and requested affinities for each packed stripe."""
        for baskets in map(Baskets.unpack, stripes.to_struct_array()):
            slot_to_row, slot_to_column = index_in(
                self.sources, baskets.codes
            ), index_in(self.candidates, baskets.codes)
            sums = self._sums(
                baskets,
                slot_to_row[baskets.slots],
                slot_to_column[baskets.slots],
                chain,
            )
            selected = [
                self._select(chunk, slot_to_column[chunk.slots], sums)
                for chunk in baskets.pieces(PIECE_ENTRIES)
            ]
            customers, candidate_idx, affinities = map(np.concatenate, zip(*selected))
            codes = self.candidates.take(candidate_idx)
            yield pa.record_batch(
                {"customer_id": customers, "stock_code": codes, "affinity": affinities}
            )

    def explain(self, stripes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the top contributor to each requested affinity and its share, breaking ties by lowest stock code."""
        for baskets in map(Baskets.unpack, stripes.to_struct_array()):
            slot_to_row = index_in(self.sources, baskets.codes)
            slot_to_column = index_in(self.candidates, baskets.codes)
            requested = baskets.take(
                np.isnan(baskets.weights) & (slot_to_column[baskets.slots] >= 0)
            )
            purchased = baskets.take(
                (baskets.weights > 0) & (slot_to_row[baskets.slots] >= 0)
            )
            requested = requested.take(
                np.isin(requested.customers, purchased.customers)
            )
            starts, lengths = purchased.spans(requested.customers)
            for chunk in iter_weighted_chunks(lengths):
                offers = requested.take(chunk)
                sizes = lengths[chunk]
                sources = purchased.take(concatenated_ranges(starts[chunk], sizes))
                offsets = np.cumsum(sizes) - sizes
                contributions = (
                    self.cosines[
                        slot_to_row[sources.slots],
                        np.repeat(slot_to_column[offers.slots], sizes),
                    ]
                    * sources.weights
                )
                rank_keys = np.rint(contributions * 10.0**RANK_DECIMALS) + (
                    contributions > 0
                )
                top_idx = np.flatnonzero(
                    rank_keys
                    == np.repeat(np.maximum.reduceat(rank_keys, offsets), sizes)
                )
                sums = np.add.reduceat(contributions, offsets)
                explanations = {
                    "customer_id": offers.customers,
                    "stock_code": baskets.codes.take(offers.slots),
                    "because_of": baskets.codes.take(
                        sources.slots[top_idx[np.searchsorted(top_idx, offsets)]]
                    ),
                    "affinity_share": np.maximum.reduceat(contributions, offsets)
                    / np.where(sums > 0, sums, 1),
                }
                yield pa.record_batch(explanations).filter(sums > 0)

    def _sums(
        self, baskets: Baskets, rows: np.ndarray, columns: np.ndarray, chain: int
    ) -> _Sums:
        """Yield each basket's affinities and total weight. Products already in the basket score `-inf`."""
        customers = baskets.customers[run_starts(baskets.customers)]
        is_purchased = ~np.isnan(baskets.weights)
        is_source = is_purchased & (rows >= 0)
        is_purchased_candidate = is_purchased & (columns >= 0)

        def slice_by_customer(mask: np.ndarray) -> Iterator[slice]:
            return starmap(
                slice,
                pairwise(
                    [
                        *np.searchsorted(baskets.customers[mask], customers).tolist(),
                        None,
                    ]
                ),
            )

        rows = rows[is_source]
        weights = baskets.weights[is_source]
        columns = columns[is_purchased_candidate]
        current_chain_id = None
        basket_weights = np.add.reduceat(
            np.where(is_source, baskets.weights, 0), run_starts(baskets.customers)
        ).tolist()
        for chain_id, basket_weight, source_slice, purchased_slice in zip(
            (customers // chain).tolist(),
            basket_weights,
            slice_by_customer(is_source),
            slice_by_customer(is_purchased_candidate),
        ):
            if chain_id != current_chain_id:
                current_chain_id = chain_id
                scores = 0.0
                total_weight = 0.0
            scores = scores + weights[source_slice] @ self.cosines.take(
                rows[source_slice], axis=0
            )
            total_weight = total_weight + basket_weight
            scores[columns[purchased_slice]] = -np.inf
            yield scores, total_weight

    def _select(
        self, baskets: Baskets, columns: np.ndarray, sums: _Sums
    ) -> tuple[np.ndarray, ...]:
        """Consume the next items of `sums`, which must match `baskets`, and return the top and requested affinities."""
        customers, entry_rows = np.unique(baskets.customers, return_inverse=True)
        scores, upper_bounds = map(np.array, zip(*islice(sums, len(customers))))
        keep_mask = _top_candidate_mask(scores, upper_bounds, self.n)
        is_requested = np.isnan(baskets.weights) & (columns >= 0)
        keep_mask[entry_rows[is_requested], columns[is_requested]] = (
            scores[entry_rows[is_requested], columns[is_requested]] > 0
        )
        customer_idx, candidate_idx = nonzero_indices(keep_mask)
        return (
            customers[customer_idx],
            candidate_idx,
            scores[customer_idx, candidate_idx],
        )


def _top_candidate_mask(
    scores: np.ndarray, upper_bounds: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of each row's top `n` scores and any that could tie with them after rescaling and rounding.

    No score exceeds its row's upper bound. Among exactly equal scores, only the first `n` stock codes are needed.
    """
    cutoff_idx = max(0, scores.shape[1] - n)
    nth_best = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx : cutoff_idx + 1]
    tolerance = 10.0 ** (1 - RANK_DECIMALS) * np.maximum(upper_bounds, 1)[:, None]
    rows, columns = nonzero_indices(scores > np.maximum(nth_best - tolerance, 0))
    order = np.lexsort((scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    within_tie_limit = (
        np.minimum(ranks_in_runs(rows), ranks_in_runs(scores[rows, columns])) < n
    )
    keep_mask = np.zeros(scores.shape, bool)
    keep_mask[rows[within_tie_limit], columns[within_tie_limit]] = True
    return keep_mask
