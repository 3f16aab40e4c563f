"""Exact cosine similarity between all products, as a blocked sparse matrix product.

A self-join of baskets would shuffle a row for every pair in every basket, and skew all pairs of
a wholesaler into one task. Instead, products are hashed into blocks and customers into stripes;
a slab is the submatrix for one stripe and block. Each task holds one fixed-size tile of dot
products and accumulates the product of two slabs into it, one stripe at a time. Tasks emit only
aggregated sums, and the work for the largest basket is distributed across all tiles.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import index_in, iter_weighted_chunks
from tillwise.functions.frames import top_n_per_group
from tillwise.functions.numeric import stable_sum
from tillwise.functions.tasks import (
    MAX_TASKS,
    hash_bucket,
    group_by_task,
    replicate_to_tiles,
    lane_count,
    parallelism,
    stream_cogroups,
    tile_count,
)
from tillwise.operators.baskets import PACKED_SCHEMA, Baskets
from tillwise.operators.tiles import TILE_SCHEMA, Tile
from tillwise.sources.workspace import materialize

NUM_NEIGHBORS = 10
# Round scores to this many decimals for ranking, so equal scores tie regardless of summation order.
RANK_DECIMALS = 9
# Minimum number of products that justifies a separate block, and maximum number per block.
BLOCK_PRODUCTS = (200, 1200)
SLAB_ENTRIES = 500_000
TILES_PER_SUM = 8
ASKERS_PER_TASK = 2000

_SLAB_KEY = ("stripe", "block")
_PAIR_SCHEMA = "stock_code string, neighbor string, similarity double"
# A tile and its transpose, with their cosine similarities, keyed by left block ID.
_TilesByBlock = dict[int, tuple[Tile, np.ndarray]]


def ranking_order(score: str, code_col: str) -> list[Column]:
    """Return the sort order used by all rankings: score descending, then stock code ascending."""
    return [F.rint(F.col(score) * 10.0**RANK_DECIMALS).desc(), F.col(code_col).asc()]


@dataclass(frozen=True)
class ItemSimilarity:
    """Upper triangle of the similarity matrix, one row per `tile`, for `products` products in `blocks` blocks."""

    tiles: DataFrame
    blocks: int
    products: int

    def stored(self) -> "ItemSimilarity":
        """Return a copy with the tiles materialized for reuse."""
        return replace(self, tiles=materialize(self.tiles))

    def map_tiles(
        self, kernel: Callable[[Tile], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply `kernel` to each tile. It must yield batches as dicts of column name to values."""

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(pa.record_batch, kernel(Tile.unpack(row)))

        return self.tiles.mapInArrow(apply_kernel, schema)

    def pairs(self) -> DataFrame:
        """Return one row per pair of products that share a buyer, with the smaller `stock_code` first."""

        def extract_unique_pairs(tile: Tile) -> Iterator[dict]:
            cosines = (
                np.triu(tile.cosines())
                if tile.left.block == tile.right.block
                else tile.cosines()
            )
            yield _select_top_pairs(
                tile.left.codes, tile.right.codes, cosines, len(tile.right.codes)
            )

        return self.map_tiles(extract_unique_pairs, _PAIR_SCHEMA).select(
            F.least("stock_code", "neighbor").alias("stock_code"),
            F.greatest("stock_code", "neighbor").alias("neighbor"),
            "similarity",
        )

    def degrees(self) -> DataFrame:
        """Return each product's count of `neighbors` (products sharing a buyer) and its `similarity_sum`."""

        def compute_row_sums(tile: Tile) -> Iterator[dict]:
            for view in tile.both_ways():
                counts = np.count_nonzero(view.dots, axis=1)
                yield {
                    "stock_code": view.left.codes,
                    "related": counts,
                    "part": view.cosines().sum(axis=1),
                }

        grouped = self.map_tiles(
            compute_row_sums, "stock_code string, related bigint, part double"
        ).groupBy("stock_code")
        return grouped.agg(
            F.sum("related").alias("neighbors"),
            stable_sum(F.col("part")).alias("similarity_sum"),
        )

    def neighbors(self, n: int = NUM_NEIGHBORS) -> DataFrame:
        """Return each product's `n` nearest neighbors with their `rank_no`. Tiles emit only their local top `n`."""

        def select_local_top_n(tile: Tile) -> Iterator[dict]:
            return (
                _select_top_pairs(view.left.codes, view.right.codes, view.cosines(), n)
                for view in tile.both_ways()
            )

        candidates = self.map_tiles(select_local_top_n, _PAIR_SCHEMA)
        ranked = top_n_per_group(
            candidates, ["stock_code"], ranking_order("similarity", "neighbor"), n
        )
        return ranked.select("stock_code", "rank_no", "neighbor", "similarity")

    def unowned_neighbors(
        self, seed_items: DataFrame, owned_items: DataFrame, n: int, num_customers: int
    ) -> DataFrame:
        """Return the `n` nearest neighbors not in `owned_items` per `customer_id` and `stock_code` in `seed_items`.

        Lookups for the `num_customers` customers are streamed against the tiles, one product block at a time.
        """
        num_tiles = tile_count(self.blocks)
        num_lanes = lane_count(
            seed_items, num_tiles, math.ceil(num_customers / ASKERS_PER_TASK)
        )

        def collect_by_block(df: DataFrame, block_col: str, codes: str) -> DataFrame:
            grouped = df.groupBy(
                F.col("customer_id").alias("asker"),
                hash_bucket("stock_code", self.blocks),
            )
            return grouped.agg(F.collect_list("stock_code")).toDF(
                "asker", block_col, codes
            )

        baskets = collect_by_block(
            owned_items.join(seed_items, "customer_id", "left_semi"), "partner", "owned"
        )
        lookups = (
            replicate_to_tiles(
                collect_by_block(seed_items, "block", "wanted"), self.blocks
            )
            .join(baskets, ["asker", "partner"], "left")
            .withColumn("lane", hash_bucket("asker", num_lanes))
        )
        schema = f"customer_id bigint, {_PAIR_SCHEMA}"
        candidates = stream_cogroups(
            self.tiles,
            lookups,
            "tile",
            num_tiles,
            num_lanes,
            lambda tile: partial(_lookup_similarities, _index_by_left_block(tile), n),
            schema,
        )
        return top_n_per_group(
            candidates,
            ["customer_id", "stock_code"],
            ranking_order("similarity", "neighbor"),
            n,
        )


def _select_top_pairs(
    codes: pa.Array, neighbors: pa.Array, cosines: np.ndarray, n: int
) -> dict:
    """Return the top `n` positive cells of each row, as columns. `neighbors` is sorted, so ties break by index."""
    mask, width = cosines > 0, len(neighbors)
    if n < width:
        sort_keys = (
            np.rint(cosines * 10.0**RANK_DECIMALS) + mask
        ) * width - np.arange(width)
        mask &= sort_keys >= np.partition(sort_keys, width - n, axis=1)[:, [width - n]]
    rows, columns = np.nonzero(mask)
    return {
        "stock_code": codes.take(rows),
        "neighbor": neighbors.take(columns),
        "similarity": cosines[rows, columns],
    }


def _index_by_left_block(packed_tile: pa.Table) -> _TilesByBlock:
    return {
        view.left.block: (view, view.cosines())
        for view in Tile.unpack(packed_tile.to_struct_array()[0]).both_ways()
    }


def _lookup_similarities(
    ways: _TilesByBlock, n: int, questions: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block, (tile, cosines) in ways.items():
        block_lookups = questions.filter(questions["block"].to_numpy() == block)
        for rows in iter_weighted_chunks(
            block_lookups["wanted"].value_lengths().to_numpy().astype(int)
            * len(tile.right.codes)
        ):
            customer_ids, seed_items, owned_items = (
                block_lookups[rows][name] for name in ("asker", "wanted", "owned")
            )
            # The extra last column is a sentinel for owned products that are not in this tile.
            is_unowned = np.ones((len(customer_ids), len(tile.right.codes) + 1), bool)
            is_unowned[
                owned_items.value_parent_indices().to_numpy(),
                index_in(tile.right.codes, owned_items.flatten()),
            ] = False
            customer_idx = seed_items.value_parent_indices().to_numpy()
            codes = seed_items.flatten()
            masked_cosines = (
                cosines[index_in(tile.left.codes, codes)]
                * is_unowned[customer_idx, :-1]
            )
            pairs = _select_top_pairs(
                pa.array(np.arange(len(codes))), tile.right.codes, masked_cosines, n
            )
            seed_idx = pairs.pop("stock_code").to_numpy()
            lookup_keys = {
                "customer_id": customer_ids.take(customer_idx[seed_idx]),
                "stock_code": codes.take(seed_idx),
            }
            yield pa.record_batch(lookup_keys | pairs)


def item_similarity(interactions: DataFrame) -> ItemSimilarity:
    """Compute cosine similarity of product quantity vectors. `interactions` is read twice, so materialize it first."""
    entries = interactions.filter(F.col("quantity") > 0).select(
        "customer_id", "stock_code", F.col("quantity").cast("double").alias("weight")
    )
    buyer_counts = entries.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    num_products, num_entries, max_buyers = (
        buyer_counts.agg(F.count("*"), F.sum("buyers"), F.max("buyers"))
        .fillna(0)
        .first()
    )
    min_block_size, max_block_size = BLOCK_PRODUCTS
    blocks_for_parallelism = math.isqrt(2 * parallelism(entries))
    num_blocks = max(
        1,
        math.ceil(num_products / max_block_size),
        min(blocks_for_parallelism, math.ceil(num_products / min_block_size)),
    )
    num_stripes = max(
        1, math.ceil((num_entries / num_blocks + max_buyers) / SLAB_ENTRIES)
    )

    bucket_cols = {
        "stripe": hash_bucket("customer_id", num_stripes),
        "block": hash_bucket("stock_code", num_blocks),
    }
    with_task_id = entries.withColumns(bucket_cols).withColumn(
        "task", F.col("stripe") * num_blocks + F.col("block")
    )
    slabs = group_by_task(with_task_id, "task", num_stripes * num_blocks).applyInArrow(
        lambda rows: pa.table(
            {
                **{name: rows[name][:1] for name in _SLAB_KEY},
                **Baskets.from_entries(rows).pack(),
            }
        ),
        f"stripe int, block int, {PACKED_SCHEMA}",
    )
    # Split a tile across tasks only when there are more cores than tiles, then tree-reduce the partial sums.
    num_lanes = lane_count(entries, tile_count(num_blocks), num_stripes)
    tiles = _sum_stripes(
        replicate_to_tiles(slabs, num_blocks),
        tile_count(num_blocks),
        num_lanes,
        _multiply_slabs,
    )
    while num_lanes > 1:
        num_lanes = math.ceil(num_lanes / TILES_PER_SUM)
        tiles = _sum_stripes(
            tiles, tile_count(num_blocks), num_lanes, lambda rows: Tile.unpack(*rows)
        )
    return ItemSimilarity(tiles.drop("stripe"), num_blocks, num_products)


def _sum_stripes(
    df: DataFrame,
    tiles: int,
    num_lanes: int,
    share: Callable[[list[pa.StructScalar]], Tile],
) -> DataFrame:
    """Aggregate the stripes of each tile into `num_lanes` wider stripes.

    A task holds only its running sum and one stripe's partial tile, computed by `share`.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for task, task_rows in groupby(rows, key=lambda row: row["task"].as_py()):
            partials = (
                share(list(stripe))
                for _, stripe in groupby(
                    task_rows, key=lambda row: row["stripe"].as_py()
                )
            )
            total = reduce(lambda acc, part: Tile.total([acc, part]), partials)
            lane, tile = (
                pa.array([index], pa.int32()) for index in divmod(task, tiles)
            )
            yield pa.record_batch({"stripe": lane, "tile": tile, **total.pack()})

    with_task_id = df.withColumn(
        "task", F.col("stripe") % num_lanes * tiles + F.col("tile")
    )
    partitioned = with_task_id.repartitionById(
        min(num_lanes * tiles, MAX_TASKS), "task"
    ).sortWithinPartitions("task", "stripe")
    return partitioned.mapInArrow(
        aggregate_partition, f"stripe int, tile int, {TILE_SCHEMA}"
    )


def _multiply_slabs(slabs: list[pa.StructScalar]) -> Tile:
    """Compute one stripe's partial tile. A block with no purchases in the stripe has no slab."""
    by_block = {row["block"].as_py(): Baskets.unpack(row) for row in slabs}
    left, right = sorted((slabs[0]["block"].as_py(), slabs[0]["partner"].as_py()))
    return Tile.multiply(
        left,
        by_block.get(left, Baskets.empty()),
        right,
        by_block.get(right, Baskets.empty()),
    )
