"""Compare nodes within each bucket without materializing a row per pair or loading a whole bucket into one task.

Each bucket is split into blocks of bounded size. A tile is a pair of blocks, and a task processes one tile at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.frames import join_skewed
from tillwise.llm.corpus import hint_broadcast_if_small, checkpoint_and_free_shuffles

BLOCK_NODES = 200
# Approximate number of pivots sampled per bucket, as a fraction of the block size.
# These nodes and the bucket's leader are flagged `scout` and replicated to every block of the bucket.
SCOUT_SHARE = 0.04

# Takes a tile and returns a function mapping (row index, candidate row indices) to a mask of linked candidates.
Linker = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def block_count(num_nodes: Column) -> Column:
    """Return the number of blocks for a bucket of `num_nodes` nodes."""
    return F.ceil(num_nodes / BLOCK_NODES)


def find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Filter distinct (`bucket`, `node`) entries to candidate buckets, adding `blocks` and `leader` (the smallest node).

    Single-node buckets are dropped. Near-duplicates collide in many buckets, so buckets with identical members
    are deduplicated, keeping the lowest bucket ID.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("nodes"),
        F.min("node").alias("leader"),
        F.bit_xor(F.xxhash64("node")).alias("digest"),
    )
    candidate_buckets = (
        bucket_stats.filter("nodes > 1")
        .groupBy("leader", "nodes", "digest")
        .agg(F.min("bucket").alias("bucket"))
    )
    num_blocks = block_count(F.col("nodes")).alias("blocks")
    return join_skewed(
        entries, candidate_buckets.select("bucket", "leader", num_blocks), "bucket"
    )


def replicate_to_all_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a `block` and replicate it so that every pair in a bucket shares a tile (`low`, `high`)."""
    return _replicate_to_tiles(
        members.withColumn("block", _node_block_id("blocks")), F.col("blocks")
    )


def map_tiles(
    tiles: DataFrame,
    kernel: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    output_columns: list[str],
) -> DataFrame:
    """Apply `kernel` to each tile's rows, sorted by node. The kernel returns the bigint `output_columns`."""
    tile_key = ["bucket", "low", "high"]

    def apply_kernel(
        rows: pa.RecordBatch, boundaries: Iterable[int]
    ) -> Iterator[pa.RecordBatch]:
        if results := [
            kernel(rows.slice(start, stop - start))
            for start, stop in pairwise(boundaries)
        ]:
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in zip(*results)], output_columns
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            keys = np.column_stack([rows[name].to_numpy() for name in tile_key])
            tile_starts = [
                0,
                *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1),
            ]
            yield from apply_kernel(rows, tile_starts)
            carryover = [rows.slice(tile_starts[-1])]
        for rows in carryover:
            yield from apply_kernel(rows, [0, len(rows)])

    sorted_tiles = tiles.repartition(*tile_key).sortWithinPartitions(*tile_key, "node")
    return sorted_tiles.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in output_columns)
    )


def build_bucket_edges(
    members: DataFrame,
    payloads: DataFrame,
    linker: Linker,
    max_unverified_fraction: float = 0,
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connected components as the links within the buckets.

    `members` is the output of `find_candidate_buckets`; `payloads` holds the columns `linker` reads for each `node`.
    The first pass searches each block together with a few pivot nodes from its bucket. Nodes connected to the most
    common root form the core and need no further comparison with each other, so a large cluster of near-duplicates
    takes linear time. The second pass compares only the remaining outliers against the other blocks.

    Callers that verify links afterwards can skip the second pass: if outliers make up at most
    `max_unverified_fraction` of a bucket, they are attached to the core without comparison.
    """

    def search_tiles(tiles: DataFrame) -> DataFrame:
        def find_tile_roots(tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            masks = (
                tile[name].to_numpy(zero_copy_only=False)
                for name in ("joined", "scout")
            )
            roots = _search_graph(*masks, linker(tile))
            return (
                *(tile[name].to_numpy() for name in passthrough_columns),
                tile["node"].to_numpy()[roots],
            )

        passthrough_columns = ["bucket", "blocks", "node"]
        return checkpoint_and_free_shuffles(
            map_tiles(tiles, find_tile_roots, [*passthrough_columns, "root"])
        )

    is_sampled = F.pmod(F.hash("node"), F.ceil(F.col("blocks") / SCOUT_SHARE)) == 0
    flagged_members = members.join(payloads, "node").withColumn(
        "scout", is_sampled | (F.col("node") == F.col("leader"))
    )
    target_blocks = F.when(F.col("scout"), _index_sequence(F.col("blocks"))).otherwise(
        F.array(_node_block_id("blocks"))
    )
    block_members = flagged_members.withColumn("low", F.explode(target_blocks))
    block_roots = search_tiles(
        block_members.withColumns({"high": F.col("low"), "joined": F.lit(False)})
    )
    edges = block_roots.select("node", "root")
    multi_block_roots = block_roots.filter("blocks > 1")

    cores = (
        multi_block_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("core"),
            (1 - F.max("count") / F.sum("count")).alias("strays"),
        )
    )
    cores = checkpoint_and_free_shuffles(cores.filter("strays > 0"))
    if max_unverified_fraction:
        unverified_links = join_skewed(
            multi_block_roots,
            cores.filter(F.col("strays") <= max_unverified_fraction),
            "bucket",
        )
        edges = edges.union(unverified_links.select("root", "core"))
    if not (
        unresolved_buckets := cores.filter(F.col("strays") > max_unverified_fraction)
    ).isEmpty():
        # Assign outliers to the first blocks, and only build tiles that include at least one of those blocks.
        derived_columns = {
            "joined": F.col("root") == F.col("core"),
            "strays": F.ceil(F.col("strays") * F.col("blocks")),
        }
        unresolved_members = checkpoint_and_free_shuffles(
            join_skewed(multi_block_roots, unresolved_buckets, "bucket")
            .withColumns(derived_columns)
            .drop("root")
            .distinct()
        )
        block_id = F.when(
            F.col("joined"), F.col("strays") + _node_block_id("blocks")
        ).otherwise(_node_block_id("strays"))
        num_paired_blocks = F.col("strays") + F.when(F.col("joined"), 0).otherwise(
            F.col("blocks")
        )
        members_with_payloads = (
            hint_broadcast_if_small(unresolved_members)
            .join(payloads, "node")
            .withColumns({"block": block_id, "scout": F.lit(False)})
        )
        edges = edges.union(
            search_tiles(
                _replicate_to_tiles(members_with_payloads, num_paired_blocks)
            ).select("node", "root")
        )
    return edges.filter("node != root").distinct()


def _search_graph(
    joined: np.ndarray,
    is_pivot: np.ndarray,
    is_linked: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Traverse the graph and return the index of each row's search root. Rows flagged `joined` start as visited.

    New searches start from pivots first. Visited rows are not tested again, so mutually similar rows need
    only one comparison each.
    """
    roots = np.arange(len(joined))
    search_order = np.argsort(~is_pivot, kind="stable")
    frontier = list(np.flatnonzero(joined))
    unvisited = search_order[~joined[search_order]]
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        current = frontier.pop()
        is_neighbor = is_linked(current, unvisited)
        roots[unvisited[is_neighbor]] = roots[current]
        frontier.extend(unvisited[is_neighbor])
        unvisited = unvisited[~is_neighbor]
    return roots


def _node_block_id(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_column))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)


def _replicate_to_tiles(members: DataFrame, num_paired_blocks: Column) -> DataFrame:
    replicated = members.withColumn(
        "partner", F.explode(_index_sequence(num_paired_blocks))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")
