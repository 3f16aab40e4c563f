"""Near-duplicate embedding detection: spherical-cap filters generate candidates, and cosine similarity verifies them.

Identical vectors are first deduplicated into one node. A pair of nodes may share many filters and is counted only
under the lowest filter key. Each tile returns a link count and a spanning edge per node, never a row per pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import to_matrix
from tillwise.functions.frames import join_skewed
from tillwise.functions.tasks import hash_bucket, task_count
from tillwise.llm.buckets import (
    replicate_to_all_tiles,
    map_tiles,
    find_candidate_buckets,
)
from tillwise.llm.cap_filters import CapFilters
from tillwise.llm.components import connected_components, compute_component_roots
from tillwise.llm.corpus import hint_broadcast_if_small, checkpoint_and_free_shuffles
from tillwise.llm.words import mix64
from tillwise.schema import require_columns

# Minimum and maximum number of vectors decoded per task.
VECTORS_PER_TASK = (500, 200_000)


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    cosine: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-6,
    seed: int = 42,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`).

    Two vectors are linked if their double-precision cosine similarity is at least `cosine`. The false negative rate
    is `miss_rate` at the threshold and lower above it. `n_links` counts the other directly linked rows,
    `component_id` is the smallest id in the connected component, and `kept` marks the vector with that id.

    Vectors are compared only if they have the same dimension and the same non-null value in the `within` column.
    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Rows with a null
    id are also never linked; they are kept and have no component. A duplicate row counts as another copy of its vector.
    """
    require_columns(
        embeddings, ["vec_id", "embedding", *filter(None, [within])], "embedding table"
    )
    vectors = _prepare_vectors(embeddings, within)
    by_vector = vectors.filter("digest IS NOT NULL").groupBy(
        "digest", "scope", "embedding"
    )
    nodes = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = checkpoint_and_free_shuffles(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )
    num_nodes, max_scope_size = (
        nodes.groupBy("scope").count().agg(F.sum("count"), F.max("count")).first()
    )

    num_tasks = task_count(nodes, num_nodes or 0, *VECTORS_PER_TASK)
    filters = CapFilters.for_cosine(cosine, max_scope_size or 0, miss_rate, seed)
    decoded = checkpoint_and_free_shuffles(
        _with_filters(
            nodes.drop("digest").repartitionById(
                num_tasks, hash_bucket("node", num_tasks)
            ),
            filters,
        )
    )
    members = find_candidate_buckets(
        decoded.select(F.explode("filters").alias("bucket"), "node")
    )
    tiles = replicate_to_all_tiles(members.join(decoded.drop("scope"), "node"))
    verified = checkpoint_and_free_shuffles(
        map_tiles(
            tiles,
            partial(_verify_tile_pairs, cosine=cosine),
            ["node", "links", "first_id", "root"],
        )
    )

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .select("digest", "first_id", n_links)
        .filter("n_links > 0")
    )
    rows = checkpoint_and_free_shuffles(
        join_skewed(
            vectors.select("digest", "vec_id"), linked_nodes, "digest", "left"
        ).drop("digest")
    )
    edges = (
        verified.select("first_id", "root")
        .union(rows.select("vec_id", "first_id"))
        .toDF("node", "root")
    )
    roots = connected_components(edges.filter("node != root")).withColumnRenamed(
        "node", "vec_id"
    )
    return rows.join(hint_broadcast_if_small(roots), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return each vector with its blocking key (`scope`) and a `digest`, which is null for invalid rows."""
    group = embeddings[within] if within else F.lit(0)
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), "embedding", group.alias("group")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("group").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    scope = F.xxhash64("group", F.size("embedding"))
    digest_parts = (
        F.xxhash64(F.lit(part), scope, "embedding").alias(part)
        for part in ("first", "second")
    )
    return vectors.select(
        "vec_id",
        "embedding",
        scope.alias("scope"),
        F.when(is_valid, F.struct(*digest_parts)).alias("digest"),
    )


def _with_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Add the keys of the `filters` each vector passes, hashed with its scope to keep scopes in separate buckets."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dim_batch in (
                batch.filter(dimensions == dim) for dim in np.unique(dimensions)
            ):
                rows, filter_ids = filters.passed(_unit_vectors(dim_batch))
                keys = (
                    mix64(filter_ids.view(np.uint64)).view(np.int64)
                    ^ dim_batch["scope"].to_numpy()[rows]
                )
                offsets = np.r_[
                    0, np.cumsum(np.bincount(rows, minlength=len(dim_batch)))
                ]
                yield dim_batch.append_column(
                    "filters", pa.ListArray.from_arrays(offsets, keys[np.argsort(rows)])
                )

    return nodes.mapInArrow(
        decode, f"{nodes.schema.toNullable().toDDL()}, filters array<bigint>"
    )


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(batch["embedding"]).astype(np.float64)
    # Scale first to avoid overflow and underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _verify_tile_pairs(tile: pa.RecordBatch, cosine: float) -> tuple[np.ndarray, ...]:
    """Return the node, linked row count, vector id and tile-local root id for each linked node in the tile."""
    unit_vectors = _unit_vectors(tile)
    adjacency = unit_vectors @ unit_vectors.T >= cosine
    if tile["low"][0] != tile["high"][0]:
        blocks = tile["block"].to_numpy()
        adjacency &= blocks[:, None] != blocks
    np.fill_diagonal(adjacency, False)
    if adjacency.any():
        adjacency &= ~_share_lower_filter(tile)
    if not adjacency.any():
        return (np.empty(0, np.int64),) * 4
    src, dst = np.nonzero(np.triu(adjacency))
    rows, roots = compute_component_roots(src, dst)
    copies = tile["copies"].to_numpy()
    ids = tile["first_id"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    return (
        tile["node"].to_numpy()[rows],
        link_counts[rows].astype(np.int64),
        ids[rows],
        ids[roots],
    )


def _share_lower_filter(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the row pairs that also share a filter key lower than this tile's."""
    keys = tile["filters"].flatten().to_numpy()
    rows = tile["filters"].value_parent_indices().to_numpy()
    is_lower = keys < tile["bucket"][0].as_py()
    distinct_keys, columns = np.unique(keys[is_lower], return_inverse=True)
    membership = np.zeros((len(tile), len(distinct_keys)), np.float32)
    membership[rows[is_lower], columns] = 1
    return membership @ membership.T > 0
