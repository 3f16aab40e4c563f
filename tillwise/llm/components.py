"""Compute the connected components of a graph from an edge list.

Iterations alternate the two star operations of Kiveris et al. (2014). The small-star step runs union-find
on each partition's edges, and the large-star step is a join that points every node to its grandparent.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.frames import join_skewed
from tillwise.functions.tasks import hash_bucket, task_count
from tillwise.llm.corpus import checkpoint_and_free_shuffles

EDGE_SCHEMA = "node bigint, root bigint"
# Minimum and maximum number of edges per union-find task.
TASK_EDGES = (100_000, 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`node`, `root`), return each node's `root`: the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    while True:
        # Contracting first leaves one edge per node per task, which avoids hot keys in the shuffle.
        edges = checkpoint_and_free_shuffles(_contract_edges(edges))
        num_partitions = task_count(edges, edges.count(), *TASK_EDGES)
        forest = checkpoint_and_free_shuffles(
            _contract_edges(
                edges.repartitionById(
                    num_partitions, hash_bucket("node", num_partitions)
                )
            )
        )
        if num_partitions == 1:
            return forest
        parents = (
            forest.groupBy("node")
            .agg(F.min("root"), F.count("*"))
            .toDF("root", "above", "parents")
        )
        parents = checkpoint_and_free_shuffles(parents)
        with_grandparents = join_skewed(forest, parents.drop("parents"), "root", "left")
        if (
            parents.filter("parents > 1").isEmpty()
            and with_grandparents.filter("above IS NOT NULL").isEmpty()
        ):
            return forest
        edges = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def compute_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges `src[i]`-`dst[i]` and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""
    max_buffered_edges = 2 * TASK_EDGES[1]

    def build_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = compute_component_roots(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    return edges.select("node", "root").mapInArrow(contract_partition, EDGE_SCHEMA)
