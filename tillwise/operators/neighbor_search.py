"""Approximate nearest-neighbour search for products that avoids an all-pairs comparison.

Cosine similarity is high when two products have large weights for the same buyers. Candidates are
therefore taken from the top products of a weighted sample of each product's buyers, so the cost per
product is independent of the dataset size. The best candidates are then scored exactly over all
customers. Returned similarities are always exact; the approximation only affects recall.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.frames import join_skewed, top_n_per_group
from tillwise.functions.numeric import stable_sum
from tillwise.functions.tasks import task_count
from tillwise.operators.affinity import PIECE_ENTRIES
from tillwise.operators.baskets import Baskets
from tillwise.operators.neighbor_lists import NeighborLists, map_stripes
from tillwise.operators.similarity import ranking_order
from tillwise.sources.workspace import materialize

# Minimum and maximum number of products per candidate generation task.
PRODUCTS_PER_TASK = (100, 2000)
_SAMPLING_BUCKETS = 2**32
_PARTIAL_COSINE_SCHEMA = "stock_code string, neighbor string, part double"


@dataclass(frozen=True)
class SearchParams:
    """Search limits. Up to `buyers_per_product` * `products_per_buyer` pairs are evaluated per product.

    `spare_candidates` is the number of candidates scored exactly in addition to the requested neighbours.
    """

    buyers_per_product: int = 24
    products_per_buyer: int = 48
    spare_candidates: int = 5


def estimate_neighbors(
    interactions: DataFrame, n: int, params: SearchParams = SearchParams()
) -> DataFrame:
    """Return up to `n` neighbours per product, ranked by `rank_no`. Materialize `interactions`: it is read twice."""
    return search_neighbors(normalize_interactions(interactions), n, params)


def normalize_interactions(interactions: DataFrame) -> DataFrame:
    """L2-normalize each product's quantities into `share`, add its `buyers` count and materialize the result."""
    entries = interactions.filter(F.col("quantity") > 0).withColumn(
        "quantity", F.col("quantity").cast("double")
    )
    product_stats = entries.groupBy("stock_code").agg(
        F.sqrt(F.sum(F.col("quantity") ** 2)).alias("length"),
        F.count("*").alias("buyers"),
    )
    weight = (F.col("quantity") / F.col("length")).alias("share")
    joined = join_skewed(entries, product_stats, "stock_code")
    return materialize(joined.select("customer_id", "stock_code", "buyers", weight))


def search_neighbors(normalized: DataFrame, n: int, params: SearchParams) -> DataFrame:
    """Return up to `n` ranked neighbours per product from the output of `normalize_interactions`."""
    num_products = normalized.select("stock_code").distinct().count()
    num_candidates = n + params.spare_candidates
    partials = _sample_partial_cosines(
        normalized, params, task_count(normalized, num_products, *PRODUCTS_PER_TASK)
    )
    cosines = _exact_cosines(
        normalized,
        _select_candidates(partials, num_candidates),
        num_products,
        2 * num_candidates,
    )
    symmetric_pairs = F.array(
        F.struct("stock_code", "neighbor"),
        F.struct(
            F.col("neighbor").alias("stock_code"), F.col("stock_code").alias("neighbor")
        ),
    )
    scored = cosines.select(F.inline(symmetric_pairs), "similarity")
    ranked = top_n_per_group(
        scored, ["stock_code"], [F.desc("similarity"), "neighbor"], n
    )
    return ranked.select("stock_code", "rank_no", "neighbor", "similarity")


def _rename_as_neighbor(normalized: DataFrame) -> DataFrame:
    column_mapping = {
        "stock_code": "neighbor",
        "buyers": "neighbor_buyers",
        "share": "neighbor_share",
    }
    return normalized.withColumnsRenamed(column_mapping)


def _sample_partial_cosines(
    normalized: DataFrame, params: SearchParams, num_tasks: int
) -> DataFrame:
    """Compute two partial cosines (`parts`) over the sampled buyers for each product pair they link.

    The second excludes the largest contributor, whose top products would otherwise dominate the candidates.
    Priority sampling (Duffield et al. 2007) nearly always keeps high-weight buyers and takes a fair
    sample of the rest, so it also works for products whose buyers have uniform weights.
    """
    sample_hash = (
        F.pmod(F.xxhash64("customer_id", "stock_code"), F.lit(_SAMPLING_BUCKETS)) + 1
    )
    priority = F.col("share") ** 2 / sample_hash
    sampled = top_n_per_group(
        normalized,
        ["stock_code"],
        [priority.desc(), "customer_id"],
        params.buyers_per_product,
    )
    buyers = materialize(sampled)
    top_products = _top_products_per_buyer(
        normalized, buyers, params.products_per_buyer
    )
    contribution = F.col("share") * F.col("neighbor_share")
    # Repartition by product first so pairs are aggregated and ranked without another shuffle.
    return (
        join_skewed(
            buyers.repartition(num_tasks, "stock_code"),
            top_products,
            "customer_id",
            keys_from=buyers,
        )
        .select("*", F.inline("favourites"))
        .filter(F.col("stock_code") != F.col("neighbor"))
        .groupBy("stock_code", "neighbor", "buyers", "neighbor_buyers")
        .agg(
            F.array(
                F.sum(contribution), F.sum(contribution) - F.max(contribution)
            ).alias("parts")
        )
    )


def _select_candidates(partial_cosines: DataFrame, num_candidates: int) -> DataFrame:
    """Select each product's top pairs by either partial cosine, deduplicated with the rarer product as `stock_code`."""
    scores = partial_cosines.select(
        "*", F.posexplode("parts").alias("way", "merit")
    ).filter(F.col("merit") > 0)
    top_pairs = top_n_per_group(
        scores,
        ["stock_code", "way"],
        ranking_order("merit", "neighbor"),
        num_candidates,
    )
    pair = F.sort_array(
        F.array(
            F.struct("buyers", F.col("stock_code").alias("code")),
            F.struct(
                F.col("neighbor_buyers").alias("buyers"),
                F.col("neighbor").alias("code"),
            ),
        )
    )
    return top_pairs.select(
        pair[0]["code"].alias("stock_code"), pair[1]["code"].alias("neighbor")
    ).distinct()


def _top_products_per_buyer(
    normalized: DataFrame, buyers: DataFrame, limit: int
) -> DataFrame:
    """Collect each sampled buyer's top `limit` products by `share`."""
    buyer_interactions = normalized.join(buyers, "customer_id", "left_semi")
    top = top_n_per_group(
        buyer_interactions, ["customer_id"], [F.desc("share"), "stock_code"], limit
    )
    neighbor_struct = F.struct("neighbor", "neighbor_buyers", "neighbor_share")
    return (
        _rename_as_neighbor(top)
        .groupBy("customer_id")
        .agg(F.collect_list(neighbor_struct).alias("favourites"))
    )


def _exact_cosines(
    normalized: DataFrame, candidates: DataFrame, num_products: int, depth: int
) -> DataFrame:
    """Compute exact cosines for the candidates, shuffling only one partial sum per pair and customer stripe."""
    items = F.collect_list(F.struct("neighbor")).alias("items")
    lists = candidates.groupBy(F.col("stock_code").alias("owner")).agg(items)
    entries = normalized.select(
        "customer_id", "stock_code", F.col("share").alias("weight")
    )
    partial_sums = map_stripes(
        entries, lists, num_products, depth, _stripe_sums, _PARTIAL_COSINE_SCHEMA
    )
    return partial_sums.groupBy("stock_code", "neighbor").agg(
        stable_sum(F.col("part")).alias("similarity")
    )


def _stripe_sums(baskets: Baskets, lists: NeighborLists, _: pa.Table) -> pa.Table:
    sums = np.zeros(len(lists.neighbors))
    for chunk in baskets.pieces(PIECE_ENTRIES):
        owners, neighbors, pair_indices = lists.co_owned(lists.cells_of(chunk)[1])
        np.add.at(sums, pair_indices, chunk.weights[owners] * chunk.weights[neighbors])
    owners = np.repeat(lists.owners, lists.lengths[lists.owners])
    nonzero = np.flatnonzero(sums)
    pairs = {
        "stock_code": lists.codes.take(owners[nonzero]),
        "neighbor": lists.codes.take(lists.neighbors[nonzero]),
    }
    return pa.table(pairs | {"part": sums[nonzero]})
