"""Customer-product interactions, product descriptions and popularity rankings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.functions.frames import join_skewed, top_n_per_group
from tillwise.functions.numeric import round_half_even, sum_or_zero
from tillwise.sources.workspace import materialize

DEFAULT_DESCRIPTION = "N/A"
SEGMENT_LIST_LENGTH = 10
NUM_RECOMMENDATIONS = 5
SCORE_DECIMALS = 4


@dataclass(frozen=True)
class ListLengths:
    """Maximum lengths of the per-customer, per-segment and cold-start recommendation lists."""

    offers: int = NUM_RECOMMENDATIONS
    segment: int = SEGMENT_LIST_LENGTH
    cold_start: int = NUM_RECOMMENDATIONS

    def __post_init__(self) -> None:
        if min(self.offers, self.segment, self.cold_start) < 1:
            raise TillwiseError("A list needs room for at least one product")


@dataclass(frozen=True)
class PurchaseHistory:
    """The purchase data needed for recommendations: `interactions` and product `descriptions`."""

    interactions: DataFrame
    descriptions: DataFrame


def interactions(purchases: DataFrame) -> DataFrame:
    """Sum the purchased `quantity` per customer and product. Map-side aggregation handles customer skew."""
    return purchases.groupBy("customer_id", "stock_code").agg(
        sum_or_zero("quantity").alias("quantity")
    )


def build_purchase_history(purchases: DataFrame) -> PurchaseHistory:
    """Compute interactions and descriptions in a single pass over the purchases, materialized for reuse."""
    totals = materialize(
        purchases.groupingSets(
            [("stock_code", "customer_id"), ("stock_code", "description")],
            "stock_code",
            "customer_id",
            "description",
        ).agg(sum_or_zero("quantity").alias("quantity"), F.count("*").alias("lines"))
    )
    is_customer_row = F.col("customer_id").isNotNull()
    return PurchaseHistory(
        totals.filter(is_customer_row).select("customer_id", "stock_code", "quantity"),
        totals.filter(~is_customer_row)
        .groupBy("stock_code")
        .agg(_most_frequent_description()),
    )


def compute_interaction_sparsity(interactions: DataFrame) -> DataFrame:
    """Return one row with the interaction matrix's dimensions and sparsity, and the similarity matrix's size."""
    counts = interactions.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_if(F.col("quantity") > 0).alias("filled_cells"),
    )
    num_products = F.col("products")
    return counts.withColumns(
        {
            "sparsity": 1
            - F.try_divide("filled_cells", F.col("customers") * num_products),
            "similarity_cells": num_products * num_products,
        }
    )


def _most_frequent_description() -> Column:
    """Return an aggregate that selects the non-null `description` with the most `lines`, or the smallest on a tie."""
    has_description = F.col("description").isNotNull()
    most_frequent = F.min(
        F.when(has_description, F.struct(-F.col("lines"), "description"))
    )
    return F.coalesce(most_frequent["description"], F.lit(DEFAULT_DESCRIPTION)).alias(
        "description"
    )


def get_product_descriptions(purchases: DataFrame) -> DataFrame:
    """Return each product's most frequent description and the number of lines that use it."""
    variants = purchases.groupBy("stock_code", "description").agg(
        F.count("description").alias("lines")
    )
    return variants.groupBy("stock_code").agg(
        _most_frequent_description(), F.max("lines").alias("description_lines")
    )


def _popularity_order() -> Sequence[Column]:
    return F.desc("unique_buyers"), F.asc("stock_code")


def get_bestsellers(interactions: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Rank the top `n` products by unique buyers, with a `score` relative to the top product."""
    top = (
        interactions.groupBy("stock_code")
        .agg(F.count("*").alias("unique_buyers"))
        .orderBy(*_popularity_order())
        .limit(n)
    )
    window = Window.orderBy(*_popularity_order())
    score = F.col("unique_buyers") / F.first("unique_buyers").over(window)
    return top.withColumns(
        {
            "rank_no": F.row_number().over(window),
            "score": round_half_even(score, SCORE_DECIMALS),
        }
    )


def cold_start(history: PurchaseHistory, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top `n` bestsellers as recommendations for customers without a segment."""
    return (
        F.broadcast(get_bestsellers(history.interactions, n))
        .join(history.descriptions, "stock_code")
        .select(
            "rank_no",
            "stock_code",
            "description",
            "unique_buyers",
            "score",
            F.lit("cold_start").alias("source"),
        )
    )


def get_segment_top_products(
    purchases: DataFrame, segments: DataFrame, n: int = SEGMENT_LIST_LENGTH
) -> DataFrame:
    """Return each segment's top `n` products by unique buyers, with their most frequent description in that segment.

    Lines are pre-aggregated per customer before the join to limit skew from high-volume resellers.
    """
    customer_sales = purchases.groupBy("customer_id", "stock_code", "description").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
    )
    keys = ("cluster_id", "stock_code")
    is_customer_row = F.grouping("customer_id") == 0
    sales = (
        customer_sales.join(segments, "customer_id")
        .groupingSets(
            [(*keys, "customer_id"), (*keys, "description")],
            *keys,
            "customer_id",
            "description"
        )
        .agg(
            is_customer_row.cast("bigint").alias("buyers"),
            F.sum("lines").alias("lines"),
            F.when(~is_customer_row, F.sum("quantity")).alias("quantity"),
        )
    )
    return rank_segment_sales(sales, n)


def rank_segment_sales(sales: DataFrame, n: int = SEGMENT_LIST_LENGTH) -> DataFrame:
    """Rank products from rows of `buyers`, `lines` and `quantity` per cluster, product and description."""
    products = sales.groupBy("cluster_id", "stock_code").agg(
        _most_frequent_description(),
        F.sum("buyers").alias("unique_buyers"),
        sum_or_zero("quantity").alias("total_qty"),
    )
    ranked = top_n_per_group(products, ["cluster_id"], _popularity_order(), n)
    return ranked.select(
        "cluster_id",
        "rank_no",
        "stock_code",
        "description",
        "unique_buyers",
        "total_qty",
    )


def build_segment_lists(
    interactions: DataFrame, segments: DataFrame, n: int = SEGMENT_LIST_LENGTH
) -> DataFrame:
    """Return each segment's top `n` products by unique buyers, with a `score` relative to its top product."""
    buyer_counts = (
        interactions.join(segments, "customer_id")
        .groupBy("cluster_id", "stock_code")
        .agg(F.count("*").alias("unique_buyers"))
    )
    return add_popularity_score(
        top_n_per_group(buyer_counts, ["cluster_id"], _popularity_order(), n)
    )


def add_popularity_score(top_products: DataFrame) -> DataFrame:
    """Compute each product's `score` as its buyer count divided by the maximum in its segment."""
    score = F.col("unique_buyers") / F.max("unique_buyers").over(
        Window.partitionBy("cluster_id")
    )
    return top_products.select("cluster_id", "stock_code", score.alias("score"))


def get_segment_candidates(customers: DataFrame, segment_lists: DataFrame) -> DataFrame:
    """Return the products on each customer's segment list, including those already purchased."""
    grouped = segment_lists.groupBy("cluster_id").agg(
        F.collect_list(F.struct("stock_code", "score")).alias("list")
    )
    candidates = join_skewed(
        customers.select("customer_id", "cluster_id"), grouped, "cluster_id"
    )
    return candidates.select("customer_id", "cluster_id", F.inline("list"))


def score_segment_candidates(interactions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return scored segment candidates for each customer in `segments`, excluding products already purchased."""
    candidates = get_segment_candidates(
        segments, build_segment_lists(interactions, segments)
    )
    unpurchased = candidates.join(
        interactions, ["customer_id", "stock_code"], "left_anti"
    )
    return unpurchased.select("customer_id", "stock_code", "cluster_id", "score")
