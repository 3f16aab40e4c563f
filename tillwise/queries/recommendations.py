"""Queries for product similarity, bestsellers and recommendations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.tasks import run_in_parallel
from tillwise.operators import popularity, recommend, similarity
from tillwise.operators.affinity import leading_affinities
from tillwise.operators.affinity_estimate import estimate_affinities
from tillwise.operators.cleaning import clean_purchases
from tillwise.operators.neighbor_search import estimate_neighbors
from tillwise.operators.requests import prepare_answers
from tillwise.plans.newcomers import recommend_to_new_customers
from tillwise.queries.ledger import CLEAN_HISTORY_SQL, PURCHASES_SQL
from tillwise.queries.segments import RESCORE_CUSTOMERS_SQL
from tillwise.sources.model_store import load_model
from tillwise.sources.shop import ShopTables
from tillwise.sources.workspace import materialize


def load_ledger_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger and return its cleaned purchases."""
    return clean_purchases(ShopTables(spark, data_dir).ledger())


def load_purchase_history(
    spark: SparkSession, data_dir: str
) -> popularity.PurchaseHistory:
    """Load customer-product interactions and product descriptions from the ledger."""
    return popularity.build_purchase_history(load_ledger_purchases(spark, data_dir))


def recommender_sql(
    purchases_sql: str,
    customers_sql: str = "FROM segments",
    baskets_sql: str = "FROM interactions",
    segments_sql: str = "FROM stored_segments",
) -> str:
    """Build a WITH clause with a CTE for each table the recommender derives from `purchases_sql`."""
    return f"""
    WITH purchases AS ({purchases_sql}),
    segments AS ({segments_sql}),
    interactions AS (SELECT customer_id, stock_code, coalesce(sum(quantity), 0)::BIGINT AS quantity
                     FROM purchases GROUP BY ALL),
    shares AS (SELECT customer_id, stock_code,
                      quantity / sqrt(sum(quantity::DOUBLE ** 2) OVER (PARTITION BY stock_code)) AS share
               FROM interactions WHERE quantity > 0),
    cosines AS (SELECT a.stock_code, b.stock_code AS neighbor, sum(a.share * b.share) AS similarity
                FROM shares AS a JOIN shares AS b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
                GROUP BY ALL),
    neighbors AS (SELECT stock_code,
                         row_number() OVER (PARTITION BY stock_code ORDER BY round(similarity, 9) DESC, neighbor)::INT
                             AS rank_no, neighbor, similarity
                  FROM cosines QUALIFY rank_no <= 10),
    names AS (SELECT stock_code, coalesce(first(description ORDER BY lines DESC, description), 'N/A') AS description,
                     max(lines) AS description_lines
              FROM (SELECT stock_code, description, count(description) AS lines FROM purchases GROUP BY ALL)
              GROUP BY stock_code),
    bestsellers AS (SELECT row_number() OVER (ORDER BY count(*) DESC, stock_code)::INT AS rank_no, stock_code,
                           description, count(*) AS unique_buyers,
                           round_even(count(*) / max(count(*)) OVER () * 1e4, 0) / 1e4 AS score, 'cold_start' AS source
                    FROM interactions JOIN names USING (stock_code) GROUP BY stock_code, description
                    QUALIFY rank_no <= 5),
    segment_lines AS (SELECT *, count(description) OVER (PARTITION BY cluster_id, stock_code, description) AS lines
                      FROM purchases JOIN segments USING (customer_id)),
    segment_tops AS (SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id
                                ORDER BY count(DISTINCT customer_id) DESC, stock_code)::INT AS rank_no, stock_code,
                            coalesce(first(description ORDER BY lines DESC, description), 'N/A') AS description,
                            count(DISTINCT customer_id) AS unique_buyers,
                            coalesce(sum(quantity), 0)::BIGINT AS total_qty
                     FROM segment_lines GROUP BY cluster_id, stock_code QUALIFY rank_no <= 10),
    served AS ({customers_sql}),
    baskets AS ({baskets_sql}),
    affinities AS (SELECT * FROM (
                       SELECT customer_id, neighbor AS stock_code, sum(similarity * ln(1 + quantity)) AS affinity
                       FROM baskets JOIN cosines USING (stock_code) GROUP BY customer_id, neighbor HAVING affinity > 0)
                   ANTI JOIN baskets USING (customer_id, stock_code)),
    segment_parts AS (SELECT customer_id, stock_code, cluster_id, score
                      FROM served JOIN (SELECT *, unique_buyers / max(unique_buyers) OVER (PARTITION BY cluster_id)
                                            AS score FROM segment_tops) USING (cluster_id)
                      ANTI JOIN baskets USING (customer_id, stock_code)),
    blends AS (SELECT *, 0.7 * similarity_part + 0.3 * segment_part AS blend FROM (
                   SELECT customer_id, stock_code, coalesce(score, 0) AS segment_part,
                          coalesce(affinity / max(affinity) OVER (PARTITION BY customer_id), 0) AS similarity_part
                   FROM affinities FULL JOIN segment_parts USING (customer_id, stock_code))
               SEMI JOIN served USING (customer_id)),
    hybrid AS (SELECT customer_id,
                      row_number() OVER (PARTITION BY customer_id ORDER BY round(blend, 9) DESC, stock_code)::INT
                          AS rank_no, stock_code, description, similarity_part, segment_part,
                      round_even(blend * 1e4, 0) / 1e4 AS score
               FROM blends JOIN names USING (stock_code) QUALIFY rank_no <= 5)"""


RECOMMENDER_TABLES_SQL = recommender_sql(PURCHASES_SQL)


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity purchased for each customer-product pair."""
    return popularity.interactions(load_ledger_purchases(spark, data_dir))


INTERACTIONS_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM interactions"


def interaction_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and sparsity of the customer-product interaction matrix."""
    return popularity.compute_interaction_sparsity(interactions(spark, data_dir))


INTERACTION_SPARSITY_SQL = f"""{RECOMMENDER_TABLES_SQL}
SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
       count(*) FILTER (quantity > 0) AS filled_cells, 1 - filled_cells / nullif(customers * products, 0) AS sparsity,
       products * products AS similarity_cells
FROM interactions"""


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every pair of products that share a buyer."""
    return similarity.item_similarity(
        materialize(interactions(spark, data_dir))
    ).pairs()


ITEM_SIMILARITY_SQL = (
    f"{RECOMMENDER_TABLES_SQL} SELECT * FROM cosines WHERE stock_code < neighbor"
)


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbors by cosine similarity."""
    return similarity.item_similarity(
        materialize(interactions(spark, data_dir))
    ).neighbors()


ITEM_NEIGHBORS_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM neighbors"


def item_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbors per product, for catalogs too large to score all pairs."""
    return estimate_neighbors(
        materialize(interactions(spark, data_dir)), similarity.NUM_NEIGHBORS
    )


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent description as its display name."""
    return popularity.get_product_descriptions(load_ledger_purchases(spark, data_dir))


PRODUCT_DESCRIPTIONS_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM names"


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by distinct buyers in each stored segment."""
    return popularity.get_segment_top_products(
        load_ledger_purchases(spark, data_dir), ShopTables(spark, data_dir).segments()
    )


SEGMENT_TOP_PRODUCTS_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM segment_tops"


def cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by distinct buyers, as the fallback for customers without a segment."""
    return popularity.cold_start(load_purchase_history(spark, data_dir))


COLD_START_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM bestsellers"


def similarity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each buyer has not yet purchased, using only purchase history."""
    return recommend.similarity_recommendations(
        materialize(interactions(spark, data_dir))
    )


SIMILARITY_RECOMMENDATIONS_SQL = f"""{RECOMMENDER_TABLES_SQL}
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(affinity, 9) DESC, stock_code)::INT AS rank_no,
       stock_code, affinity AS score
FROM affinities QUALIFY rank_no <= 5"""


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the bestsellers of each customer's stored segment, excluding products they already purchased."""
    return popularity.score_segment_candidates(
        materialize(interactions(spark, data_dir)),
        ShopTables(spark, data_dir).segments(),
    )


SEGMENT_SCORES_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM segment_parts"


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per segmented customer, blending similarity and segment popularity."""
    history = load_purchase_history(spark, data_dir)
    ranked = recommend.hybrid_recommendations(
        history.interactions, ShopTables(spark, data_dir).segments()
    )
    return recommend.with_descriptions(ranked, history)


HYBRID_RECOMMENDATIONS_SQL = f"{RECOMMENDER_TABLES_SQL} SELECT * FROM hybrid"


def hybrid_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the hybrid ranking from truncated neighbor lists, for catalogs too large to score every candidate."""
    ranked = recommend.hybrid_recommendations(
        materialize(interactions(spark, data_dir)),
        ShopTables(spark, data_dir).segments(),
        affinities=estimate_affinities,
    )
    return ranked.select("customer_id", "rank_no", "stock_code", "score")


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing purchase for each hybrid recommendation, to display as "because you bought"."""
    interactions_df = materialize(interactions(spark, data_dir))
    similarities = similarity.item_similarity(interactions_df).stored()
    affinity_fn = partial(leading_affinities, similarities)
    ranked = recommend.hybrid_recommendations(
        interactions_df,
        ShopTables(spark, data_dir).segments(),
        affinities=lambda _: affinity_fn,
    )
    return recommend.explain_recommendations(ranked, interactions_df, similarities)


RECOMMENDATION_REASONS_SQL = f"""{RECOMMENDER_TABLES_SQL},
reasons AS (SELECT customer_id, neighbor AS stock_code, baskets.stock_code AS because_of,
                   similarity * ln(1 + quantity) AS contribution
            FROM baskets JOIN cosines USING (stock_code) WHERE quantity > 0)
SELECT customer_id, rank_no, stock_code, first(because_of ORDER BY round(contribution, 9) DESC, because_of)
           AS because_of, max(contribution) / sum(contribution) AS affinity_share
FROM hybrid LEFT JOIN reasons USING (customer_id, stock_code) GROUP BY ALL"""


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every request: personalized recommendations for segmented customers, bestsellers otherwise."""
    shop = ShopTables(spark, data_dir)
    requests = shop.requests()
    recommendations = prepare_answers(
        load_purchase_history(spark, data_dir),
        shop.segments(),
        requests.select("customer_id"),
    )
    return recommendations.answer(requests)


RECOMMEND_PRODUCTS_SQL = f"""{RECOMMENDER_TABLES_SQL},
requests AS (SELECT DISTINCT request_id, customer_id FROM recommendation_requests)
SELECT request_id, customer_id, rank_no, stock_code, description, score, 'hybrid' AS source
FROM requests JOIN hybrid USING (customer_id)
UNION ALL
SELECT request_id, customer_id, rank_no, stock_code, description, score, source
FROM (FROM requests ANTI JOIN stored_segments USING (customer_id)), bestsellers"""


def recommend_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment and five personalized recommendations to each customer without a stored segment."""
    shop = ShopTables(spark, data_dir)
    model, history = run_in_parallel(
        spark,
        lambda: load_model(spark, data_dir),
        lambda: load_purchase_history(spark, data_dir),
    )
    return recommend_to_new_customers(
        shop.ledger_and_feed(), model, history, shop.segments()
    )


NEW_CUSTOMERS_SQL = (
    f"FROM ({RESCORE_CUSTOMERS_SQL}) ANTI JOIN stored_segments USING (customer_id)"
)
HISTORY_BASKETS_SQL = f"""
SELECT customer_id, stock_code, coalesce(sum(quantity), 0) AS quantity
FROM ({CLEAN_HISTORY_SQL}) WHERE kind = 'purchase' GROUP BY ALL"""
RECOMMEND_NEW_CUSTOMERS_SQL = f"""{recommender_sql(PURCHASES_SQL, NEW_CUSTOMERS_SQL, HISTORY_BASKETS_SQL)}
SELECT customer_id, cluster_id, rank_no, stock_code, description, score FROM hybrid JOIN served USING (customer_id)"""
