"""Offline evaluation of the recommenders on held-out purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.lines import is_purchase
from tillwise.operators import evaluation
from tillwise.operators.cleaning import flag_lines, valid_lines
from tillwise.plans.split import write_split
from tillwise.queries.ledger import PURCHASES_SQL
from tillwise.queries.recommendations import load_ledger_purchases, recommender_sql
from tillwise.sources.shop import ShopTables
from tillwise.sources.workspace import new_scratch_path


def _compute_split_time(spark: SparkSession, data_dir: str) -> datetime | None:
    """Compute the train/test cutoff. Duplicates don't affect the date range, so skip the deduplication shuffle."""
    return evaluation.find_split_time(
        flag_lines(valid_lines(ShopTables(spark, data_dir).ledger())).filter(
            is_purchase()
        )
    )


def _build_holdout(spark: SparkSession, data_dir: str) -> evaluation.Holdout:
    return evaluation.hold_out(
        load_ledger_purchases(spark, data_dir), _compute_split_time(spark, data_dir)
    )


SPLIT_PURCHASES_SQL = f"""
SELECT *, if(invoice_date < split_time, 'train', 'test') AS split_name
FROM (SELECT *, make_timestamp((epoch_us(min(invoice_date) OVER ()) + 4 * epoch_us(max(invoice_date) OVER ())) // 5)
                    AS split_time
      FROM ({PURCHASES_SQL}) WHERE invoice_date IS NOT NULL)"""

EVALUATION_TABLES_SQL = f"""{recommender_sql(f"FROM ({SPLIT_PURCHASES_SQL}) WHERE split_name = 'train'")},
later AS (FROM ({SPLIT_PURCHASES_SQL}) WHERE split_name = 'test'),
truth AS (SELECT DISTINCT customer_id, stock_code, true AS found
          FROM later SEMI JOIN purchases USING (customer_id) ANTI JOIN interactions USING (customer_id, stock_code)),
evaluated AS (SELECT DISTINCT customer_id FROM truth),
votes AS (SELECT own.customer_id, neighbor AS stock_code, similarity
          FROM interactions AS own SEMI JOIN evaluated USING (customer_id) JOIN cosines USING (stock_code)
          ANTI JOIN interactions AS had ON had.customer_id = own.customer_id AND had.stock_code = neighbor
          QUALIFY row_number() OVER (PARTITION BY own.customer_id, own.stock_code
                                     ORDER BY round(similarity, 9) DESC, neighbor) <= 10),
offers AS (SELECT customer_id,
                  row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, stock_code)::INT
                      AS rank_no, stock_code, score, found IS NOT NULL AS is_hit
           FROM (SELECT customer_id, stock_code, sum(similarity) AS score FROM votes GROUP BY ALL)
           LEFT JOIN truth USING (customer_id, stock_code) QUALIFY rank_no <= 5)"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test purchases as two tables and return summary statistics for each."""
    split_time = _compute_split_time(spark, data_dir)
    tables = write_split(
        load_ledger_purchases(spark, data_dir),
        split_time,
        new_scratch_path(spark, "split"),
    )
    return evaluation.split_summary(tables.read("train", "test"), split_time)


TEMPORAL_SPLIT_SQL = f"""
SELECT split_name, split_time, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT stock_code) AS products, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM ({SPLIT_PURCHASES_SQL}) GROUP BY ALL"""


def held_out_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that customers in the training set first bought in the test period."""
    return _build_holdout(spark, data_dir).held_out_items()


HELD_OUT_ITEMS_SQL = f"""{EVALUATION_TABLES_SQL}
SELECT customer_id, stock_code, stock_code IN (SELECT stock_code FROM interactions) AS known_product FROM truth"""


def evaluation_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recommendations per customer used in offline evaluation, with hits flagged."""
    return evaluation.similarity_offers(_build_holdout(spark, data_dir))


EVALUATION_RECOMMENDATIONS_SQL = f"{EVALUATION_TABLES_SQL} SELECT * FROM offers"


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall hit rate@5 and catalog coverage of the item-similarity recommender."""
    holdout = _build_holdout(spark, data_dir)
    return evaluation.score_offers(holdout, evaluation.similarity_offers(holdout))


EVALUATE_RECOMMENDER_SQL = f"""{EVALUATION_TABLES_SQL},
counts AS (SELECT (SELECT max(split_time) FROM later) AS split_time, (SELECT count(*) FROM purchases) AS train_rows,
                  (SELECT count(*) FROM later) AS test_rows, (SELECT count(*) FROM evaluated) AS evaluated_customers,
                  (SELECT count(*) FROM names) AS training_products,
                  count(DISTINCT customer_id) FILTER (is_hit) AS hits,
                  count(DISTINCT stock_code) AS recommended_products
           FROM offers)
SELECT split_time, train_rows, test_rows, evaluated_customers, hits,
       coalesce(hits / nullif(evaluated_customers, 0), 0) AS hit_rate, recommended_products, training_products,
       coalesce(recommended_products / nullif(training_products, 0), 0) AS coverage
FROM counts"""


def hit_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-similarity recommender's hit rate for each stored segment."""
    holdout = _build_holdout(spark, data_dir)
    return evaluation.score_by_segment(
        holdout,
        evaluation.similarity_offers(holdout),
        ShopTables(spark, data_dir).segments(),
    )


HIT_RATE_BY_SEGMENT_SQL = f"""{EVALUATION_TABLES_SQL}
SELECT cluster_id, count(DISTINCT customer_id) AS evaluated_customers,
       count(DISTINCT customer_id) FILTER (is_hit) AS hits, hits / evaluated_customers AS hit_rate,
       count(DISTINCT stock_code) AS recommended_products
FROM evaluated LEFT JOIN stored_segments USING (customer_id) LEFT JOIN offers USING (customer_id)
GROUP BY cluster_id"""


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rate and coverage of the item-similarity, bestseller and production hybrid models on one holdout."""
    return evaluation.compare_recommenders(
        _build_holdout(spark, data_dir), ShopTables(spark, data_dir).segments()
    )


COMPARE_RECOMMENDERS_SQL = f"""{EVALUATION_TABLES_SQL},
all_offers AS (
    SELECT 'item_similarity' AS recommender, customer_id, stock_code FROM evaluated LEFT JOIN offers USING (customer_id)
    UNION ALL SELECT 'cold_start', customer_id, stock_code FROM evaluated, bestsellers
    UNION ALL SELECT 'hybrid', customer_id, stock_code FROM evaluated LEFT JOIN hybrid USING (customer_id)
    UNION ALL SELECT 'hybrid', customer_id, stock_code
              FROM (FROM evaluated ANTI JOIN stored_segments USING (customer_id)), bestsellers)
SELECT recommender, count(DISTINCT customer_id) AS evaluated_customers,
       count(DISTINCT customer_id) FILTER (found) AS hits, hits / evaluated_customers AS hit_rate,
       count(DISTINCT stock_code) AS recommended_products,
       count(DISTINCT stock_code) / (SELECT count(*) FROM names) AS coverage
FROM all_offers LEFT JOIN truth USING (customer_id, stock_code) GROUP BY recommender"""
