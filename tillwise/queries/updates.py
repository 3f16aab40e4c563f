"""Queries that build tables from the ledger, then update them incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import refresh
from tillwise.plans.clean import merge_feed, write_clean_ledger
from tillwise.queries.features import CUSTOMER_FEATURES_SQL, features_sql
from tillwise.queries.ledger import (
    CLEAN_FEED_SQL,
    CLEAN_HISTORY_SQL,
    CLEAN_TRANSACTIONS_SQL,
    CLASSIFIED_FEED_SQL,
)
from tillwise.queries.recommendations import ITEM_NEIGHBORS_SQL, recommender_sql
from tillwise.queries.segments import RESCORE_CUSTOMERS_SQL
from tillwise.sources.model_store import load_model
from tillwise.sources.shop import ShopTables
from tillwise.sources.versioned import KeyedTable
from tillwise.sources.workspace import new_scratch_path


def merge_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the cleaned ledger and return it, with the first arrival time of each inserted line."""
    shop = ShopTables(spark, data_dir)
    ledger = write_clean_ledger(shop.ledger(), new_scratch_path(spark, "ledger"))
    merge_feed(ledger, shop.feed())
    return ledger.lines()


UNSEEN_LINES_SQL = f"({CLEAN_FEED_SQL}) EXCEPT ({CLEAN_TRANSACTIONS_SQL})"
MERGED_LINES_SQL = f"""
SELECT *, NULL::TIMESTAMP AS first_received_at FROM ({CLEAN_TRANSACTIONS_SQL})
UNION ALL
SELECT a.*, min(received_at) FROM ({UNSEEN_LINES_SQL}) AS a JOIN ({CLASSIFIED_FEED_SQL}) AS b
  ON (a.invoice, a.stock_code, a.description, a.quantity, a.invoice_date, a.price, a.customer_id, a.country, a.kind)
     IS NOT DISTINCT FROM
     (b.invoice, b.stock_code, b.description, b.quantity, b.moment, b.price, b.customer_id, b.country, b.verdict)
GROUP BY ALL"""


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed feature table after merging the feed, with each customer's change type."""
    shop = ShopTables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "refresh")
    ledger = write_clean_ledger(shop.ledger(), f"{scratch_dir}/ledger")
    table = refresh.FeatureTable(spark, f"{scratch_dir}/features")
    base_version = ledger.number()
    refresh.refresh_features(table, ledger)
    merge_feed(ledger, shop.feed())
    refresh.refresh_features(table, ledger)
    return refresh.feature_changes(table, ledger, since=base_version)


REFRESHED_FEATURES_SQL = f"""
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM ({CUSTOMER_FEATURES_SQL})) THEN 'inserted'
               WHEN customer_id IN (SELECT customer_id FROM ({UNSEEN_LINES_SQL})) THEN 'updated'
               ELSE 'aged' END AS outcome
FROM ({features_sql(CLEAN_HISTORY_SQL)})"""


def refresh_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed neighbor lists after merging the feed, with each neighbor's previous rank."""
    shop = ShopTables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "refresh")
    ledger = write_clean_ledger(shop.ledger(), f"{scratch_dir}/ledger")
    tables = refresh.NeighborTables(spark, scratch_dir)
    base_version = ledger.number()
    refresh.refresh_neighbors(tables, ledger)
    merge_feed(ledger, shop.feed())
    refresh.refresh_neighbors(tables, ledger)
    return refresh.neighbor_changes(tables, since=base_version)


REFRESHED_NEIGHBORS_SQL = f"""{recommender_sql(f"FROM ({CLEAN_HISTORY_SQL}) WHERE kind = 'purchase'")},
earlier AS ({ITEM_NEIGHBORS_SQL})
SELECT neighbors.*, earlier.rank_no AS previous_rank_no FROM neighbors LEFT JOIN earlier USING (stock_code, neighbor)"""


def upsert_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the customers active in the feed and upsert them into a copy of the segment table."""
    shop = ShopTables(spark, data_dir)
    table = KeyedTable(spark, new_scratch_path(spark, "segments"), ["customer_id"])
    table.replace(shop.segments())
    return refresh.upsert_segments(
        table, load_model(spark, data_dir), shop.ledger(), shop.feed()
    )


UPSERTED_SEGMENTS_SQL = f"""
SELECT customer_id, stored.cluster_id AS previous_cluster_id,
       coalesce(touched.cluster_id, stored.cluster_id) AS cluster_id,
       CASE WHEN touched.cluster_id = stored.cluster_id THEN 'confirmed'
            WHEN touched.cluster_id <> stored.cluster_id THEN 'moved'
            WHEN stored.cluster_id IS NULL THEN 'inserted' ELSE 'untouched' END AS outcome
FROM stored_segments AS stored
FULL JOIN (FROM ({RESCORE_CUSTOMERS_SQL}) SEMI JOIN ({CLEAN_FEED_SQL}) USING (customer_id)) AS touched
USING (customer_id)"""
