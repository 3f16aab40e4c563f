"""Queries that profile the stored segments and score customers with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.frames import join_skewed
from tillwise.operators import personas as naming
from tillwise.operators import profiles, scoring
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.artifacts import export_segments, read_segments
from tillwise.queries.features import (
    CUSTOMER_FEATURES_SQL,
    FEATURE_COLUMNS_SQL,
    feature_values_sql,
    features_sql,
    load_ledger_features,
    scaled_values_sql,
)
from tillwise.queries.ledger import CLEAN_FEED_SQL, CLEAN_HISTORY_SQL
from tillwise.schema import FEATURES
from tillwise.sources.model_store import load_model
from tillwise.sources.shop import ShopTables
from tillwise.sources.workspace import new_scratch_path


def _load_segment_members(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return customer features joined to the stored `cluster_id`, and an upper bound on the row count."""
    features = load_ledger_features(spark, data_dir)
    return (
        features.table.join(ShopTables(spark, data_dir).segments(), "customer_id"),
        features.customers,
    )


MEMBERS_SQL = (
    f"SELECT * FROM ({CUSTOMER_FEATURES_SQL}) JOIN stored_segments USING (customer_id)"
)


def profile_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's size, share of customers and feature medians."""
    return profiles.median_profile(*_load_segment_members(spark, data_dir))


PROFILE_MEDIAN_SQL = f"""
SELECT cluster_id, count(*) AS customer_count, round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct,
       {", ".join(f"round_even(round(median({name}::DOUBLE) * 100, 7), 0) / 100 AS {name}" for name in FEATURES)}
FROM ({MEMBERS_SQL}) GROUP BY cluster_id"""


def profile_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored segment's feature medians in one pass with a quantile sketch."""
    members, _ = _load_segment_members(spark, data_dir)
    return profiles.estimate_median_profile(members)


def profile_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's feature means."""
    members, _ = _load_segment_members(spark, data_dir)
    return profiles.mean_profile(members)


PROFILE_MEAN_SQL = f"""
SELECT cluster_id, {", ".join(f"round_even(round(avg({name}) * 100, 7), 0) / 100 AS {name}" for name in FEATURES)}
FROM ({MEMBERS_SQL}) GROUP BY cluster_id"""


def profile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the segment medians to [0, 1] for use in a radar chart."""
    return profiles.normalize_profile(profile_median(spark, data_dir))


PROFILE_NORMALIZED_SQL = f"""
SELECT cluster_id, feature, value AS median_value,
       (value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0) AS normalized
FROM ({feature_values_sql(PROFILE_MEDIAN_SQL)}) WINDOW w AS (PARTITION BY feature)"""


def personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's business persona, with the medians and ranks used to assign it."""
    return naming.name_personas(profile_median(spark, data_dir))


PERSONA_TEXTS_SQL = f"""
FROM (VALUES {", ".join(str((persona.name, persona.description, persona.action)) for persona in naming.PERSONAS)})
     AS texts(persona, description, action)"""

PERSONAS_SQL = f"""
WITH medians AS ({PROFILE_MEDIAN_SQL}),
ranks AS (SELECT a.cluster_id, count(*) AS k,
                 (k + 1 + sum(sign(a.recency - b.recency))) / 2 AS recency_rank,
                 (k + 1 + sum(sign(b.monetary - a.monetary))) / 2 AS monetary_rank,
                 (k + 1 + sum(sign(b.frequency - a.frequency))) / 2 AS frequency_rank,
                 (k + 1 + sum(sign(b.return_ratio - a.return_ratio))) / 2 AS return_rank
          FROM medians AS a, medians AS b GROUP BY a.cluster_id),
named AS (SELECT *, recency_rank <= 0.4 * k AS recent, recency_rank >= 0.75 * k AS dormant,
                 monetary_rank <= 2 AS valuable, frequency_rank <= 2 AS frequent,
                 CASE WHEN return_rank = 1 AND return_ratio > 0.1 THEN 'High-Return Risk'
                      WHEN recent THEN if(frequent, if(valuable, 'Champions', 'Loyal Regulars'), 'Recent / Growing')
                      WHEN dormant THEN if(valuable, 'At-Risk High-Value', 'Dormant / Lapsed')
                      ELSE 'Occasional Buyers' END AS persona
          FROM medians JOIN ranks USING (cluster_id))
SELECT cluster_id, persona, description, customer_count,
       {", ".join(f"{name} AS {name}_median" for name in naming.SHOWN_MEDIANS)},
       recency_rank, monetary_rank, frequency_rank, return_rank
FROM named JOIN ({PERSONA_TEXTS_SQL}) USING (persona)"""


def persona_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing action and customer count for each stored segment."""
    return naming.persona_actions(personas(spark, data_dir))


PERSONA_ACTIONS_SQL = f"""
SELECT cluster_id, persona, customer_count, action FROM ({PERSONAS_SQL}) JOIN ({PERSONA_TEXTS_SQL}) USING (persona)"""


def export_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaign list (features, stored cluster and current persona) to CSV and read it back."""
    members, max_customers = _load_segment_members(spark, data_dir)
    persona_labels = naming.name_personas(
        profiles.median_profile(members, max_customers)
    ).select("cluster_id", "persona")
    path = export_segments(
        join_skewed(members, persona_labels, "cluster_id"),
        new_scratch_path(spark, "segments"),
    )
    return read_segments(spark, path)


CUSTOMER_SEGMENTS_SQL = f"""
SELECT members.*, persona FROM ({MEMBERS_SQL}) AS members JOIN ({PERSONAS_SQL}) USING (cluster_id)"""


def assignments_sql(lines_sql: str) -> str:
    """Build SQL for each customer's features, scaled vector and nearest saved-model cluster from cleaned lines."""
    return f"""
    WITH customers AS ({features_sql(lines_sql, "(SELECT max(reference_date) FROM model_features)")}),
    vectors AS (SELECT customer_id, list(scaled ORDER BY feature_no) AS scaled
                FROM ({scaled_values_sql("FROM customers", "FROM model_features")}) GROUP BY ALL)
    SELECT customer_id, {FEATURE_COLUMNS_SQL}, scaled, cluster_id, persona, list_distance(scaled, centroid) AS distance
    FROM customers JOIN vectors USING (customer_id), model_clusters
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster_id) = 1"""


def assign_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster and persona to each customer in the feed using the saved model."""
    scored = load_model(spark, data_dir).score_lines(
        clean_lines(ShopTables(spark, data_dir).feed())
    )
    return scored.select(
        "customer_id",
        *FEATURES,
        F.col("vector").alias("scaled"),
        "cluster_id",
        "persona",
    )


ASSIGN_NEW_CUSTOMERS_SQL = (
    f"SELECT * EXCLUDE (distance) FROM ({assignments_sql(CLEAN_FEED_SQL)})"
)


def rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster and persona to each customer in the combined ledger and feed using the saved model."""
    scored = load_model(spark, data_dir).score_lines(
        clean_lines(ShopTables(spark, data_dir).ledger_and_feed())
    )
    return scored.select("customer_id", "recency", "cluster_id", "persona", "distance")


RESCORE_CUSTOMERS_SQL = f"""
SELECT customer_id, recency, cluster_id, persona, distance FROM ({assignments_sql(CLEAN_HISTORY_SQL)})"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that would move between each pair of segments after a full rescore."""
    return scoring.count_segment_migrations(
        ShopTables(spark, data_dir).segments(), rescore_customers(spark, data_dir)
    )


SEGMENT_MIGRATION_SQL = f"""
SELECT stored.cluster_id AS from_cluster_id, scored.cluster_id AS to_cluster_id, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY stored.cluster_id) AS share
FROM stored_segments AS stored FULL JOIN ({RESCORE_CUSTOMERS_SQL}) AS scored USING (customer_id)
GROUP BY stored.cluster_id, scored.cluster_id"""
