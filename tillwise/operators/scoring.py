"""Assign customers to the segments of a fitted model without refitting."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import ModelError
from tillwise.functions.frames import join_skewed
from tillwise.operators.cleaning import flag_lines, valid_lines
from tillwise.operators.features import customer_totals, features_as_of
from tillwise.operators.kmeans import Centroids, assign_clusters
from tillwise.operators.scaling import Scaler
from tillwise.schema import CLEAN_COLUMNS
from tillwise.sources.workspace import materialize


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: the scaler with its reference date, and each cluster's centroid and persona."""

    scaler: Scaler
    centres: Centroids
    personas: Mapping[int, str]
    seed: int | None = None

    def with_persona(self, assignments: DataFrame) -> DataFrame:
        """Add the `persona` for each row's `cluster_id`."""
        cluster_ids = F.lit(list(self.personas)).cast("array<bigint>")
        persona_by_cluster = F.map_from_arrays(
            cluster_ids, F.lit(list(self.personas.values()))
        )
        return assignments.withColumn(
            "persona", persona_by_cluster[F.col("cluster_id")]
        )

    def score_features(self, features: DataFrame) -> DataFrame:
        """Add the scaled `vector`, the nearest `cluster_id`, the `distance` to it and its `persona`."""
        return self.with_persona(
            assign_clusters(self.scaler.with_vector(features), self.centres)
        )

    def score_totals(self, totals: DataFrame) -> DataFrame:
        """Score customer totals as of the model's reference date. This is a plain projection."""
        return self.score_features(features_as_of(totals, self.scaler.reference_date))

    def score_lines(self, lines: DataFrame) -> DataFrame:
        """Score each customer in the cleaned `lines` independently."""
        return self.score_totals(customer_totals(lines))


def check_assignments(trained: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare training and newly scored cluster assignments, and raise `ModelError` on any mismatch."""
    joined = trained.select(
        "customer_id", F.col("cluster_id").alias("trained_cluster_id")
    ).join(
        scored.select(
            "customer_id", "recency", F.col("cluster_id").alias("assigned_cluster_id")
        ),
        "customer_id",
        "full",
    )
    is_consistent = F.col("trained_cluster_id").eqNullSafe(F.col("assigned_cluster_id"))
    comparison = materialize(
        joined.select(
            "customer_id",
            "recency",
            "trained_cluster_id",
            "assigned_cluster_id",
            is_consistent.alias("consistent"),
        )
    )
    mismatch_count = comparison.filter(~F.col("consistent")).count()
    if mismatch_count:
        raise ModelError(
            f"Scoring moves {mismatch_count} customers out of their training cluster"
        )
    return comparison


def _join_assignments(stored: DataFrame, scored: DataFrame) -> DataFrame:
    previous = stored.select(
        "customer_id", F.col("cluster_id").alias("from_cluster_id")
    )
    return previous.join(
        scored.select("customer_id", F.col("cluster_id").alias("to_cluster_id")),
        "customer_id",
        "full",
    )


def count_segment_migrations(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Count customers per stored-to-scored cluster transition. Null means the customer is missing on that side."""
    migrations = (
        _join_assignments(stored, scored)
        .groupBy("from_cluster_id", "to_cluster_id")
        .count()
    )
    source_total = F.sum("count").over(Window.partitionBy("from_cluster_id"))
    return migrations.withColumn(
        "share", F.col("count") / source_total
    ).withColumnRenamed("count", "customers")


def classify_segment_changes(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each customer's `previous_cluster_id` and the `outcome` of upserting `scored` into `stored`."""
    old_id = F.col("from_cluster_id")
    new_id = F.col("to_cluster_id")
    outcome = (
        F.when(new_id.isNull(), "untouched")
        .when(old_id.isNull(), "inserted")
        .when(old_id != new_id, "moved")
    )
    return _join_assignments(stored, scored).select(
        "customer_id",
        old_id.alias("previous_cluster_id"),
        outcome.otherwise("confirmed").alias("outcome"),
    )


def get_customer_history(
    raw: DataFrame, customers: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the cleaned lines for the given customers, each with their stored `cluster_id` or null.

    Other customers' lines are filtered out before deduplication to keep them out of that shuffle.
    """
    target_customers = (
        customers.select("customer_id").distinct().join(segments, "customer_id", "left")
    )
    lines = flag_lines(
        join_skewed(valid_lines(raw), target_customers, "customer_id").distinct()
    )
    return lines.select(*CLEAN_COLUMNS, "cluster_id")
