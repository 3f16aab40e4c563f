"""Tests for personas, saved models and scoring."""

import pytest
from pyspark.sql import functions as F
from tillwise.errors import ModelError
from tillwise.functions.frames import create_local_df
from tillwise.operators.scoring import check_assignments

# Median recency, frequency, monetary value and return ratio of each cluster, and the expected persona.
PROFILES = {
    "usual": [
        (10, 8, 3000, 0.01, "Champions"),
        (50, 2, 500, 0, "Occasional Buyers"),
        (200, 1, 200, 0, "Dormant / Lapsed"),
        (90, 2, 600, 0.4, "High-Return Risk"),
    ],
    "return ratio at the threshold": [
        (5, 9, 400, 0, "Loyal Regulars"),
        (8, 1, 100, 0, "Recent / Growing"),
        (300, 6, 5000, 0.1, "At-Risk High-Value"),
        (60, 3, 900, 0, "Occasional Buyers"),
        (150, 2, 200, 0, "Dormant / Lapsed"),
    ],
    "tie for most returns": [
        (10, 8, 3000, 0.01, "Champions"),
        (50, 2, 500, 0, "Occasional Buyers"),
        (200, 1, 200, 0.4, "Dormant / Lapsed"),
        (90, 2, 600, 0.4, "At-Risk High-Value"),
    ],
}


def test_reassigned_and_missing_customers_count_as_mismatches(spark):
    trained_df = create_local_df(
        spark, [(1, 0), (2, 0), (3, 1)], "customer_id bigint, cluster_id bigint"
    )
    scored_df = trained_df.filter("customer_id > 1").withColumns(
        {"cluster_id": F.lit(1), "recency": F.lit(0)}
    )
    with pytest.raises(ModelError, match="2 customers"):
        check_assignments(trained_df, scored_df)
