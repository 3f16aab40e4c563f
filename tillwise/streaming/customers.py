"""Streaming updates to customer features and segments. Each micro-batch upserts only the affected customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.lines import is_purchase
from tillwise.operators.cleaning import valid_lines
from tillwise.operators.features import line_aggregates
from tillwise.operators.scoring import SegmentModel
from tillwise.plans.refresh import FeatureTable
from tillwise.schema import SEGMENT_TYPES
from tillwise.sources.versioned import KeyedTable
from tillwise.streaming.batches import make_idempotent, start_stream
from tillwise.streaming.sightings import first_sightings


def aggregate_running_totals(raw_df: DataFrame) -> DataFrame:
    """Compute the streaming equivalent of `customer_totals` from raw lines.

    Lines and invoices per customer are unbounded, so each gets its own state entry. Distinct products are
    bounded by the catalog size, so they are stored as a single set alongside the customer's totals.
    """
    return (
        first_sightings(valid_lines(raw_df), {"invoice": ["customer_id", "invoice"]})
        .groupBy("customer_id")
        .agg(
            F.count(F.when(F.col("sighting") == "invoice", F.col("invoice"))).alias(
                "invoices"
            ),
            F.size(F.collect_set(F.when(is_purchase(), F.col("stock_code"))))
            .cast("bigint")
            .alias("products"),
            *line_aggregates(),
        )
    )


def start_feature_stream(
    raw_df: DataFrame, table: FeatureTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the feature table from a stream of raw lines."""
    return start_stream(
        aggregate_running_totals(raw_df),
        make_idempotent(table, table.upsert),
        table.path,
        interval,
    )


def start_assignment_stream(
    raw_df: DataFrame,
    model: SegmentModel,
    table: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Rescore customers on their running totals as new lines arrive, and upsert the results by `customer_id`."""
    assignments = model.score_totals(aggregate_running_totals(raw_df)).select(
        *SEGMENT_TYPES
    )
    return start_stream(
        assignments, make_idempotent(table, table.upsert), table.path, interval
    )
