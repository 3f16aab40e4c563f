"""Streaming queries that maintain the ledger: ingesting exports, cleaning lines, and auditing the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.audit import audit_by_day
from tillwise.operators.cleaning import tag_quarantined_lines
from tillwise.plans.clean import CleanLedger, route_lines
from tillwise.plans.ingest import route_records, find_unreadable_files
from tillwise.sources.csv_records import assemble_records, stream_lines
from tillwise.sources.versioned import KeyedTable, TableSet
from tillwise.streaming.batches import make_idempotent, start_stream
from tillwise.streaming.sightings import drop_repeats


def start_ingest_stream(
    csv_dir: str, store: TableSet, interval: str | None = None
) -> StreamingQuery:
    """Ingest new CSV files from `csv_dir` into the raw store. Rejected files are recorded and skipped."""

    def ingest_batch(lines: DataFrame, version: int) -> None:
        unreadable = find_unreadable_files(lines.sparkSession, csv_dir)
        unreported = unreadable.join(
            store.read("refused_files"), ["file_name", "reason"], "left_anti"
        )
        store.append(
            route_records(assemble_records(lines)).unionByName(
                unreported, allowMissingColumns=True
            ),
            version,
        )

    return start_stream(
        stream_lines(store.spark, csv_dir),
        make_idempotent(store, ingest_batch),
        store.path,
        interval,
    )


def start_cleaning_stream(
    raw_df: DataFrame, ledger: CleanLedger, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate raw lines and append each to the purchases, returns or quarantine table."""
    routed_df = route_lines(drop_repeats(tag_quarantined_lines(raw_df)))
    return start_stream(
        routed_df, make_idempotent(ledger, ledger.append), ledger.path, interval
    )


def open_daily_audit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of audit counters, keyed by `received_day`."""
    return KeyedTable(spark, path, ["received_day"])


def start_audit_stream(
    feed: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert audit counters into a table from `open_daily_audit_table`. The state holds one row per day."""
    return start_stream(
        audit_by_day(feed), make_idempotent(table, table.upsert), table.path, interval
    )
