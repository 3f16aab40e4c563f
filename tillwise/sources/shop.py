"""Read a shop's tables from a directory. Each table is a file or subdirectory named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.schema import FEED_TYPES, LEDGER_COLUMNS, require_columns
from tillwise.sources.arrivals import build_file_stream_reader


@dataclass(frozen=True)
class ShopTables:
    """Reader for the Parquet tables in `folder`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, column_types: dict[str, str]) -> DataFrame:
        """Read a table as a file stream with an explicit schema."""
        # File streams accept a directory or a glob but not a single file, so the braces turn the path into a glob.
        return build_file_stream_reader(self.spark, column_types).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def ledger(self) -> DataFrame:
        """Read the raw ledger, which has one row per invoice line."""
        return self.table("invoice_lines")

    def feed(self) -> DataFrame:
        """Read the raw lines received since the ledger closed, including `received_at`."""
        feed = self.table("new_invoice_lines")
        require_columns(feed, FEED_TYPES, "feed")
        return feed

    def ledger_and_feed(self) -> DataFrame:
        """Union the ledger and the feed. Lines present in both are deduplicated later, during cleaning."""
        ledger = self.ledger()
        require_columns(ledger, LEDGER_COLUMNS, "ledger")
        return ledger.select(*LEDGER_COLUMNS).union(self.feed().select(*LEDGER_COLUMNS))

    def segments(self) -> DataFrame:
        """Read the `cluster_id` assigned to each `customer_id` by a previous run."""
        return self.table("stored_segments").select("customer_id", "cluster_id")

    def requests(self) -> DataFrame:
        """Read the recommendation request log."""
        return self.table("recommendation_requests")

    def export_records(self) -> DataFrame:
        """Read the branch CSV exports, one row per record."""
        return self.table("export_records")
