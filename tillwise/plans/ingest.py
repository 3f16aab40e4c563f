"""Load CSV exports into the raw ledger, tracking quarantined records and rejected files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.frames import create_local_df
from tillwise.operators.cleaning import standardize_dates
from tillwise.plans.clean import CleanLedger, write_clean_ledger
from tillwise.schema import LEDGER_TYPES
from tillwise.sources.csv_records import read_records
from tillwise.sources.deliveries import InputFiles
from tillwise.sources.exports import describe_files, parse_exports
from tillwise.sources.versioned import TableSet
from tillwise.sources.workspace import materialize

# Columns holding a cleaned line's extra fields: their names in ascending order, and their values.
EXTRA_COLUMNS = ("extra_names", "extra_values")
RAW_TABLES = {
    "ledger": {
        "file_name": "string",
        **LEDGER_TYPES,
        "extra_columns": "map<string,string>",
    },
    "quarantine": {
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
        "reason": "string",
    },
    "refused_files": {
        "file_name": "string",
        "missing_columns": "array<string>",
        "data_records": "bigint",
        "reason": "string",
    },
}


def open_raw_store(spark: SparkSession, store_dir: str) -> TableSet:
    """Open the raw store's tables: `ledger`, `quarantine` (malformed records) and `refused_files`."""
    return TableSet(spark, store_dir, RAW_TABLES)


def find_unreadable_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Return a `refused_files` row for each directory entry from which no lines can be read."""
    rejected_files = (
        ("refused_files", *entry) for entry in InputFiles(spark, csv_dir).unreadable()
    )
    return create_local_df(
        spark, rejected_files, "table string, file_name string, reason string"
    )


def route_records(records: DataFrame) -> DataFrame:
    """Parse export records into raw store rows, each tagged with its target `table`."""
    files = materialize(describe_files(records))
    is_loaded = F.col("outcome") == "loaded"
    rows = (
        parse_exports(records, files)
        .filter(F.col("record_no") != 0)
        .withColumn("table", F.when(is_loaded, "ledger").otherwise("quarantine"))
        .withColumn("record_text", F.when(~is_loaded, F.col("record_text")))
        .drop("outcome")
    )
    rejection_cols = {
        "table": F.lit("refused_files"),
        "reason": F.lit("missing_columns"),
    }
    rejected_files = (
        files.filter(~F.col("accepted"))
        .withColumns(rejection_cols)
        .select("table", *RAW_TABLES["refused_files"])
    )
    return rows.unionByName(rejected_files, allowMissingColumns=True)


def ingest_records(records: DataFrame, output_dir: str) -> TableSet:
    """Overwrite the raw store in `output_dir` with the parsed export records."""
    store = open_raw_store(records.sparkSession, output_dir)
    store.replace(route_records(records))
    return store


def ingest_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> TableSet:
    """Overwrite the raw store in `output_dir` from CSV files with headers. Each file is loaded or rejected."""
    store = open_raw_store(spark, output_dir)
    rows = route_records(read_records(spark, csv_dir))
    store.replace(
        rows.unionByName(
            find_unreadable_files(spark, csv_dir), allowMissingColumns=True
        )
    )
    return store


def clean_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, date_format: str | None = None
) -> CleanLedger:
    """Ingest CSV exports into `output_dir`/raw and write the cleaned ledger to `output_dir`/ledger.

    Non-null values of named columns beyond the required ones are preserved in `EXTRA_COLUMNS`. Lines are
    duplicates only if those values match too, regardless of source file.
    """
    raw_ledger = ingest_folder(spark, csv_dir, f"{output_dir}/raw").read("ledger")
    extras = F.sort_array(
        F.filter(
            F.map_entries("extra_columns"), lambda extra: extra["value"].isNotNull()
        )
    )
    lines = standardize_dates(raw_ledger, date_format).withColumns(
        dict(zip(EXTRA_COLUMNS, [extras.key, extras.value]))
    )
    return write_clean_ledger(
        lines, f"{output_dir}/ledger", extra_columns=EXTRA_COLUMNS, by_month=False
    )
