"""Validate and ingest the branches' CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.audit import audit_by_file
from tillwise.plans.ingest import ingest_records
from tillwise.queries.ledger import LEDGER_COLUMNS_SQL, classified_rows_sql
from tillwise.sources.exports import check_headers, parse_exports
from tillwise.sources.shop import ShopTables
from tillwise.sources.workspace import new_scratch_path

EXPORT_FIELDS_SQL = """
SELECT file_name, record_no,
       CASE WHEN regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",]*))+') THEN
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] END AS fields
FROM export_records WHERE record_text <> ''"""


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export has all required columns, listing any missing or extra columns."""
    return check_headers(ShopTables(spark, data_dir).export_records())


CHECK_EXPORT_HEADERS_SQL = f"""
WITH files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (record_no = 0), []) AS header,
           count(*) FILTER (record_no <> 0) AS data_records,
           ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country']
               AS required
    FROM (SELECT DISTINCT file_name FROM export_records) LEFT JOIN ({EXPORT_FIELDS_SQL}) USING (file_name)
    GROUP BY file_name)
SELECT file_name, list_has_all(header, required) AS accepted,
       [name FOR name IN required IF NOT list_contains(header, name)] AS missing_columns,
       [name FOR name IN header IF name <> '' AND NOT list_contains(required, name)] AS extra_columns, data_records
FROM files"""

PARSED_EXPORTS_SQL = rf"""
WITH records AS ({EXPORT_FIELDS_SQL}),
bound AS (
    SELECT file_name, data.record_no, len(data.fields) <= len(header.fields) AS fits,
           [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN text END FOR text IN
               [data.fields[list_position(header.fields, name)] FOR name IN
                   ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country']
           ]] AS texts
    FROM records AS data JOIN records AS header USING (file_name) JOIN ({CHECK_EXPORT_HEADERS_SQL}) USING (file_name)
    WHERE accepted AND header.record_no = 0 AND data.record_no <> 0)
SELECT file_name, record_no, texts[1] AS invoice, texts[2] AS stock_code, texts[3] AS description,
       try_cast(regexp_extract(texts[4], '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS quantity, texts[5] AS invoice_date,
       try_cast(texts[6] AS DOUBLE) AS price,
       try_cast(regexp_extract(texts[7], '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS customer_id, texts[8] AS country,
       coalesce(fits AND (texts[4] IS NULL OR quantity IS NOT NULL) AND (texts[6] IS NULL OR isfinite(price))
                AND (texts[7] IS NULL OR customer_id IS NOT NULL), false) AS loaded
FROM bound"""


def ingest_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports into the `ledger`, `quarantine` and `refused_files` tables, then read back the ledger.

    Use `plans.ingest.ingest_folder` to ingest directly from a directory of CSV files.
    """
    store = ingest_records(
        ShopTables(spark, data_dir).export_records(), new_scratch_path(spark, "raw")
    )
    return store.read("ledger").drop("extra_columns")


LOADED_EXPORTS_SQL = (
    f"SELECT file_name, {LEDGER_COLUMNS_SQL} FROM ({PARSED_EXPORTS_SQL}) WHERE loaded"
)


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each accepted export, so bad data can be traced to its source file."""
    return audit_by_file(parse_exports(ShopTables(spark, data_dir).export_records()))


AUDIT_EXPORT_FILES_SQL = f"""
SELECT file_name, count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT loaded) AS quarantined_rows,
       count(DISTINCT customer_id) FILTER (loaded) AS unique_customers,
       count(*) FILTER (loaded AND customer_id IS NULL) AS missing_customer_id,
       loaded_rows - count(DISTINCT ({LEDGER_COLUMNS_SQL})) FILTER (loaded) AS exact_duplicates,
       count(*) FILTER (loaded AND moment IS NULL) AS invalid_dates,
       min(moment) FILTER (loaded) AS date_min, max(moment) FILTER (loaded) AS date_max,
       count(*) FILTER (loaded AND cancelled) AS cancelled_rows,
       count(*) FILTER (loaded AND NOT product) AS non_product_rows
FROM ({CHECK_EXPORT_HEADERS_SQL}) LEFT JOIN ({classified_rows_sql(f"({PARSED_EXPORTS_SQL})")}) USING (file_name)
WHERE accepted GROUP BY file_name"""
