"""Queries that audit, validate and clean the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import audit, cleaning, scoring
from tillwise.plans.clean import write_clean_ledger
from tillwise.schema import CLEAN_COLUMNS, LEDGER_COLUMNS
from tillwise.sources.shop import ShopTables
from tillwise.sources.workspace import new_scratch_path

LEDGER_COLUMNS_SQL = ", ".join(LEDGER_COLUMNS)


def classified_rows_sql(source: str) -> str:
    """Build SQL that replaces NaN prices with null and classifies each row of `source` by the cleaning rules."""
    return rf"""
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
                   WHEN invoice_date IS NOT NULL AND moment IS NULL THEN 'bad_date'
                   WHEN NOT product THEN 'non_product'
                   WHEN price IS NULL OR price <= 0 THEN 'bad_price'
                   WHEN cancelled OR quantity < 0 THEN 'return'
                   WHEN quantity = 0 THEN 'zero_quantity'
                   ELSE 'purchase' END AS verdict
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price),
                 CASE WHEN regexp_full_match(invoice_date, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                      THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS moment,
                 coalesce(starts_with(invoice, 'C'), false) AS cancelled,
                 coalesce(regexp_matches(stock_code, '^\p{{Nd}}'), false) AS product
          FROM {source})"""


def clean_lines_sql(source: str, *extra_columns: str) -> str:
    """Build SQL that selects the deduplicated purchases and returns from `source`."""
    return f"""
    SELECT DISTINCT invoice, stock_code, description, quantity, moment AS invoice_date, price, customer_id, country,
           cancelled AS is_cancelled, coalesce(quantity < 0, false) AS is_return, verdict AS kind,
           {", ".join(["quantity * price AS line_total", *extra_columns])}
    FROM ({classified_rows_sql(source)}) WHERE verdict IN ('purchase', 'return')"""


CLASSIFIED_LEDGER_SQL = classified_rows_sql("invoice_lines")
CLASSIFIED_FEED_SQL = classified_rows_sql("new_invoice_lines")
CLEAN_FEED_SQL = clean_lines_sql("new_invoice_lines")
CLEAN_HISTORY_SQL = clean_lines_sql(
    f"(SELECT {LEDGER_COLUMNS_SQL} FROM invoice_lines UNION ALL SELECT {LEDGER_COLUMNS_SQL} FROM new_invoice_lines)"
)


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the raw ledger's size, date range, nulls, duplicates and anomalous values."""
    return audit.audit_report(ShopTables(spark, data_dir).ledger())


AUDIT_REPORT_SQL = f"""
SELECT count(*) AS row_count, (SELECT list(column_name) FROM (DESCRIBE invoice_lines)) AS column_names,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice) AS unique_invoices,
       count(DISTINCT stock_code) AS unique_stock_codes, count(DISTINCT description) AS unique_descriptions,
       count(DISTINCT country) AS unique_countries,
       min(moment) AS date_min, max(moment) AS date_max, count(*) - count(moment) AS invalid_dates,
       {", ".join(f"count(*) - count({name}) AS missing_{name}" for name in LEDGER_COLUMNS)},
       count(*) - count(DISTINCT ({LEDGER_COLUMNS_SQL})) AS exact_duplicates,
       count(*) FILTER (cancelled) AS cancelled_rows, count(DISTINCT invoice) FILTER (cancelled) AS cancelled_invoices,
       count(*) FILTER (quantity < 0) AS negative_quantity_rows,
       count(*) FILTER (quantity < 0 AND NOT cancelled) AS non_cancelled_negative_quantity_rows,
       count(*) FILTER (quantity = 0) AS zero_quantity_rows,
       count(*) FILTER (price = 0) AS zero_price_rows, count(*) FILTER (price < 0) AS negative_price_rows,
       count(*) FILTER (NOT product) AS non_product_rows,
       count(DISTINCT stock_code) FILTER (NOT product) AS non_product_codes
FROM ({CLASSIFIED_LEDGER_SQL})"""


def audit_cardinalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audit's distinct counts to within about 1%, for ledgers too large to count exactly."""
    return audit.estimate_cardinalities(ShopTables(spark, data_dir).ledger())


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated raw rows with their occurrence counts."""
    return audit.duplicate_lines(ShopTables(spark, data_dir).ledger())


DUPLICATE_LINES_SQL = f"""
SELECT {LEDGER_COLUMNS_SQL}, count(*) AS copies FROM ({CLASSIFIED_LEDGER_SQL}) GROUP BY ALL HAVING count(*) > 1"""


def non_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and net amounts for the charges and other non-product codes that cleaning removes."""
    return audit.non_product_codes(ShopTables(spark, data_dir).ledger())


NON_PRODUCT_CODES_SQL = f"""
SELECT stock_code, count(*) AS row_count, count(DISTINCT invoice) AS invoices,
       count(DISTINCT customer_id) AS customers, coalesce(fsum(quantity * price), 0) AS net_amount
FROM ({CLASSIFIED_LEDGER_SQL}) WHERE NOT product GROUP BY ALL"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases, returns and quarantined lines, then read back the purchases and returns."""
    ledger = write_clean_ledger(
        ShopTables(spark, data_dir).ledger(),
        new_scratch_path(spark, "ledger"),
        by_month=False,
    )
    return ledger.lines().select(*CLEAN_COLUMNS)


CLEAN_TRANSACTIONS_SQL = clean_lines_sql("invoice_lines")
PURCHASES_SQL = f"SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE kind = 'purchase'"


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the row counts after each cleaning step."""
    return cleaning.cleaning_report(ShopTables(spark, data_dir).ledger())


CLEANING_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS starting_rows,
       (SELECT count(customer_id) FROM invoice_lines) AS after_customer_id,
       count(*) AS after_deduplication, count(*) FILTER (verdict = 'bad_date') AS bad_date_rows,
       count(*) FILTER (verdict NOT IN ('bad_date', 'non_product')) AS after_product_filter,
       count(*) FILTER (verdict NOT IN ('bad_date', 'non_product', 'bad_price')) AS after_price_filter,
       count(*) FILTER (verdict = 'zero_quantity') AS zero_quantity_rows,
       count(*) FILTER (verdict = 'purchase') AS purchase_rows, count(*) FILTER (verdict = 'return') AS return_rows,
       count(DISTINCT customer_id) FILTER (verdict = 'purchase') AS model_customers,
       count(DISTINCT stock_code) FILTER (verdict = 'purchase') AS model_products,
       count(*) FILTER (verdict IN ('purchase', 'return') AND description IS NULL)
           AS description_missing_after_cleaning,
       min(moment) FILTER (verdict = 'purchase') AS first_purchase,
       max(moment) FILTER (verdict = 'purchase') AS last_purchase
FROM (SELECT DISTINCT * FROM ({CLASSIFIED_LEDGER_SQL}) WHERE customer_id IS NOT NULL)"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row that cleaning rejects, with the reason, for ledger reconciliation."""
    return cleaning.find_rejected_lines(ShopTables(spark, data_dir).ledger())


REJECTED_LINES_SQL = f"""
SELECT {LEDGER_COLUMNS_SQL},
       CASE WHEN customer_id IS NOT NULL AND row_number() OVER (PARTITION BY {LEDGER_COLUMNS_SQL}) > 1
            THEN 'duplicate' ELSE verdict END AS reason
FROM ({CLASSIFIED_LEDGER_SQL}) QUALIFY reason NOT IN ('purchase', 'return')"""


def validate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict-mode data quality checks on the ledger and feed. `tillwise validate` exits on a failure."""
    shop = ShopTables(spark, data_dir)
    ledger_checks, feed_checks = (
        cleaning.ledger_checks(shop.table(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("invoice_lines", "new_invoice_lines")
    )
    return ledger_checks.union(feed_checks)


VALIDATE_LEDGER_SQL = f"""
WITH judged AS (SELECT 'invoice_lines' AS table_name, verdict, {LEDGER_COLUMNS_SQL} FROM ({CLASSIFIED_LEDGER_SQL})
                UNION SELECT 'new_invoice_lines', verdict, {LEDGER_COLUMNS_SQL} FROM ({CLASSIFIED_FEED_SQL})),
counts AS (SELECT table_name, count(*) FILTER (verdict = 'bad_date') AS dates_parse,
                  count(*) FILTER (verdict = 'zero_quantity') AS purchases_positive,
                  (count(*) FILTER (verdict = 'purchase') = 0)::BIGINT AS has_purchases
           FROM (VALUES ('invoice_lines'), ('new_invoice_lines')) AS tables(table_name)
           LEFT JOIN judged USING (table_name) GROUP BY ALL)
SELECT *, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (dates_parse, purchases_positive, has_purchases))"""


def check_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each customer's lines in the feed can be scored without cleaning."""
    return cleaning.check_histories(ShopTables(spark, data_dir).feed())


CHECK_HISTORIES_SQL = f"""
SELECT customer_id, count(*) FILTER (NOT back) AS purchase_lines, count(*) FILTER (back) AS return_lines,
       count(*) FILTER (NOT back AND (quantity <= 0 OR price <= 0)) AS bad_lines,
       CASE WHEN purchase_lines = 0 THEN 'no_purchases' WHEN bad_lines > 0 THEN 'not_clean' ELSE 'ok' END AS status
FROM (SELECT DISTINCT {LEDGER_COLUMNS_SQL}, cancelled OR coalesce(quantity < 0, false) AS back
      FROM ({CLASSIFIED_FEED_SQL}) WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases, returns and stored segment of each customer with a recommendation request."""
    shop = ShopTables(spark, data_dir)
    return scoring.get_customer_history(shop.ledger(), shop.requests(), shop.segments())


CUSTOMER_HISTORY_SQL = f"""
SELECT lines.*, cluster_id FROM ({CLEAN_TRANSACTIONS_SQL}) AS lines LEFT JOIN stored_segments USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM recommendation_requests)"""
