"""Clean raw ledger rows into purchases and returns, and report on the rejected rows.

All rules are row-level except deduplication, which shuffles by customer. Rows of very large customers are shuffled
on all columns after a map-side aggregation, so neither hot customers nor heavily duplicated rows cause skew.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import DirtyLedgerError
from tillwise.functions import lines as line
from tillwise.functions.frames import HotKeys
from tillwise.functions.numeric import sum_or_zero
from tillwise.functions.tasks import MAX_TASKS, task_count
from tillwise.schema import LEDGER_COLUMNS, LEDGER_TYPES, require_columns

# Rejection reasons that fail a strict run. A lenient run quarantines these rows for manual review.
QUARANTINE_REASONS = ("bad_date", "zero_quantity")
COPIES_PER_TASK = 100_000
# Minimum rows that justify a separate task, and maximum rows deduplicated per task.
TASK_LINES = (50_000, 500_000)


def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its condition, in order of precedence."""
    return {
        "no_customer": F.col("customer_id").isNull(),
        "bad_date": line.has_invalid_date(),
        "non_product": ~line.is_product(),
        "bad_price": ~line.has_positive_price(),
        "zero_quantity": line.is_zero_quantity_purchase(),
    }


def _first_rejection_reason() -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in _rejection_rules().items())
    )


def _line_kind() -> Column:
    return F.when(
        line.is_cancellation() | line.has_negative_quantity(), "return"
    ).otherwise("purchase")


def _cast_columns(raw: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    require_columns(raw, [*LEDGER_COLUMNS, *extra_columns], "ledger")
    typed_columns = (
        F.col(name).cast(data_type) for name, data_type in LEDGER_TYPES.items()
    )
    return raw.select(*typed_columns, *(f"`{name}`" for name in extra_columns))


def enforce_ledger_schema(
    raw: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Require the eight ledger columns, cast them to their schema types and replace NaN prices with null."""
    return _cast_columns(raw, extra_columns).withColumn(
        "price", F.when(~F.isnan("price"), F.col("price"))
    )


def standardize_dates(raw: DataFrame, date_format: str | None) -> DataFrame:
    """Rewrite dates of another Spark pattern, such as `M/d/yyyy H:mm`; other text stays as it is."""
    if date_format is None:
        return raw
    require_columns(raw, LEDGER_COLUMNS, "ledger")
    date_text = F.col("invoice_date")
    pattern = F.lit(date_format)
    standardized = F.substring(
        F.to_timestamp_ntz(date_text, pattern).cast("string"), 1, len(line.DATE_FORMAT)
    )
    is_parseable = F.try_to_timestamp(date_text, pattern).isNotNull()
    return raw.withColumn(
        "invoice_date", F.when(is_parseable, standardized).otherwise(date_text)
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`. Nulls compare as equal."""
    return df.groupBy(*(f"`{name}`" for name in df.columns)).agg(
        F.count("*").alias("copies")
    )


def valid_lines(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return valid rows with parsed dates, without deduplicating. Supports streaming DataFrames."""
    is_valid = reduce(and_, (~condition for condition in _rejection_rules().values()))
    valid_rows = _cast_columns(raw, extra_columns).filter(is_valid)
    return valid_rows.withColumn(
        "invoice_date", F.col("invoice_date").try_cast("timestamp_ntz")
    )


def flag_lines(lines: DataFrame) -> DataFrame:
    """Add `is_cancelled`, `is_return`, `kind` and `line_total`."""
    return lines.withColumns(
        {
            "is_cancelled": line.is_cancellation(),
            "is_return": line.has_negative_quantity(),
            "kind": _line_kind(),
            "line_total": F.col("quantity") * F.col("price"),
        }
    )


def deduplicate_lines(
    raw: DataFrame,
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate `transform(raw, extra_columns)`. The transform must be row-level and drop null customer IDs.

    Partitioning by customer improves compression and lets later per-customer sums combine map-side.
    Partitions are sized by row count to avoid spilling, which costs an initial pass over the customer IDs.
    """
    customer_rows = _cast_columns(raw, extra_columns).filter(
        F.col("customer_id").isNotNull()
    )
    hot_keys = HotKeys.of(customer_rows, ["customer_id"], COPIES_PER_TASK)
    num_partitions = min(task_count(raw, hot_keys.table_rows, *TASK_LINES), MAX_TASKS)
    non_skewed_rows = (
        transform(customer_rows.filter(~hot_keys.is_hot()), extra_columns)
        .repartition(num_partitions, "customer_id")
        .distinct()
    )
    return (
        non_skewed_rows.union(
            transform(customer_rows.filter(hot_keys.is_hot()), extra_columns).distinct()
        )
        if hot_keys.digests
        else non_skewed_rows
    )


def clean_lines(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return valid, deduplicated lines, each flagged as a purchase or a return.

    `extra_columns` are retained and included in the deduplication key.
    """
    return flag_lines(deduplicate_lines(raw, valid_lines, extra_columns))


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Return only the purchases from `clean_lines`."""
    return clean_lines(raw).filter(line.is_purchase())


def tag_quarantined_lines(
    raw: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid and quarantined rows together so both can be written in one pass. Duplicates are retained.

    Quarantined rows have a `reason` and keep their original date string in `invoice_date_text`.
    """
    reason = F.col("reason")
    rows = (
        enforce_ledger_schema(raw, extra_columns)
        .filter(F.col("customer_id").isNotNull())
        .withColumn("reason", _first_rejection_reason())
    )
    return rows.filter(
        F.coalesce(reason.isin(*QUARANTINE_REASONS), F.lit(True))
    ).withColumns(
        {
            "invoice_date_text": F.when(reason.isNotNull(), F.col("invoice_date")),
            "invoice_date": line.invoice_time(),
        }
    )


def find_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return every raw row removed by cleaning, with the first matching `reason`.

    Rejected and clean rows together make up the full ledger. Duplicates are counted and then expanded
    in bounded batches, so a row duplicated a billion times never ends up in a single task.
    """
    rows = enforce_ledger_schema(raw)
    is_guest = F.col("customer_id").isNull()
    rejections = F.array(
        F.struct(
            _first_rejection_reason().alias("reason"),
            F.lit(1).cast("bigint").alias("times"),
        ),
        F.struct(
            F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("times")
        ),
    )
    rejection_counts = (
        count_duplicates(rows.filter(~is_guest))
        .select(*LEDGER_COLUMNS, F.inline(rejections))
        .filter(F.col("reason").isNotNull() & (F.col("times") > 0))
    )
    guest_rows = rows.filter(is_guest).withColumn("reason", F.lit("no_customer"))
    return guest_rows.unionByName(_repeat_rows(rejection_counts))


def _repeat_rows(row_counts: DataFrame) -> DataFrame:
    batch_end = F.least(F.col("times"), F.col("portion") + (COPIES_PER_TASK - 1))
    return (
        row_counts.withColumn(
            "portion", F.explode(F.sequence(F.lit(1), "times", F.lit(COPIES_PER_TASK)))
        )
        .repartition(
            row_counts.sparkSession.sparkContext.defaultParallelism,
            *LEDGER_COLUMNS,
            "portion",
        )
        .withColumn("copy", F.explode(F.sequence("portion", batch_end)))
        .drop("times", "portion", "copy")
    )


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of the row counts after each cleaning step and the data left for modelling."""
    classified = count_duplicates(enforce_ledger_schema(raw)).withColumns(
        {
            "outcome": F.coalesce(_first_rejection_reason(), _line_kind()),
            "invoice_date": line.invoice_time(),
        }
    )
    outcome = F.col("outcome")
    has_customer = outcome != "no_customer"
    is_purchase = outcome == "purchase"
    is_valid = outcome.isin("purchase", "return")
    passes_price_filter = is_valid | (outcome == "zero_quantity")
    return classified.agg(
        sum_or_zero("copies").alias("starting_rows"),
        sum_or_zero(F.when(has_customer, F.col("copies"))).alias("after_customer_id"),
        F.count_if(has_customer).alias("after_deduplication"),
        F.count_if(outcome == "bad_date").alias("bad_date_rows"),
        F.count_if(passes_price_filter | (outcome == "bad_price")).alias(
            "after_product_filter"
        ),
        F.count_if(passes_price_filter).alias("after_price_filter"),
        F.count_if(outcome == "zero_quantity").alias("zero_quantity_rows"),
        F.count_if(is_purchase).alias("purchase_rows"),
        F.count_if(outcome == "return").alias("return_rows"),
        F.count_distinct(F.when(is_purchase, F.col("customer_id"))).alias(
            "model_customers"
        ),
        F.count_distinct(F.when(is_purchase, F.col("stock_code"))).alias(
            "model_products"
        ),
        F.count_if(is_valid & F.col("description").isNull()).alias(
            "description_missing_after_cleaning"
        ),
        F.min(F.when(is_purchase, F.col("invoice_date"))).alias("first_purchase"),
        F.max(F.when(is_purchase, F.col("invoice_date"))).alias("last_purchase"),
    )


def ledger_checks(raw: DataFrame) -> DataFrame:
    """Return `check_name`, `violations` and `passed` for the three data quality checks a strict run requires.

    Only violating rows are deduplicated on all columns, so a clean ledger shuffles very little data.
    """
    outcome = F.col("outcome")
    classified = enforce_ledger_schema(raw).withColumn(
        "outcome", F.coalesce(_first_rejection_reason(), _line_kind())
    )
    violating_row = F.when(outcome.isin(*QUARANTINE_REASONS), F.struct(*LEDGER_COLUMNS))
    distinct_outcomes = classified.select(
        outcome, violating_row.alias("suspect")
    ).distinct()
    violation_counts = distinct_outcomes.agg(
        F.count_if(outcome == "bad_date").alias("dates_parse"),
        F.count_if(outcome == "zero_quantity").alias("purchases_positive"),
        (F.count_if(outcome == "purchase") == 0).cast("bigint").alias("has_purchases"),
    )
    checks = violation_counts.unpivot(
        [], violation_counts.columns, "check_name", "violations"
    )
    return checks.withColumn("passed", F.col("violations") == 0)


def require_valid(raw: DataFrame) -> None:
    """Raise `DirtyLedgerError` unless the ledger passes all of `ledger_checks`."""
    failed_checks = ledger_checks(raw).filter(~F.col("passed")).collect()
    if failed_checks:
        details = ", ".join(
            f"{check.check_name} ({check.violations})" for check in failed_checks
        )
        raise DirtyLedgerError(f"The ledger fails these checks: {details}")


def check_histories(raw: DataFrame) -> DataFrame:
    """Report whether each customer's raw lines can be scored without cleaning."""
    rows = (
        enforce_ledger_schema(raw)
        .filter(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("kind", _line_kind())
    )
    has_non_positive_value = (F.col("quantity") <= 0) | (F.col("price") <= 0)
    histories = rows.groupBy("customer_id").agg(
        F.count_if(line.is_purchase()).alias("purchase_lines"),
        F.count_if(~line.is_purchase()).alias("return_lines"),
        F.count_if(line.is_purchase() & has_non_positive_value).alias("bad_lines"),
    )
    status = F.when(F.col("purchase_lines") == 0, "no_purchases").when(
        F.col("bad_lines") > 0, "not_clean"
    )
    return histories.withColumn("status", status.otherwise("ok"))
