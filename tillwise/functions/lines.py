"""Predicates for classifying ledger lines, shared by auditing, cleaning and streaming.

Predicates never return null, so every line matches either a predicate or its negation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLATION_PREFIX = "C"
PRODUCT_CODE_PATTERN = r"^\p{Nd}"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_cancellation(invoice_col: str = "invoice") -> Column:
    """Check whether the invoice number marks a cancellation."""
    return null_as_false(F.col(invoice_col).startswith(CANCELLATION_PREFIX))


def is_product(stock_code_col: str = "stock_code") -> Column:
    """Check whether the stock code starts with a Unicode decimal digit; other codes are charges."""
    return null_as_false(F.col(stock_code_col).rlike(PRODUCT_CODE_PATTERN))


def has_negative_quantity() -> Column:
    """Check whether the quantity is negative, which indicates returned goods."""
    return null_as_false(F.col("quantity") < 0)


def has_positive_price() -> Column:
    """Check whether the price is positive. NaN is treated as missing, although Spark orders it above all numbers."""
    price = F.col("price")
    return price.isNotNull() & (price > 0) & ~F.isnan(price)


def is_zero_quantity_purchase() -> Column:
    """Check whether the line has zero quantity and is not a cancellation."""
    return null_as_false(F.col("quantity") == 0) & ~is_cancellation()


def invoice_time() -> Column:
    """Parse the invoice date, returning null unless it is a valid timestamp in `DATE_FORMAT`."""
    raw_date = F.col("invoice_date")
    return F.when(raw_date.rlike(DATE_PATTERN), raw_date.try_cast("timestamp_ntz"))


def has_invalid_date() -> Column:
    """Check whether the invoice date fails to parse. Null dates are not considered invalid."""
    return F.col("invoice_date").isNotNull() & invoice_time().isNull()


def is_purchase() -> Column:
    """Check whether a cleaned line is a purchase rather than a return."""
    return F.col("kind") == "purchase"
