"""Compute the eight behavioural features for each customer.

Features derive from per-customer totals. Sums combine map-side and distinct counts shuffle on
(customer, invoice) and (customer, product), so even the largest customer is spread over many tasks.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwise.errors import NotEnoughDataError
from tillwise.functions.lines import is_purchase
from tillwise.functions.numeric import (
    days_between,
    timestamp_ntz_literal,
    safe_divide,
    stable_sum,
    sum_or_zero,
)
from tillwise.functions.tasks import explode_range
from tillwise.sources.workspace import materialize

REFERENCE_DATE_OFFSET = timedelta(days=1)

# Aggregate function for each measure that can be combined row by row, unlike the distinct counts.
_MEASURE_AGGREGATORS = {
    "first_purchase": F.min,
    "last_purchase": F.max,
    "spend": stable_sum,
    "units": sum_or_zero,
    "invoiced_units": sum_or_zero,
    "returned_units": sum_or_zero,
}


@dataclass(frozen=True)
class CustomerFeatures:
    """A feature table with its recency reference date and row count."""

    table: DataFrame
    reference_date: datetime
    customers: int


def line_aggregates() -> list[Column]:
    """Return aggregate expressions for the additive measures over cleaned lines."""
    is_purchase_line = is_purchase()
    quantity = F.col("quantity")
    line_measures = {
        "first_purchase": F.when(is_purchase_line, F.col("invoice_date")),
        "last_purchase": F.when(is_purchase_line, F.col("invoice_date")),
        "spend": F.when(is_purchase_line, F.col("line_total")),
        "units": F.when(is_purchase_line, quantity),
        "invoiced_units": F.when(
            is_purchase_line & F.col("invoice").isNotNull(), quantity
        ),
        "returned_units": F.when(~is_purchase_line, F.abs(quantity)),
    }
    return [
        agg_func(line_measures[name]).alias(name)
        for name, agg_func in _MEASURE_AGGREGATORS.items()
    ]


def _group_for_subtotals(lines: DataFrame, *extra_keys: str) -> GroupedData:
    """Group each customer's lines separately by purchased product, purchase invoice and each extra key.

    Only the last grouping set keeps `kind`, and therefore the measures, so the many other subtotals stay nearly empty.
    """
    keys = {
        "bought_product": F.when(is_purchase(), F.col("stock_code")),
        "bought_invoice": F.when(is_purchase(), F.col("invoice")),
        **{key: F.col(key) for key in extra_keys},
    }
    key_no = F.col("key_no")
    masked_keys = {
        name: F.when(key_no == index, value)
        for index, (name, value) in enumerate(keys.items())
    }
    exploded = lines.withColumn("key_no", explode_range(len(keys))).withColumns(
        masked_keys
    )
    return exploded.withColumn(
        "kind", F.when(key_no == len(keys) - 1, F.col("kind"))
    ).groupBy("customer_id", *keys)


def _total_aggregates() -> list[Column]:
    """Return aggregate expressions that roll subtotals up into totals."""
    return [
        F.count("bought_invoice").alias("invoices"),
        F.count("bought_product").alias("products"),
        *(
            agg_func(F.col(name)).alias(name)
            for name, agg_func in _MEASURE_AGGREGATORS.items()
        ),
    ]


def customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned `lines` into one row per customer with all the totals needed to compute features."""
    return (
        _group_for_subtotals(lines)
        .agg(*line_aggregates())
        .groupBy("customer_id")
        .agg(*_total_aggregates())
    )


def _has_features() -> Column:
    return F.col("last_purchase").isNotNull() & (F.col("invoices") > 0)


def _feature_columns(reference_date: Column) -> list[Column]:
    return [
        days_between(F.col("last_purchase"), reference_date).alias("recency"),
        F.col("invoices").alias("frequency"),
        F.col("spend").alias("monetary"),
        safe_divide("spend", "invoices").alias("aov"),
        F.col("products").alias("product_variety"),
        safe_divide("returned_units", "units").alias("return_ratio"),
        safe_divide("invoiced_units", "invoices").alias("avg_qty_per_order"),
        days_between(F.col("first_purchase"), F.col("last_purchase")).alias(
            "active_span"
        ),
    ]


def filter_eligible_customers(totals: DataFrame) -> DataFrame:
    """Keep customers with at least one dated purchase and at least one invoiced purchase."""
    return totals.filter(_has_features())


def features_as_of(totals: DataFrame, reference_date: datetime) -> DataFrame:
    """Compute features with recency relative to `reference_date`. Later purchases give a negative recency."""
    return filter_eligible_customers(totals).select(
        "customer_id", *_feature_columns(timestamp_ntz_literal(reference_date))
    )


def current_features(totals: DataFrame) -> CustomerFeatures:
    """Compute features as of one day after the latest purchase. `totals` is read twice, so materialize it first."""
    summary = totals.agg(
        F.max("last_purchase"), F.count_if(_has_features()), F.max("products")
    )
    latest_purchase, num_customers, max_basket_size = summary.first()
    if not max_basket_size:
        raise NotEnoughDataError(
            "There are no purchases to build customer features from"
        )
    reference_date = latest_purchase and latest_purchase + REFERENCE_DATE_OFFSET
    return CustomerFeatures(
        features_as_of(totals, reference_date), reference_date, num_customers
    )


def build_features(lines: DataFrame) -> CustomerFeatures:
    """Compute current features for all customers in one pass over the cleaned `lines`."""
    return current_features(materialize(customer_totals(lines)))


def features_by_month(lines: DataFrame) -> DataFrame:
    """Compute each customer's features as of the end of every month in which the shop made a sale.

    Each line is aggregated once, in its own month. Running totals are then forward-filled to later months.
    """
    monthly_deltas = materialize(_monthly_deltas(lines))
    # Four-digit years limit the number of months, which bounds this array and each customer's window.
    months = (
        monthly_deltas.filter(F.col("last_purchase").isNotNull())
        .agg(F.collect_set("month_end"))
        .scalar()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_end")
    additive_columns = (
        "invoices",
        "products",
        "spend",
        "units",
        "invoiced_units",
        "returned_units",
    )
    running_totals = monthly_deltas.withColumns(
        {
            **{name: F.sum(name).over(customer_window) for name in additive_columns},
            "first_purchase": F.min("first_purchase").over(customer_window),
            "last_purchase": F.max("last_purchase").over(customer_window),
            "next_change": F.lead("month_end").over(customer_window),
        }
    )
    as_of = F.col("as_of")
    next_change = F.col("next_change")
    return (
        filter_eligible_customers(running_totals)
        .withColumn("months", months)
        .withColumn("as_of", F.explode("months"))
        .filter(
            (as_of >= F.col("month_end"))
            & (next_change.isNull() | (as_of < next_change))
        )
        .select("as_of", "customer_id", *_feature_columns(as_of))
    )


def _monthly_deltas(lines: DataFrame) -> DataFrame:
    """Compute monthly increments to each customer's totals. Invoices and products count in the month first seen."""
    month = F.trunc(F.col("invoice_date").cast("date"), "month")
    month_end = F.add_months(F.min(month), 1).cast("timestamp_ntz")
    dated_lines = lines.filter(F.col("invoice_date").isNotNull()).withColumn(
        "month", month
    )
    subtotals = _group_for_subtotals(dated_lines, "month").agg(
        month_end.alias("month_end"), *line_aggregates()
    )
    return subtotals.groupBy("customer_id", "month_end").agg(*_total_aggregates())
