"""Schemas of the tables that jobs read and write."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillwise.errors import MissingColumnsError

LEDGER_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "string",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LEDGER_COLUMNS = tuple(LEDGER_TYPES)

FEED_TYPES = {"received_at": "timestamp_ntz", **LEDGER_TYPES}

CLEAN_TYPES = {
    **LEDGER_TYPES,
    "invoice_date": "timestamp_ntz",
    "is_cancelled": "boolean",
    "is_return": "boolean",
    "kind": "string",
    "line_total": "double",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

REQUEST_TYPES = {
    "request_id": "bigint",
    "customer_id": "bigint",
    "requested_at": "timestamp_ntz",
}

# The feature order here defines the element order of every vector and centroid.
FEATURE_TYPES = {
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "aov": "double",
    "product_variety": "bigint",
    "return_ratio": "double",
    "avg_qty_per_order": "double",
    "active_span": "bigint",
}
FEATURES = tuple(FEATURE_TYPES)

SEGMENT_TYPES = {
    "customer_id": "bigint",
    **FEATURE_TYPES,
    "cluster_id": "bigint",
    "persona": "string",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `df`. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"The {table_name} lacks required columns: {', '.join(missing)}"
        )
