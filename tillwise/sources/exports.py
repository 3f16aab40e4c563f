"""Parse the CSV records of branch exports into typed ledger rows.

Each file's columns are resolved from its own header, which Spark's CSV reader cannot do for a directory.
Headers are parsed once and joined to the records, which are then cast without a shuffle.
Input rows have a `file_name`, a `record_no` that is 0 for the header, and the `record_text`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import DirtyLedgerError, MissingColumnsError
from tillwise.functions.frames import join_skewed
from tillwise.schema import LEDGER_TYPES
from tillwise.sources.csv_records import FIELD_PATTERN, RECORD_PATTERN, read_records
from tillwise.sources.deliveries import InputFiles
from tillwise.sources.workspace import materialize

# Maps each ledger column to its required header name in an export.
EXPORT_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}
# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_INTEGER_PATTERN = r"^ *[+-]?\d+(\.0*)? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *\z"


def _parse_fields(text: Column) -> Column:
    """Split a CSV record into unquoted fields. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({FIELD_PATTERN})"), 1
    )
    simple_split = F.when(~text.contains('"'), F.split(text, ","))
    return simple_split.when(
        text.rlike(RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def _try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`. Return null if the value is invalid for that type."""
    if data_type == "double":
        number = text.try_cast("double")
        return F.when(
            text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if data_type == "bigint":
        decimal_value = text.try_cast("decimal(38,18)")
        # The cast rounds, so check the digits instead: after applying the exponent, the fraction must be all zeros.
        scale = F.length(F.regexp_extract(text, r"\.(\d*)", 1))
        trailing_zeros = F.length(
            F.regexp_extract(F.replace(text, F.lit(".")), "(0*)[eE]", 1)
        )
        exponent = F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("int")
        is_integral = (exponent + trailing_zeros >= scale) | ~text.rlike("[1-9].*[eE]")
        is_scientific_int = (
            text.rlike("[eE]") & text.rlike(_NUMBER_PATTERN) & is_integral
        )
        int_part = F.substring_index(text, ".", 1).try_cast(data_type)
        return F.when(text.rlike(_INTEGER_PATTERN), int_part).when(
            is_scientific_int, decimal_value.try_cast(data_type)
        )
    return text


def check_headers(records: DataFrame) -> DataFrame:
    """Return each file's `accepted` flag, missing and extra columns, and `data_records` count."""
    return describe_files(records).drop("names")


def describe_files(records: DataFrame) -> DataFrame:
    """Return the `check_headers` result plus a `names` array of each file's header columns."""
    is_header = F.col("record_no") == 0
    text = F.col("record_text")
    files = (
        records.groupBy("file_name", F.when(is_header, text).alias("header"))
        .agg(F.count_if(~is_header & (text != "")).alias("data_records"))
        .groupBy("file_name")
        .agg(
            _parse_fields(F.max("header")).alias("names"),
            F.sum("data_records").alias("data_records"),
        )
    )
    names = F.coalesce("names", F.array())
    required = list(EXPORT_HEADERS.values())
    missing = F.array_except(F.lit(required), names)
    return files.select(
        "file_name",
        (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing_columns"),
        F.filter(names, lambda name: ~name.isin("", *required)).alias("extra_columns"),
        "data_records",
        "names",
    )


def _get_column_layouts(files: DataFrame) -> DataFrame:
    """Return each accepted file's column count (`width`) and the indices of its required and extra columns."""
    names = F.col("names")
    required = list(EXPORT_HEADERS.values())
    extra_names = F.array_except(names, F.lit(["", *required]))
    return files.filter("accepted").select(
        "file_name",
        F.size(names).alias("width"),
        F.array(*(F.array_position(names, name) - 1 for name in required))
        .cast("array<int>")
        .alias("places"),
        extra_names.alias("extra_names"),
        F.transform(
            extra_names, lambda name: F.array_position(names, name).cast("int") - 1
        ).alias("extra_places"),
    )


def parse_exports(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Parse the non-empty records of accepted files into eight typed columns and an `extra_columns` map.

    `outcome` is 'header', 'loaded' or 'quarantined'; a quarantined record has a `reason`.
    Pass the result of `describe_files` as `files` to avoid recomputing it.
    """

    def get_field(index: Column) -> Column:
        text = F.get("fields", index)
        return F.when(~F.array_contains(F.lit(list(NULL_TOKENS)), text), text)

    non_empty_df = records.filter(F.col("record_text") != "")
    files = (
        describe_files(records.filter(F.col("record_no") == 0))
        if files is None
        else files
    )
    joined_df = join_skewed(non_empty_df, _get_column_layouts(files), "file_name")
    split_df = joined_df.withColumn(
        "fields", _parse_fields(F.col("record_text"))
    ).withColumn("texts", F.transform("places", get_field))
    raw_values = {
        name: F.get("texts", index) for index, name in enumerate(EXPORT_HEADERS)
    }
    typed_df = split_df.withColumns(
        {
            name: _try_cast_field(raw_values[name], data_type)
            for name, data_type in LEDGER_TYPES.items()
        }
    )
    reason = F.coalesce(
        F.when(F.col("fields").isNull(), "broken_quoting"),
        F.when(F.size("fields") > F.col("width"), "surplus_fields"),
        *(
            F.when(
                raw_values[name].isNotNull() & F.col(name).isNull(),
                f"unreadable_{name}",
            )
            for name, data_type in LEDGER_TYPES.items()
            if data_type != "string"
        ),
    )
    outcome = F.when(F.col("record_no") == 0, "header").when(
        F.col("reason").isNull(), "loaded"
    )
    return typed_df.withColumn("reason", reason).select(
        "file_name",
        "record_no",
        "record_text",
        outcome.otherwise("quarantined").alias("outcome"),
        "reason",
        *LEDGER_TYPES,
        F.map_from_arrays("extra_names", F.transform("extra_places", get_field)).alias(
            "extra_columns"
        ),
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as a raw ledger, raising an error on any rejected file or record.

    Use `plans.ingest` for permissive ingestion, which loads valid records and reports the rest.
    """
    for file_name, reason in InputFiles(spark, path).unreadable():
        raise DirtyLedgerError(f"{file_name} cannot be read: {reason}")
    records = read_records(spark, path)
    files = materialize(describe_files(records))
    if rejected := files.filter(~F.col("accepted")).first():
        raise MissingColumnsError(
            f"{rejected.file_name} lacks required columns: {', '.join(rejected.missing_columns)}"
        )
    parsed_df = materialize(
        parse_exports(records, files)
        .filter("record_no != 0")
        .drop("record_text", "extra_columns")
    )
    if invalid_row := parsed_df.filter(F.col("reason").isNotNull()).first():
        raise DirtyLedgerError(
            f"{invalid_row.file_name}, line {invalid_row.record_no + 1}: {invalid_row.reason}"
        )
    return parsed_df.select(*LEDGER_TYPES)
