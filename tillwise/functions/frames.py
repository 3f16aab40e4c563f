"""DataFrame utilities for bounded collects, size-aware broadcasts and skew handling."""

import math
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillwise.errors import ModelError
from tillwise.sources.workspace import materialize

BROADCAST_BYTES = 32 << 20
HOT_KEY_SHARE = 0.001
# Keys with fewer rows than this cannot overload a task, regardless of their share of the table.
HOT_KEY_ROWS = 200
# Maximum Bloom filter size, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20
_HASH_SLOT_BYTES = 32


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the optimizer."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small model table to the driver, raising `ModelError` if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ModelError(f"There are more than {limit} {description}")
    return rows


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast threshold, using the actual lengths of its strings and arrays."""
    row_bytes = _estimate_bytes(F.struct("*"), df.schema) + _HASH_SLOT_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if it `is_broadcastable`. Larger inputs are shuffled."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


class HotKeys(NamedTuple):
    """Skewed keys that each account for at least `HOT_KEY_SHARE` of a table (at most 1 / `HOT_KEY_SHARE` keys)."""

    keys: Sequence[str]
    digests: list[int]
    salts: int
    table_rows: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], min_rows: int = 0) -> "HotKeys":
        """Detect hot keys with a frequent-items sketch, in one pass over the key columns without shuffling rows."""
        max_hot_keys = math.ceil(1 / HOT_KEY_SHARE)
        sketch = F.call_function(
            "approx_top_k",
            F.xxhash64(*keys),
            F.lit(max_hot_keys),
            F.lit(3 * max_hot_keys),
        )
        total_rows, frequent_items = rows.agg(F.count("*"), sketch).first()
        threshold = max(min_rows, HOT_KEY_ROWS, total_rows * HOT_KEY_SHARE)
        hot_counts = {
            digest: count
            for digest, count in frequent_items or []
            if count >= threshold
        }
        return cls(
            keys,
            sorted(hot_counts),
            (
                math.ceil(max(hot_counts.values()) / (total_rows * HOT_KEY_SHARE))
                if hot_counts
                else 1
            ),
            total_rows,
        )

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key."""
        return F.xxhash64(*self.keys).isin(self.digests)


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join distinct, possibly skewed `rows` to a lookup table with at most one row per join key.

    Broadcasts the lookup table if it `is_broadcastable`; otherwise falls back to `join_salted`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    return join_salted(rows, lookup_df, keys, how, keys_from)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the `HotKeys` of the distinct `rows`, replicating only their lookup rows.

    If `rows` is expensive to compute, pass a cheaper DataFrame with the same hot keys as `keys_from`.
    """
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    hot_keys = HotKeys.of(
        rows if keys_from is None else keys_from.withColumns(key_casts), keys
    )
    if not hot_keys.digests:
        return rows.join(lookup_df, keys, how)
    num_salts = F.when(hot_keys.is_hot(), hot_keys.salts).otherwise(1)
    salted_df = rows.withColumn("salt", F.pmod(F.xxhash64("*"), num_salts).cast("int"))
    salted_lookup_df = lookup_df.withColumns(key_casts).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def bloom_filter_by(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to those whose `keys` may occur in `keys_df` (null-safe), without shuffling `rows`.

    Uses a bounded-size Bloom filter, broadcast as a table of words. More keys only raise the false positive rate.
    """
    digest = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = F.pmod(F.shiftright(digest, 18), F.lit(BLOOM_FILTER_WORDS))
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, _bloom_bit_index(digest, nth))
        for nth in range(3)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(mask).alias("screen_bits")
    )
    might_contain = (word_index == F.col("screen_word")) & (
        F.col("screen_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _bloom_bit_index(digest: Column, nth: int) -> Column:
    return F.shiftright(digest, 6 * nth).bitwiseAND(63).cast("int")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, numbered by `rank_no`. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def row_digest(df: DataFrame, columns: Iterable[str]) -> Column:
    """Compute a SHA-256 hash of `columns`. As in `distinct`, nulls compare equal, as do 0.0 and -0.0."""
    dtypes = dict(df.dtypes)
    values = (
        F.col(name) + 0.0 if dtypes[name] == "double" else F.col(name)
        for name in columns
    )
    return F.unhex(
        F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)
    )


def concat_scalar_columns(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Concatenate the columns of single-row DataFrames using scalar subqueries."""
    for other_df in other_dfs:
        subquery = other_df.select(F.struct("*")).scalar().alias("beside")
        df = df.select("*", F.inline(F.array(subquery)))
    return df


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + 16
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16).cast("bigint"),
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        overhead = F.lit(24).cast("bigint")
        return F.coalesce(
            F.aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            overhead,
        )
    return F.lit(8)
