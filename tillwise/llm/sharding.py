"""Sharding by jump consistent hashing (Lamping and Veach 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Adding a shard
moves an equal share of rows from each existing shard to the new one; no rows move between existing shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.functions.frames import HotKeys
from tillwise.llm.corpus import hint_broadcast_if_small, checkpoint_and_free_shuffles
from tillwise.schema import require_columns

# Rows are numbered in buckets (runs) of about this size. At least `MIN_RUNS` buckets are used so all tasks get work.
RUN_ROWS = 20_000
MIN_RUNS = 4096
# The multiplier of the linear congruential generator in the published algorithm.
_JUMP_HASH_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key: its last jump target below `num_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys
    while len(active_indices):
        state = state * np.uint64(_JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shards = (
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Map a key of any type to a shard in [0, `num_shards`). Keys are hashed as strings, and null is a valid key."""
    if not 1 <= num_shards < 2**31:
        raise TillwiseError(f"There cannot be {num_shards} shards")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard in pseudorandom order.

    Rows with duplicate or null keys share a shard and get distinct slots in nondeterministic order.
    To avoid processing a whole shard in one task, rows are numbered within small buckets and offset by the
    cumulative bucket sizes. This scans the keys several times, so `df` must produce them deterministically.
    """
    require_columns(df, [key_col], "table to shard")
    keyed_df = df.select(
        F.struct("*").alias("row"), df[key_col].cast("string").alias("key")
    )
    bucket_bits = max(
        1, (max(MIN_RUNS, df.count() // RUN_ROWS) // num_shards).bit_length()
    )
    sharded_df = keyed_df.withColumns(
        {
            "shard": shard_for_key(F.col("key"), num_shards),
            "order": F.xxhash64(F.lit("slot"), "key"),
        }
    )
    sharded_df = sharded_df.withColumns(
        {"run": F.shiftright("order", 64 - bucket_bits), "salt": F.lit(0)}
    )
    if (hot_keys := HotKeys.of(keyed_df, ["key"])).digests:
        # Identical rows need nondeterministic salts, so checkpoint to avoid recomputing them.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(hot_keys.salts)
        )
        sharded_df = checkpoint_and_free_shuffles(
            sharded_df.withColumn("salt", F.when(hot_keys.is_hot(), salt).otherwise(0))
        )

    bucket_cols = ["shard", "run", "salt"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run", "salt")
    ) - F.col("count")
    offsets_df = hint_broadcast_if_small(
        checkpoint_and_free_shuffles(
            sharded_df.groupBy(*bucket_cols)
            .count()
            .select(*bucket_cols, bucket_offset.alias("ahead"))
        )
    )
    numbered_df = sharded_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*bucket_cols).orderBy("order", "key")),
    )
    slot = F.col("ahead") + F.col("place") - 1
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        numbered_df.join(offsets_df, bucket_cols)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `new_num_shards`, with their old `shard` and new `grown_shard`."""
    shard_cols = {
        "shard": shard_for_key(df[key_col], num_shards),
        "grown_shard": shard_for_key(df[key_col], new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != grown_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write the rows and their slots as Parquet, partitioned by `shard`. `path` must not exist."""
    assign_shards(df, num_shards, key_col).write.partitionBy("shard").parquet(path)
