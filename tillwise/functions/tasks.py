"""Utilities for partitioning work into bounded-size tasks and running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, groupby, pairwise
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arrays import run_starts

MAX_TASKS = 100_000


def parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(df: DataFrame, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Choose a task count with at most `max_rows` rows per task, using all cores if each gets about `min_rows`."""
    return max(
        1,
        math.ceil(num_rows / max_rows),
        min(parallelism(df), math.ceil(num_rows / min_rows)),
    )


def group_by_task(df: DataFrame, column: str, num_tasks: int) -> GroupedData:
    """Group by a zero-based int column, partitioning by ID instead of by hash to distribute groups evenly."""
    return df.repartitionById(min(num_tasks, MAX_TASKS), column).groupBy(column)


def hash_bucket(column: Column | str, num_buckets: int) -> Column:
    """Return a deterministic hash bucket ID from 0 to `num_buckets` - 1."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def explode_range(count: int) -> Column:
    """Explode each row into `count` copies, numbered 0 to `count` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def tile_count(num_blocks: int) -> int:
    """Count the tiles in one triangle of a symmetric `num_blocks` x `num_blocks` block matrix, diagonal included."""
    return num_blocks * (num_blocks + 1) // 2


def tile_id_for_blocks() -> Column:
    """Return the symmetric matrix tile ID for a row's (`block`, `partner`) pair."""
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return (high.cast("bigint") * (high + 1) / 2).cast("int") + low


def replicate_to_tiles(df: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each row to every `tile` of a symmetric matrix that involves its `block`."""
    return df.withColumn("partner", explode_range(num_blocks)).withColumn(
        "tile", tile_id_for_blocks()
    )


def stream_cogroups(
    build_df: DataFrame,
    probe_df: DataFrame,
    group_col: str,
    num_groups: int,
    tasks_per_group: int,
    make_processor: Callable[
        [pa.Table], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
    ],
    schema: str,
) -> DataFrame:
    """Cogroup by `group_col`, holding each group's `build_df` rows in memory while streaming its `probe_df` rows.

    `make_processor` turns the build rows into a function that processes a probe batch. Probe rows are split across
    `tasks_per_group` tasks by their `lane` column, so build rows are replicated once per task regardless of probe size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            batch.slice(start, stop - start)
            for batch in batches
            for start, stop in pairwise(
                [*run_starts(batch["turn"].to_numpy()), len(batch)]
            )
        )
        build_sort_key, process_batch = None, None
        for sort_key, group_batches in groupby(
            runs, key=lambda run: run["turn"][0].as_py()
        ):
            if sort_key % 2 == 0:
                build_sort_key = sort_key
                process_batch = make_processor(pa.Table.from_batches(group_batches))
            elif sort_key - 1 == build_sort_key:
                yield from chain.from_iterable(map(process_batch, group_batches))

    task_id = F.col("lane") * num_groups + F.col(group_col)
    combined_df = build_df.withColumn(
        "lane", explode_range(tasks_per_group)
    ).withColumn("turn", 2 * task_id)
    combined_df = combined_df.unionByName(
        probe_df.withColumn("turn", 2 * task_id + 1), allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(
        min(tasks_per_group * num_groups, MAX_TASKS), task_id
    )
    return partitioned_df.sortWithinPartitions("turn").mapInArrow(
        process_partition, schema
    )


def lane_count(df: DataFrame, num_groups: int, max_tasks_per_group: int) -> int:
    """Return the number of tasks per group needed to use all cores. Scales with cluster size, not data size."""
    return max(1, min(max_tasks_per_group, parallelism(df) // num_groups))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
