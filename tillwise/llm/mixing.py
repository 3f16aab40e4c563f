"""Weighted source mixing using deterministic hash-based sampling. Only built-in expressions are used.

To sample a source at 1.4 times its word count, every document is included once, and again if its hash is below
the threshold that covers 40% of the source's words. The threshold comes from a histogram of word counts by source
and hash prefix, refining only the boundary bucket. Applying a plan is a filter; documents are never sorted.
Thresholds grow with the budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.llm.corpus import (
    hint_broadcast_if_small,
    checkpoint_and_free_shuffles,
    join_lookup,
)
from tillwise.schema import require_columns

HASH_BITS = 60
# Number of hash bits resolved per histogram pass. Must divide `HASH_BITS`.
BUCKET_BITS = 12


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, ordering sources by code point with nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = checkpoint_and_free_shuffles(documents.select("source").distinct())
    partitioned = checkpoint_and_free_shuffles(
        sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", partition_offset.alias("ahead"))
    )
    rank = (
        F.col("ahead")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[(rank % len(cycle)).cast("int")]
    return partitioned.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Build a sampling plan with `source_size`, `target`, `epochs` and `threshold` for each budget and `source`.

    `sizes` holds each document's `doc_id`, `source` and `size` in words or tokens. A budget is a multiple of the
    total size. It is allocated in proportion to `weights` (`source`, `weight`), with each source capped at
    `max_epochs` times its size and the excess redistributed by weight. Documents are sampled whole, so a source
    deviates from its target by at most half the size of one document.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and null sizes count as 0.
    Rows with the same source and id, including nulls, are included or excluded together.
    """
    require_columns(sizes, ["doc_id", "source", "size"], "table of sizes")
    require_columns(weights, ["source", "weight"], "table of weights")
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise TillwiseError(
            "A mix needs a budget, none below 0, and a positive number of epochs"
        )
    size = F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size")
    hashed_docs = checkpoint_and_free_shuffles(
        sizes.select(_source_key(), _sampling_hash(F.lit(seed)).alias("draw"), size)
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        hashed_docs.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    targets = checkpoint_and_free_shuffles(
        _compute_targets(
            checkpoint_and_free_shuffles(sources.fillna(0.0, "weight")),
            sorted(set(map(float, budgets))),
            max_epochs,
        )
    )
    plan = targets.join(
        _compute_thresholds(hashed_docs, targets), ["key", "budget"], "left"
    ).fillna(0, "threshold")
    columns = (
        "budget",
        "key.source",
        "source_size",
        "target",
        "epochs",
        "threshold",
        F.lit(seed).alias("seed"),
    )
    return checkpoint_and_free_shuffles(plan.select(*columns))


def with_copies(documents: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add the source's `source_size` and `target` to each row, along with the row's number of `copies` in the mix.

    Rows whose source is not in the plan get zero copies.
    """
    require_columns(documents, ["doc_id", "source"], "corpus")

    def build_output_columns(plan_row: Column) -> dict[str, Column]:
        copies = F.coalesce(
            plan_row["epochs"]
            + (_sampling_hash(plan_row["seed"]) < plan_row["threshold"]).cast("int"),
            F.lit(0),
        )
        return {
            "source_size": plan_row["source_size"],
            "target": plan_row["target"],
            "copies": copies,
        }

    budget_plan = plan.filter(F.col("budget") == budget)
    return join_lookup(
        documents,
        budget_plan,
        lambda plan_row: F.col("source").eqNullSafe(plan_row["source"]),
        build_output_columns,
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """Resample documents according to `plan_mix`, measuring size by `word_count` and preserving all columns."""
    require_columns(documents, ["doc_id", "source", "text"], "corpus")
    plan = plan_mix(
        documents.withColumn("size", word_count()), weights, [budget], max_epochs, seed
    )
    with_counts = with_copies(
        documents.select("doc_id", "source", F.struct("*").alias("row")), plan, budget
    )
    return with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed, F.col("doc_id").cast("bigint")), 64 - HASH_BITS
    )


def _compute_targets(
    sources: DataFrame, budgets: list[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` per source and budget, split into full `epochs` and a remainder (`rest`)."""
    cap = F.col("source_size") * float(max_epochs)
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0

    def solve_size_per_weight(budget_size: float) -> float:
        level = 0.0
        while True:
            is_capped = cap <= F.col("weight") * level
            capped_size, uncapped_weight = sources.agg(
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if not uncapped_weight or (
                next_level := (budget_size - (capped_size or 0)) / uncapped_weight
            ) <= level * (1 + 1e-14):
                return level
            level = next_level

    levels = F.map_from_arrays(
        F.lit(budgets),
        F.lit([solve_size_per_weight(budget * total_size) for budget in budgets]),
    )
    allocations = sources.select("*", F.explode(levels).alias("budget", "level"))
    allocations = allocations.withColumn(
        "target", F.least(cap, F.col("weight") * F.col("level"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    return allocations.withColumns(
        {"epochs": epochs, "rest": F.col("target") - epochs * F.col("source_size")}
    )


def _compute_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold whose cumulative size is closest to `rest`, per source and budget with a remainder."""
    boundaries = targets.filter("rest > 0").select(
        "key", "budget", F.lit(0).cast("bigint").alias("prefix"), "rest"
    )
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = hashed_docs.groupBy(
            "key", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        # Each window partition holds at most 2 ** BUCKET_BITS buckets, regardless of the source's document count.
        preceding_size = F.sum("size").over(
            Window.partitionBy("key", "prefix").orderBy("bucket")
        ) - F.col("size")
        buckets = histogram.withColumn(
            "prefix", F.shiftright("bucket", BUCKET_BITS)
        ).withColumn("below", preceding_size)
        boundary_buckets = buckets.join(boundaries, ["key", "prefix"]).withColumn(
            "rest", F.col("rest") - F.col("below")
        )
        boundary_buckets = checkpoint_and_free_shuffles(
            boundary_buckets.filter("0 < rest AND rest <= size")
        )
        threshold = F.col("lowest") + (2 * F.col("rest") >= F.col("size")).cast("int")
        resolved.append(
            boundary_buckets.filter("lowest = highest").select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        boundaries = boundary_buckets.filter("lowest < highest").select(
            "key", "budget", F.col("bucket").alias("prefix"), "rest"
        )
        if boundaries.isEmpty():
            break
        bucketed = hashed_docs.withColumn("prefix", F.shiftright("draw", shift))
        hashed_docs = checkpoint_and_free_shuffles(
            bucketed.join(
                hint_broadcast_if_small(boundaries), ["key", "prefix"], "left_semi"
            )
        )
    return reduce(DataFrame.union, resolved)
