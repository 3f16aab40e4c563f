"""Shared helpers for corpus operators: identifying documents and joining results back to them.

A document table has a bigint `doc_id` and a string `text`. Operators read only the columns they need
and pass the rest through. Result columns overwrite input columns of the same name.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.functions.frames import is_broadcastable
from tillwise.schema import require_columns
from tillwise.sources.workspace import materialize

# IDs should be unique. A hash of the text (`version`) disambiguates rows with null or duplicate IDs.
DOCUMENT_KEY = ("doc_id", "version")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = Lock()

ColumnBuilder = Callable[[Column], dict[str, Column]]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text` for every row."""
    require_columns(documents, ["doc_id", "text"], "corpus")
    return documents.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("version"), "text"
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name longer than any in `df`, so it cannot collide."""
    return "spare".ljust(max(map(len, df.columns)) + 1, "_")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_condition: Callable[[Column], Column],
    build_columns: ColumnBuilder,
    sparse: bool = True,
) -> DataFrame:
    """Left join `lookup` and add the columns that `build_columns` derives from the single match, or from null if none.

    Both callbacks receive the lookup row as a struct, so its field names cannot collide with columns of `df`.
    A `sparse` lookup is measured and broadcast if small. The check is not worthwhile if it covers most of `df`.
    """
    struct_name = unused_column_name(df)
    packed_lookup = lookup.select(F.struct("*").alias(struct_name))
    joined = df.join(
        (
            hint_broadcast_if_small(checkpoint_and_free_shuffles(packed_lookup))
            if sparse
            else packed_lookup
        ),
        join_condition(F.col(struct_name)),
        "left",
    )
    return joined.withColumns(build_columns(F.col(struct_name))).drop(struct_name)


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: ColumnBuilder,
    sparse: bool = True,
) -> DataFrame:
    """Join `results` to `documents` with `join_lookup`. `results` must have at most one row per `DOCUMENT_KEY`."""

    def matches_document_key(result: Column) -> Column:
        return F.col("doc_id").cast("bigint").eqNullSafe(result["doc_id"]) & (
            F.hash("text") == result["version"]
        )

    return join_lookup(documents, results, matches_document_key, build_columns, sparse)


def hint_broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is small enough."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def checkpoint_and_free_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory and let Spark clean up its upstream shuffle files.

    A multi-step job then only needs enough local disk for its largest step, rather than for all steps combined.
    """
    conf = frame.sparkSession.conf
    # A plan captures this setting at creation, so enable it on the session only while creating the plan.
    with _SETTINGS_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, True)
        try:
            df_with_cleanup = frame.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


@contextmanager
def settled_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield `checkpoint_and_free_shuffles(frame)` and delete the checkpoint on exit.

    Intended for large DataFrames that are only read inside the `with` block.
    """
    checkpointed_df = checkpoint_and_free_shuffles(frame)
    spark = frame.sparkSession
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def as_fraction(similarity: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction, so comparisons at the threshold are exact."""
    if not 0 < similarity <= 1:
        raise TillwiseError(
            f"A similarity threshold must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent half-open (`start`, `stop`) ranges and return them as a sorted array."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(F.get(starts, i + 1) > stop, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    starts = F.sort_array(ranges["start"])
    stops = F.sort_array(ranges["stop"])
    return bind_once(F.struct(starts.alias("starts"), stops.alias("stops")), merge)
