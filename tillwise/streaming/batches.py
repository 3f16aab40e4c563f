"""Write streaming micro-batches to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.versioned import VersionedFolder

# Data can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


def start_stream(
    df: DataFrame, write_fn: BatchWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that calls `write_fn` with each micro-batch's new or updated rows and its commit version.

    The query triggers every `interval`, such as "1 minute"; without one, it processes the available data and
    stops. The checkpoint is stored in `output_dir`, next to the tables whose version numbers it determines.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: write_fn(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()


def make_idempotent(table: VersionedFolder, write_fn: BatchWriter) -> BatchWriter:
    """Wrap `write_fn` to skip a replayed micro-batch that was already committed to `table`."""

    def write_once(batch_df: DataFrame, version: int) -> None:
        if table.number() < version:
            write_fn(batch_df, version)
        else:
            # The batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    return write_once


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
