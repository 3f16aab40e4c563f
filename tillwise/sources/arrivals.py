"""Structured Streaming file source that monitors a directory for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.schema import to_ddl

# A backlog is processed in micro-batches of at most this many files, each committed separately.
FILES_PER_BATCH = 1000
# By default Spark silently skips files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, column_types: dict[str, str]
) -> DataStreamReader:
    """Build a stream reader with an explicit schema that ingests each file in a directory exactly once."""
    return spark.readStream.schema(to_ddl(column_types)).options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
