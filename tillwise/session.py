"""SparkSession builders tuned for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use concurrent writers to avoid a sort when several tables are written in one pass.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An end-to-end run compiles and reuses more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session; master, memory and `spark.checkpoint.dir` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, with input splits and shuffle partitions sized for small files."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session(settings={**local_conf, **(settings or {})})
