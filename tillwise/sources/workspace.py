"""Store intermediate results in a shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import TillwiseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise TillwiseError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` and return the checkpointed DataFrame."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def stored_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a wide table as temporary Parquet (far smaller than a checkpoint) and delete it on exit."""
    spark = frame.sparkSession
    temp_dir = new_scratch_path(spark, "interim")
    frame.write.parquet(temp_dir)
    try:
        yield spark.read.schema(frame.schema).parquet(temp_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
