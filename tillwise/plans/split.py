"""Write a train/test split of the purchases for external recommender evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillwise.operators.evaluation import split_purchases
from tillwise.schema import CLEAN_TYPES
from tillwise.sources.versioned import TableSet


def write_split(
    purchases: DataFrame, split_time: datetime | None, output_dir: str
) -> TableSet:
    """Overwrite the `train` and `test` tables in `output_dir` in a single pass over the purchases."""
    tables = TableSet(
        purchases.sparkSession, output_dir, {"train": CLEAN_TYPES, "test": CLEAN_TYPES}
    )
    tables.replace(
        split_purchases(purchases, split_time).withColumnRenamed("split_name", "table")
    )
    return tables
