"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory with the labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.minhash import drop_near_duplicates
from tillwise.llm.mixing import cyclic_weights, mix_sources
from tillwise.llm.quality import fit_quality_model
from tillwise.llm.queries import (
    MAX_EPOCHS,
    MIN_QUALITY,
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    training_labels,
)
from tillwise.llm.sharding import assign_shards
from tillwise.sources.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and filter out low-quality documents."""
    return fit_quality_model(docs, training_labels(spark, sf_dir)).keep_good(
        docs, MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of the word count. Each document appears zero, one or two times."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result to shared storage and reading it back for the next stage.

    Nulls, duplicate rows and extra columns are handled as documented by each operator. Empty input returns no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
