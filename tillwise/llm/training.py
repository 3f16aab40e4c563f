"""Shared classifier helpers for sampling labelled training examples and scoring text columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    hint_broadcast_if_small,
    select_keyed_texts,
    checkpoint_and_free_shuffles,
)
from tillwise.llm.words import iter_text_chunks
from tillwise.schema import require_columns


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by id hash, returning `doc_id`, `text` and `label`.

    Values other than 0 and 1 in `label_col` are ignored, and multiple labels for a document are averaged.
    For duplicate ids, the lexicographically smallest text is used.
    """
    require_columns(labels, ["doc_id", label_col], "label table")
    texts_df = select_keyed_texts(documents)
    typed_labels_df = labels.select(
        F.col("doc_id").cast("bigint"), labels[label_col].cast("double").alias("label")
    )
    avg_labels_df = (
        typed_labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_df = (
        avg_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = texts_df.join(
        hint_broadcast_if_small(checkpoint_and_free_shuffles(sampled_df)), "doc_id"
    )
    return examples_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def score_column(
    predict_logits: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return the predicted probability for each text. The model is shipped in the UDF closure, so there is no shuffle."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                np.concatenate(
                    [
                        [],
                        *(
                            predict_logits(texts[rows])
                            for rows in iter_text_chunks(texts)
                        ),
                    ]
                )
            )
        )

    return F.arrow_udf(score, "double")(text)
