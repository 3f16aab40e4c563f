"""A toxicity classifier with counterfactual logit pairing (Garg et al. 2019).

Abusive text often mentions an identity group, so a naive classifier learns that the identity term itself is toxic.
To reduce this bias, identity terms in labelled sentences are swapped and any resulting change in score is penalised.

The model is a sparse logistic regression on words and word stems. Weights are non-negative, so harmless text
around an insult cannot lower its score. Feature counting, vocabulary selection and aggregation of the
counterfactual differences run in Spark; only tables sized by the vocabulary are collected to the driver.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import iter_row_chunks, run_starts
from tillwise.llm.corpus import checkpoint_and_free_shuffles
from tillwise.llm.training import sample_labelled_examples, sigmoid, score_column
from tillwise.llm.words import NOT_ALPHANUMERIC, Words, hash_bytes, map_texts

# Neutral English identity terms, each a single lowercase word. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
# Word prefixes of these byte lengths are also features, so the model generalises to unseen inflections.
STEM_BYTES = (4, 5, 6, 7)
# Per-text feature counts are capped at this value.
MAX_FEATURE_COUNT = 3
# The low bits of each feature hash are reserved for the text's index within its chunk.
_TEXT_INDEX_BITS = 20


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters. `pairing` weights a sentence's squared logit difference relative to an example's loss."""

    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    vocabulary: int = 1024
    l1: float = 0.3
    l2: float = 0.05
    sweeps: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the features with nonzero weight, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score each text independently from 0 to 1. Null texts are treated as empty."""
        return score_column(self._logits, text)

    def _logits(self, texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices, counts = _extract_vocabulary_features(
            texts, self.features
        )
        return self.bias + np.bincount(
            text_indices, self.weights[feature_indices] * counts, len(texts)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    settings: TrainingParams = TrainingParams(),
) -> ToxicityModel:
    """Fit on up to `max_examples` labelled documents, collecting one byte per example and feature to the driver.

    With no examples, every text scores 0.5. With only one class, every score is close to that class's label.
    """
    # Deduplicate by text; otherwise incidental words in repeated texts would look like strong predictors.
    grouped_by_text = sample_labelled_examples(
        documents, labels, label, max_examples
    ).groupBy("text")
    examples_df = checkpoint_and_free_shuffles(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
        )
    )
    features = _select_vocabulary(examples_df, settings.vocabulary)
    pairing_matrix = _build_logit_pairing_matrix(
        generate_counterfactuals(examples_df, settings.identity_terms), features
    )
    weights, bias = _run_coordinate_descent(
        *_build_design_matrix(examples_df, features),
        settings.pairing * pairing_matrix,
        settings,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def generate_counterfactuals(
    texts_df: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each `sentence` containing an identity term with its `swapped` variants, whose `weight`s sum to 1 per term."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    left_boundary = r"(?i)(?<![\p{L}\p{N}])"
    right_boundary = r"(?![\p{L}\p{N}])"
    term_pattern = f"{left_boundary}({'|'.join(map(re.escape, substitutes)) or '(?!)'}){right_boundary}"
    substitute_map = F.map_from_arrays(
        F.lit([*substitutes]), F.lit([*substitutes.values()])
    ).cast("map<string, array<string>>")
    matching_df = texts_df.filter(
        F.arrays_overlap(
            F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), F.map_keys(substitute_map)
        )
    )
    sentences_df = matching_df.select(
        F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("sentence"), F.lit(term_pattern))
    )
    swaps_df = sentences_df.withColumn("term", F.explode(terms)).withColumn(
        "other", F.explode(substitute_map[F.col("term")])
    )
    swapped = F.regexp_replace(
        "sentence",
        F.concat(F.lit(left_boundary), "term", F.lit(right_boundary)),
        F.col("other"),
    )
    return swaps_df.select(
        "sentence",
        swapped.alias("swapped"),
        (1 / F.size(substitute_map[F.col("term")])).alias("weight"),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature hash, count) arrays sorted by feature, with counts capped at `MAX_FEATURE_COUNT`."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    text_indices = words.owners()
    index_mask = (1 << _TEXT_INDEX_BITS) - 1
    key_arrays = [words.hashes().view(np.int64) & ~index_mask | text_indices]
    for stem_length in STEM_BYTES:
        long_word_indices = np.flatnonzero(words.lengths > stem_length)
        stem_hashes = ~hash_bytes(
            words.data,
            words.starts[long_word_indices],
            np.full_like(long_word_indices, stem_length),
        )
        key_arrays.append(
            stem_hashes.view(np.int64) & ~index_mask | text_indices[long_word_indices]
        )
    keys = np.sort(np.concatenate(key_arrays))
    group_starts = run_starts(keys)
    return (
        keys[group_starts] & index_mask,
        keys[group_starts] >> _TEXT_INDEX_BITS,
        np.minimum(np.diff(group_starts, append=len(keys)), MAX_FEATURE_COUNT),
    )


def _extract_vocabulary_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, vocabulary index, count) arrays for the features in `vocabulary`."""
    text_indices, features, counts = _extract_features(texts)
    feature_indices = np.searchsorted(vocabulary, features)
    in_vocabulary = np.searchsorted(vocabulary, features, "right") > feature_indices
    return (
        text_indices[in_vocabulary],
        feature_indices[in_vocabulary],
        counts[in_vocabulary],
    )


def _dense_feature_matrix(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    text_indices, feature_indices, counts = _extract_vocabulary_features(
        texts, vocabulary
    )
    matrix = np.zeros((len(texts), len(vocabulary)), np.int8)
    matrix[text_indices, feature_indices] = counts
    return matrix


def _select_vocabulary(examples_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Select up to `vocab_size` features whose toxicity rate most significantly exceeds the base rate."""

    def count_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_indices, features, _ = _extract_features(chunk["text"])
        group_starts = run_starts(features)
        toxic_counts = np.add.reduceat(
            chunk["label"].to_numpy()[text_indices], group_starts
        )
        text_counts = np.diff(group_starts, append=len(text_indices))
        return pa.record_batch(
            {
                "feature": features[group_starts],
                "toxic": toxic_counts,
                "texts": text_counts,
            }
        )

    counts_df = map_texts(
        examples_df, count_features, "feature bigint, toxic double, texts bigint"
    )
    base_rate = examples_df.agg(F.avg("label")).first()[0] or 0.0
    # The smoothing term of 5 downweights features that occur in only a few examples.
    excess_score = F.round(
        (F.sum("toxic") - base_rate * F.sum("texts")) / F.sqrt(F.sum("texts") + 5), 9
    ).alias("excess")
    candidates_df = (
        counts_df.groupBy("feature")
        .agg(excess_score, F.sum("toxic").alias("toxic"))
        .filter("toxic >= 2 AND excess > 0")
    )
    return np.sort(
        candidates_df.orderBy(F.desc("excess"), "feature")
        .limit(vocab_size)
        .toArrow()["feature"]
        .to_numpy()
    )


def _build_design_matrix(
    examples_df: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' feature matrix and labels to the driver."""

    def encode(chunk: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array(
            [row.tobytes() for row in _dense_feature_matrix(chunk["text"], vocabulary)]
        )
        return chunk.select(["doc_id", "label"]).append_column("values", values)

    table = (
        map_texts(examples_df, encode, "doc_id bigint, label double, values binary")
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = np.frombuffer(b"".join(table["values"].to_pylist()), np.int8).reshape(
        len(table), len(vocabulary)
    )
    return matrix, table["label"].to_numpy()


def _build_logit_pairing_matrix(
    counterfactuals_df: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Build the matrix P such that w'Pw is the weighted sum of squared logit differences over all counterfactual pairs."""

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_row_chunks(len(batch), max(len(vocabulary), 100))
        ):
            deltas = _dense_feature_matrix(
                chunk["sentence"], vocabulary
            ) - _dense_feature_matrix(chunk["swapped"], vocabulary)
            changed_features = np.flatnonzero(deltas.any(axis=0))
            sums = (
                deltas[:, changed_features].T * chunk["weight"].to_numpy()
            ) @ deltas[:, changed_features]
            row_indices, col_indices = np.nonzero(sums)
            yield pa.record_batch(
                {
                    "cell": changed_features[row_indices] * len(vocabulary)
                    + changed_features[col_indices],
                    "value": sums[row_indices, col_indices],
                }
            )

    cells_df = (
        counterfactuals_df.mapInArrow(sum_outer_products, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.round(F.sum("value"), 9))
    )
    flat_indices, values = (column.to_numpy() for column in cells_df.toArrow().columns)
    return np.bincount(flat_indices, values, len(vocabulary) ** 2).reshape(
        len(vocabulary), len(vocabulary)
    )


def _run_coordinate_descent(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    pairing_matrix: np.ndarray,
    settings: TrainingParams,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + w'Pw + l1 * sum(w) + l2 * sum(w^2) / 2 over w >= 0, using coordinate-wise damped Newton steps."""
    sparse_columns = [
        (rows := np.flatnonzero(column), column[rows].astype(float))
        for column in design_matrix.T
    ]
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    weights = np.zeros(len(sparse_columns))
    logits = np.full(len(labels), bias)
    # Update the strongest features first, so weaker ones only need to fit the residual.
    update_order = np.argsort(
        [
            (sigmoid(bias) - labels[rows]).sum() / np.sqrt(len(rows) + 5)
            for rows, _ in sparse_columns
        ]
    )
    for _ in range(settings.sweeps):
        for feature_index in update_order:
            rows, values = sparse_columns[feature_index]
            probs = sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows])
                + 2 * pairing_matrix[feature_index] @ weights
            )
            curvature = (
                values**2 @ (probs * (1 - probs))
                + 2 * pairing_matrix[feature_index, feature_index]
            )
            newton_step = -(
                gradient + settings.l1 + settings.l2 * weights[feature_index]
            ) / (curvature + settings.l2)
            step = min(max(newton_step, -weights[feature_index], -1), 1)
            weights[feature_index] += step
            logits[rows] += step * values
        # A pseudocount of 0.5 per class keeps the bias finite when there is only one class.
        probs = sigmoid(np.r_[logits, bias])
        step = np.clip(
            (labels.sum() + 0.5 - probs.sum()) / (probs * (1 - probs)).sum(), -1, 1
        )
        bias, logits = bias + float(step), logits + step
    return weights, bias
