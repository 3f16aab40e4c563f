"""Text quality classification using gradient-boosted trees on document-level features.

The features need no vocabulary, so one model works for any language that separates words with spaces.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwise.functions.arrays import run_starts, to_list_array
from tillwise.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from tillwise.llm.training import sample_labelled_examples, score_column
from tillwise.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ngrams,
    hash_runs,
    concat_text_bytes,
    map_texts,
)

# Byte classes whose proportions are used as features. Any other byte is a control character or part of a non-ASCII one.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\v\f\r",
    "line_feed": "\n",
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
    "markup": "|<>[]{}/\\=_",
    "symbol": "#$%&*+@^`~",
}
STATISTICS = (
    *(f"{byte_class}_share" for byte_class in (*BYTE_CLASSES, "other")),
    "unusual_mark_share",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble that predicts the probability that a text is high quality."""

    forest: TreeEnsemble

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1 for each text. Null is scored as an empty string."""
        forest = self.forest
        return score_column(lambda texts: forest.logits(text_statistics(texts)), text)

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return rows whose `text` scores at least `min_score`, with all columns. Rows are scored independently."""
        return documents.filter(self.score() >= min_score)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    settings: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit on up to `max_examples` rows from `sample_labelled_examples`, collecting their features but not their text.

    With no examples, every text scores 0.5. With only one class, every text scores close to that class's label.
    """

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["doc_id", "label"]).append_column(
            "values", to_list_array(text_statistics(batch["text"]))
        )

    examples = sample_labelled_examples(documents, labels, label, max_examples)
    features = map_texts(
        examples, extract_features, "doc_id bigint, label double, values array<double>"
    )
    table = features.toArrow().sort_by("doc_id")
    feature_matrix = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return QualityModel(
        fit_boosted_trees(feature_matrix, table["label"].to_numpy(), settings)
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Ratios with a zero denominator are 0."""
    words = Words.of(texts, WHITE_SPACE)
    text_indices = words.owners()
    hashes = words.hashes()
    remaining = words.remaining()
    counts = words.counts()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values)][words.offsets]) / np.maximum(
            counts, 1
        )

    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    line_offsets = line_breaks[run_starts(line_breaks)]
    line_text_indices = text_indices[line_offsets[:-1]]
    line_hashes = hash_runs(hashes, line_offsets[:-1], np.diff(line_offsets))
    repeated_word_share, top_word_share = _repetition_ratios(
        text_indices, hashes, len(texts)
    )
    shares = _byte_shares(texts)
    features = shares | {
        "unusual_mark_share": shares["exclamation_share"]
        + shares["markup_share"]
        + shares["symbol_share"],
        "words": counts,
        "mean_word_bytes": average_over_words(words.lengths),
        "short_word_share": average_over_words(words.lengths <= 3),
        "long_word_share": average_over_words(words.lengths > 20),
        "stutter_share": average_over_words(
            (hashes == np.roll(hashes, -1)) & (remaining > 1)
        ),
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
        "repeated_trigram_share": _repetition_ratios(
            text_indices, hash_ngrams(hashes, remaining, 3), len(texts)
        )[0],
        "words_per_line": counts
        / np.maximum(np.bincount(line_text_indices, minlength=len(texts)), 1),
        "repeated_line_share": _repetition_ratios(
            line_text_indices, line_hashes, len(texts)
        )[0],
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _byte_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = {
        ord(char): class_id
        for class_id, chars in enumerate(BYTE_CLASSES.values())
        for char in chars
    }
    data, starts = concat_text_bytes(texts)
    class_ids = np.frombuffer(
        data.translate(
            bytes(byte_to_class.get(byte, len(BYTE_CLASSES)) for byte in range(256))
        ),
        np.uint8,
    )
    names = [*BYTE_CLASSES, "other"]
    sizes = np.diff(starts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(names), sizes)
        + class_ids[starts[0] : starts[-1]]
    )
    totals = np.bincount(bin_indices, minlength=len(texts) * len(names)).reshape(
        -1, len(names)
    )
    # Exclude the line feed added as a separator after each text.
    totals[:, names.index("line_feed")] -= 1
    return {
        f"{name}_share": total / np.maximum(sizes - 1, 1)
        for name, total in zip(names, totals.T)
    }


def _repetition_ratios(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of items that repeat an earlier one, and the share of its most frequent item."""
    index_bits = num_texts.bit_length()
    group_starts = run_starts(
        np.sort(
            (text_indices.view(np.uint64) << (64 - index_bits)) | (hashes >> index_bits)
        )
    )
    item_counts = np.bincount(text_indices, minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts,
        text_indices[group_starts],
        np.diff(group_starts, append=len(hashes)),
    )
    distinct_counts = np.bincount(text_indices[group_starts], minlength=num_texts)
    return (item_counts - distinct_counts) / np.maximum(
        item_counts, 1
    ), max_counts / np.maximum(item_counts, 1)
