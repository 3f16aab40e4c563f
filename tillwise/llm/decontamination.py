"""Detect benchmark contamination in a corpus using winnowing (Schleimer, Wilkerson and Aiken 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Selection depends only on
that window, so two texts that share a window share a fingerprint at the same offset within it. Each fingerprint
is stored with its surrounding words, so the join itself can extend a match in both directions.

The corpus is read once. A fixed-size Bloom filter prunes fingerprints absent from the benchmark before the join.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.functions.arrays import concatenated_ranges
from tillwise.functions.frames import join_skewed
from tillwise.llm.corpus import (
    DOCUMENT_KEY,
    hint_broadcast_if_small,
    select_keyed_texts,
    merge_ranges,
    checkpoint_and_free_shuffles,
)
from tillwise.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams, map_texts
from tillwise.schema import require_columns

# The filter uses 8 MB. Its false positive rate is about 1 in 70 per million benchmark fingerprints.
BLOOM_FILTER_BITS = 1 << 26
_SEEDS_TYPE = "array<struct<fingerprint bigint, window int, gram int, place int, before array<bigint>, after array<bigint>>>"


class _Winnowing(NamedTuple):
    """Winnowing parameters: fingerprints of `gram` words detect every shared run of `window` words."""

    window: int
    gram: int


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Find the spans in each document that match text from the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Every occurrence of a window is
    found regardless of `gram_words`; shorter n-grams produce fewer fingerprints but more false positive candidates.

    Returns `doc_id`, `n_words`, `spans` (sorted, half-open (`start`, `stop`) ranges of matched words),
    `item_ids` (sorted), `contaminated` and `version` (a hash of the text). Null texts have no words, and items
    without words match nothing. Items with a null ID contribute to `spans` but are omitted from `item_ids`.
    Rows with a null or duplicate `doc_id` are each evaluated on their own text.
    """
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    if not 1 <= gram_words <= window_words:
        raise TillwiseError(
            "A gram needs at least one word, and no more than a window has"
        )
    schemes = [
        _Winnowing(window, min(window, gram_words))
        for window in range(1, window_words + 1)
    ]
    seeded_items = _with_seeds(benchmark.select("item_id", "text"), schemes)
    is_item_window = F.col("window") == F.least("n_words", F.lit(window_words))
    benchmark_seeds = checkpoint_and_free_shuffles(
        seeded_items.select("*", F.inline("seeds"))
        .filter(is_item_window)
        .drop("seeds", "n_words", "place")
        .distinct()
    )
    active_schemes = [
        _Winnowing(*row)
        for row in benchmark_seeds.select("window", "gram").distinct().collect()
    ]
    seeded_documents = checkpoint_and_free_shuffles(
        _with_seeds(
            select_keyed_texts(documents),
            active_schemes or schemes[-1:],
            _build_bloom_filter(benchmark_seeds),
        )
    )

    join_keys = ["fingerprint", "window", "gram"]
    benchmark_lookup = benchmark_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    candidates = join_skewed(
        seeded_documents.select(*DOCUMENT_KEY, F.inline("seeds")),
        benchmark_lookup,
        join_keys,
    )
    start = F.col("place") - _common_prefix_length("before", "item_before")
    stop = F.col("place") + F.col("gram") + _common_prefix_length("after", "item_after")
    matches = candidates.withColumns({"start": start, "stop": stop}).filter(
        F.col("stop") - F.col("start") >= F.col("window")
    )
    document_key = F.struct(*DOCUMENT_KEY).alias("document")
    matches_by_document = matches.groupBy(document_key).agg(
        merge_ranges(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    results = seeded_documents.select(*DOCUMENT_KEY, "n_words", document_key).join(
        hint_broadcast_if_small(checkpoint_and_free_shuffles(matches_by_document)),
        "document",
        "left",
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return results.select(
        "doc_id",
        "n_words",
        *array_columns,
        F.col("spans").isNotNull().alias("contaminated"),
        "version",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    contaminated = find_contamination(documents, benchmark, window_words).filter(
        "contaminated"
    )
    contaminated_keys = hint_broadcast_if_small(
        checkpoint_and_free_shuffles(contaminated.select(*DOCUMENT_KEY).distinct())
    ).alias("leak")
    same_id = F.col("document.doc_id").cast("bigint").eqNullSafe(F.col("leak.doc_id"))
    same_text = F.hash("document.text") == F.col("leak.version")
    return documents.alias("document").join(
        contaminated_keys, same_id & same_text, "left_anti"
    )


def winnow(
    ngram_hashes: np.ndarray, is_window_start: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the distinct positions of the minimum hash (leftmost on ties) in each window flagged by `is_window_start`."""
    min_hashes = ngram_hashes.copy()
    offsets = np.zeros(len(ngram_hashes), np.int64)
    for shift in range(1, window_size):
        is_new_min = ngram_hashes[shift:] < min_hashes[:-shift]
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
        np.maximum(offsets[:-shift], is_new_min * shift, out=offsets[:-shift])
    is_selected = np.zeros(len(ngram_hashes), bool)
    is_selected[np.flatnonzero(is_window_start) + offsets[is_window_start]] = True
    return np.flatnonzero(is_selected)


def _build_bloom_filter(benchmark_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of `BLOOM_FILTER_BITS` bits over the benchmark fingerprints."""
    bit_indices = benchmark_seeds.select(
        F.pmod("fingerprint", F.lit(BLOOM_FILTER_BITS)).alias("slot")
    )
    bitmasks = (
        bit_indices.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(bitset)


def _with_seeds(
    texts: DataFrame, schemes: list[_Winnowing], bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Replace `text` with `n_words` and `seeds`: fingerprints with the hashes of their context words, nearest first."""

    def add_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"], NOT_ALPHANUMERIC)
        seeds = _extract_seeds(
            words, schemes, None if bloom_filter is None else bloom_filter.value
        )
        with_word_counts = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts())
        )
        return with_word_counts.append_column("seeds", seeds)

    return map_texts(
        texts,
        add_seeds,
        f"{texts.drop('text').schema.toNullable().toDDL()}, n_words bigint, seeds {_SEEDS_TYPE}",
    )


def _extract_seeds(
    words: Words, schemes: list[_Winnowing], bloom_filter: np.ndarray | None
) -> pa.ListArray:
    word_hashes = words.hashes()
    remaining = words.remaining()
    selected = []
    for window_words, gram_words in schemes:
        ngram_hashes = hash_ngrams(word_hashes, remaining, gram_words).view(np.int64)
        positions = winnow(
            ngram_hashes, remaining >= window_words, window_words - gram_words + 1
        )
        if bloom_filter is not None:
            positions = positions[
                (
                    bloom_filter[(ngram_hashes[positions] >> 6) % len(bloom_filter)]
                    >> (ngram_hashes[positions] & 63)
                )
                & 1
                == 1
            ]
        selected.append(
            np.stack(
                [
                    positions,
                    ngram_hashes[positions],
                    np.full_like(positions, window_words),
                    np.full_like(positions, gram_words),
                ]
            )
        )
    selected = np.hstack(selected)
    positions, fingerprints, window_sizes, gram_sizes = selected[
        :, np.argsort(selected[0])
    ]
    offsets = np.searchsorted(positions, words.offsets)
    positions_in_text = positions - np.repeat(words.offsets[:-1], np.diff(offsets))

    def extract_context(
        start_positions: np.ndarray, direction: int, available_words: np.ndarray
    ) -> pa.ListArray:
        lengths = np.minimum(available_words, window_sizes - gram_sizes)
        indices = direction * concatenated_ranges(direction * start_positions, lengths)
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(lengths)], word_hashes[indices].view(np.int64)
        )

    fields = {
        "fingerprint": fingerprints,
        "window": window_sizes.astype(np.int32),
        "gram": gram_sizes.astype(np.int32),
        "place": positions_in_text.astype(np.int32),
        "before": extract_context(positions - 1, -1, positions_in_text),
        "after": extract_context(
            positions + gram_sizes, 1, remaining[positions] - gram_sizes
        ),
    }
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(
        left_column, right_column, lambda left, right: left.eqNullSafe(right)
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")
