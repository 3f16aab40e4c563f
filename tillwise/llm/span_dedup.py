"""Corpus-wide passage deduplication based on repeated spans of consecutive sentences.

Only hashes and byte offsets are shuffled to find duplicates. To handle skew, such as a passage shared by a third
of the corpus, spans are partially aggregated within each task and joined back with a salted join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.frames import join_salted
from tillwise.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    merge_ranges,
    checkpoint_and_free_shuffles,
    bind_once,
    join_document_results,
)
from tillwise.llm.words import WHITE_SPACE, Words, hash_runs, map_texts

SENTENCE_MARKS = b".!?"
# Characters that may follow sentence-ending punctuation.
CLOSING_MARKS = b"\"')]"
_NULL_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Span length settings. A span starts at each sentence and normally covers `sentences` sentences.

    It is extended until it has `min_words`, because a few short sentences may repeat by chance. It ends early once
    it has `enough_words`, so that passages of one or two very long sentences are also detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the sentences covered by duplicate spans from each `text`, keeping the first occurrence.

    The first occurrence of a span is the earliest one in the document with the smallest `doc_id`. A sentence ends
    at a line break, or at whitespace after a full stop, question mark or exclamation mark. Spans are compared
    sentence by sentence, ignoring ASCII case and whitespace differences. The remaining text is unchanged, except
    that a line keeps its line break when its end is removed.

    Returns all input rows and columns, plus `removed_spans`, the (`start`, `stop`) UTF-8 byte offsets of the removed
    ranges in the original text, and `removed_bytes`. Null texts and texts too short for a span are unchanged.
    Rows with a null id are ordered last. Rows that share an id are not deduplicated against each other.
    """
    spans_df = checkpoint_and_free_shuffles(
        _extract_spans(select_keyed_texts(documents), rule)
    ).withColumn("holder", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)))
    doc_id_bounds_df = spans_df.groupBy("span").agg(
        F.min("holder").alias("first"), F.max("holder").alias("last")
    )
    shared_spans_df = checkpoint_and_free_shuffles(
        doc_id_bounds_df.filter("first < last").drop("last")
    )
    cross_doc_duplicates_df = join_salted(
        spans_df.filter("NOT again"), shared_spans_df, ["span"]
    ).filter("holder > first")
    duplicates_df = cross_doc_duplicates_df.select(*spans_df.columns).union(
        spans_df.filter("again")
    )
    ranges = F.collect_set(F.struct("start", "stop"))
    removals_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        merge_ranges(ranges).alias("cuts")
    )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        ranges = F.coalesce(doc_result["cuts"], F.array())
        removed_bytes = F.aggregate(
            ranges,
            F.lit(0).cast("bigint"),
            lambda acc, byte_range: acc + byte_range["stop"] - byte_range["start"],
        )
        text = F.when(doc_result.isNull(), F.col("text")).otherwise(
            _remove_byte_ranges(F.col("text"), ranges)
        )
        return {"text": text, "removed_spans": ranges, "removed_bytes": removed_bytes}

    return join_document_results(documents, removals_df, build_output_columns)


def _extract_spans(texts_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each span's hash and byte range, with `again` set if it occurs earlier in the same document."""

    def extract_chunk_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(chunk["text"], WHITE_SPACE)
        bounds = _sentence_bounds(words)
        text_indices, span_starts = words.owners()[bounds[:-1]], np.arange(
            len(bounds) - 1
        )
        capped_stops = np.minimum(
            span_starts + rule.sentences,
            np.searchsorted(bounds, bounds[:-1] + rule.enough_words),
        )
        span_stops = np.maximum(
            capped_stops, np.searchsorted(bounds, bounds[:-1] + rule.min_words)
        )
        fits_in_text = (
            span_stops <= np.searchsorted(bounds, words.offsets[1:])[text_indices]
        )
        text_indices, span_starts, span_stops = (
            text_indices[fits_in_text],
            span_starts[fits_in_text],
            span_stops[fits_in_text],
        )

        hashes = hash_runs(
            hash_runs(words.hashes(), bounds[:-1], np.diff(bounds)),
            span_starts,
            span_stops - span_starts,
        )
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[
            np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]
        ] = False
        # A sentence's byte range includes its trailing whitespace.
        byte_offsets = np.r_[words.starts, len(words.data)][bounds]
        end_offsets = np.minimum(
            byte_offsets[span_stops], words.text_starts[text_indices + 1] - 1
        )
        columns = {
            "span": hashes.view(np.int64),
            "start": (
                byte_offsets[span_starts] - words.text_starts[text_indices]
            ).astype(np.int32),
            "stop": (end_offsets - words.text_starts[text_indices]).astype(np.int32),
            "again": is_duplicate,
        }
        return pa.record_batch(
            {name: chunk[name].take(text_indices) for name in DOCUMENT_KEY} | columns
        )

    return map_texts(
        texts_df,
        extract_chunk_spans,
        "doc_id bigint, version int, span bigint, start int, stop int, again boolean",
    )


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte_offsets = words.starts + words.lengths - 1
    last_byte_offsets -= np.isin(data[last_byte_offsets], list(CLOSING_MARKS))
    is_sentence_start = np.r_[
        True, np.isin(data[last_byte_offsets], list(SENTENCE_MARKS))
    ]
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    ] = True
    return np.flatnonzero(is_sentence_start)


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove the given byte ranges from `text`. `ranges` must be sorted in ascending order."""

    def build_remaining_text(data: Column) -> Column:
        def decode_slice(start: Column, stop: Column) -> Column:
            return F.substring(data, start + 1, stop - start).cast("string")

        def get_preceding_segment(byte_range: Column, index: Column) -> Column:
            segment = decode_slice(
                F.coalesce(F.get(ranges, index - 1)["stop"], F.lit(0)),
                byte_range["start"],
            )
            starts_mid_line = (byte_range["start"] > 0) & ~F.rtrim(segment).endswith(
                "\n"
            )
            needs_newline = starts_mid_line & decode_slice(
                byte_range["start"], byte_range["stop"]
            ).contains("\n")
            return F.when(
                needs_newline, F.concat(F.rtrim(segment), F.lit("\n"))
            ).otherwise(segment)

        tail = decode_slice(F.element_at(ranges, -1)["stop"], F.octet_length(data))
        return F.concat(
            F.array_join(F.transform(ranges, get_preceding_segment), ""), tail
        )

    return bind_once(text.cast("binary"), build_remaining_text)
