"""Vectorised word tokenisation and hashing over the raw UTF-8 bytes of a batch of texts."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.functions.arrays import concatenated_ranges, iter_weighted_chunks

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Texts are processed in chunks of about this size to bound memory use per task.
PIECE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays. ASCII letters are lowercased, and null texts have no words."""

    data: bytes  # concatenated texts, each preceded by a newline
    text_starts: (
        np.ndarray
    )  # byte offset of each text in `data`, followed by an end offset
    starts: np.ndarray  # byte offset of each word in `data`
    lengths: np.ndarray  # byte length of each word
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split `texts` on the bytes in `separators`, which must include the newline."""
        data, text_starts = concat_text_bytes(texts)
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            data.lower(),
            text_starts,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.lengths)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a newline-delimited buffer of all texts, padded for 8-byte reads, and each text's start offset."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    text_starts = np.r_[0, np.cumsum(pc.binary_length(values).to_numpy() + 1)] + 1
    return b"\n".join([b"", *values.to_pylist(), b"\n" * 8]), text_starts


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `PIECE_BYTES` each, without splitting any text."""
    return iter_weighted_chunks(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        PIECE_BYTES,
    )


def map_texts(
    texts_df: DataFrame,
    chunk_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `chunk_fn` to each chunk of `texts_df`, as split by `iter_text_chunks` on the `text` column.

    Spark's default Arrow batch size limit is so high that copies of a text batch use excessive off-heap memory.
    The session's limit is therefore set to `BATCH_BYTES` unless it is already configured.
    """
    conf = texts_df.sparkSession.conf
    conf.set(
        _MAX_BATCH_BYTES_CONF, conf.get(_MAX_BATCH_BYTES_CONF, None) or BATCH_BYTES
    )

    def map_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_fn(batch[rows])
            for batch in batches
            for rows in iter_text_chunks(batch["text"])
        )

    return texts_df.mapInArrow(map_chunks, schema)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range in `data`, read in 8-byte lanes."""
    lane_counts = (lengths + 7) >> 3
    lane_offsets = concatenated_ranges(np.zeros_like(lane_counts), lane_counts) << 3
    remaining_bytes = np.repeat(lengths, lane_counts) - lane_offsets
    values = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        np.repeat(starts, lane_counts) + lane_offsets
    ]
    values <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    return _run_sums(
        mix64(values + remaining_bytes.view(np.uint64) * GOLDEN), lane_counts
    )


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine each run of consecutive `hashes` into a single order-sensitive hash."""
    positions = concatenated_ranges(np.zeros_like(lengths), lengths)
    return _run_sums(
        mix64(
            hashes[np.repeat(starts, lengths) + positions]
            + positions.view(np.uint64) * GOLDEN
        ),
        lengths,
    )


def hash_ngrams(
    hashes: np.ndarray, remaining_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram of `ngram_size` words starting at each word, truncated at the end of its text."""
    ngram_hashes = hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN
        ngram_hashes[:-offset] += hashes[offset:] * (remaining_words[:-offset] > offset)
    return mix64(ngram_hashes)


def _run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(values)[np.cumsum(lengths) - 1], prepend=np.uint64(0))
