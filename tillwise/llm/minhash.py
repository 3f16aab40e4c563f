"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature keeps 16 bits of each minimum (Li and König 2010), and the fraction of symbols in which two signatures
differ is about one minus the Jaccard similarity. When split into m chunks, signatures that differ in fewer
than m (e + 1) symbols must have a chunk with at most e mismatches (Norouzi et al. 2012). Each chunk is therefore
indexed once per combination of e masked positions, so all pairs within that radius share a key.

1. Compute all signatures in one pass, and deduplicate documents with identical shingle sets into one node.
2. Compare the signatures of nodes that share a key. Nodes connected within the radius form a candidate cluster.
3. Recompute shingles for cluster members only, and verify their links on the full sets.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.functions.arrays import iter_row_chunks, to_list_array
from tillwise.functions.frames import join_skewed
from tillwise.functions.tasks import task_count
from tillwise.llm.buckets import (
    Linker,
    block_count,
    build_bucket_edges,
    find_candidate_buckets,
)
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    DOCUMENT_KEY,
    as_fraction,
    hint_broadcast_if_small,
    select_keyed_texts,
    checkpoint_and_free_shuffles,
    unused_column_name,
    join_document_results,
)
from tillwise.llm.words import WHITE_SPACE, Words, hash_ngrams, map_texts, mix64

# When sizing blocks, this many shingles count as one additional node.
SHINGLES_PER_NODE = 10_000
# A small fraction of unmatched nodes among many near duplicates is merged directly into their candidate cluster,
# so they are compared once instead of once per key.
ADOPTED_SHARE = 0.1
# Minimum and maximum number of index keys per task. Each small signature row explodes into many keys.
KEYS_PER_TASK = (100_000, 1_000_000)


@dataclass(frozen=True)
class HammingIndex:
    """Signature layout: `chunks` chunks of `chunk_symbols` symbols, each allowing up to `chunk_errors` mismatches."""

    chunks: int
    chunk_symbols: int = 5
    chunk_errors: int = 1
    seed: int = 42

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-6
    ) -> "HammingIndex":
        """Return the shortest layout whose false negative rate at exactly `similarity` is at most `miss_rate`."""
        # Use the longest chunks that keep the radius at twice the expected distance.
        chunk_symbols = int(min(8, 1 / max(1 - similarity, 0.01) + 1e-9))
        if chunk_symbols < 2:
            raise TillwiseError("A Hamming join needs a similarity of 0.5 or more")
        layouts = (cls(chunks, max(chunk_symbols, 3)) for chunks in count(4))
        return next(
            layout for layout in layouts if layout.miss_rate(similarity) <= miss_rate
        )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity have signatures outside the radius."""
        n = self.symbols
        distances = range(self.radius + 1, self.symbols + 1)
        return sum(
            math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
            for k in distances
        )

    def sign(self, shingle_sets: Iterable[np.ndarray]) -> Iterator[bytes]:
        """Yield the MinHash signature of each set of 64-bit shingle hashes."""
        multipliers = (
            mix64(
                np.arange(1, self.symbols + 1, dtype=np.uint64) + (self.seed << 32)
            ).astype(np.uint32)
            | 1
        )
        for shingles in shingle_sets:
            minima = np.full(self.symbols, 2**32 - 1, np.uint32)
            values = shingles.astype(np.uint32)
            for rows in iter_row_chunks(len(values), self.symbols):
                np.minimum(
                    minima,
                    np.multiply.outer(multipliers, values[rows]).min(axis=1),
                    out=minima,
                )
            yield minima.astype(np.uint16).tobytes()

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack a column of signatures into a matrix of symbols."""
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
            -1, self.symbols
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return each signature's index keys: one hash per chunk and combination of `chunk_errors` masked positions."""
        positional_hashes = mix64(
            symbols + (np.arange(1, self.symbols + 1, dtype=np.uint64) << 16)
        )
        unmasked_positions = list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )
        chunks = positional_hashes.reshape(
            len(symbols), self.chunks, self.chunk_symbols
        )
        return (
            chunks[:, :, unmasked_positions]
            .sum(axis=3)
            .reshape(len(symbols), -1)
            .view(np.int64)
        )

    def within_radius(
        self, tile: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate matching rows whose `signature` is within the radius. Implements `Linker`."""
        symbols = self.unpack(tile["signature"])
        return (
            lambda row, candidates: (symbols[candidates] != symbols[row]).sum(axis=1)
            <= self.radius
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: HammingIndex | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `version` (a text hash) for each row of `documents`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct n-grams of
    `shingle_words` words; a shorter document forms a single shingle. Documents are linked if the Jaccard similarity
    of their shingle sets is at least `similarity`. `component_id` is the smallest id in the connected component,
    and `kept` marks that document. The default `index` misses one in a million links at the threshold.

    Null and blank texts are never linked. Rows with a null id are also never linked; they are kept and have no
    component. Rows with the same id share a component, regardless of which of their texts is linked.
    """
    threshold = as_fraction(similarity)
    index = index or HammingIndex.for_similarity(similarity)
    texts = select_keyed_texts(documents)
    doc_signatures = checkpoint_and_free_shuffles(
        _compute_signatures(texts, shingle_words, index)
    )
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_set = doc_signatures.filter(is_comparable).groupBy("digest", "signature")
    nodes = by_set.agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles")
    )
    nodes = checkpoint_and_free_shuffles(
        nodes.repartition(
            task_count(
                doc_signatures, doc_signatures.count() * index.symbols, *KEYS_PER_TASK
            ),
            "digest",
        )
    )
    doc_to_node = join_skewed(
        doc_signatures.filter(is_comparable).select("digest", "doc_id"),
        nodes.select("digest", "node"),
        "digest",
    )

    node_signatures = nodes.select("node", "signature")
    members = find_candidate_buckets(_build_index_entries(node_signatures, index))
    candidate_edges = build_bucket_edges(
        members, node_signatures, index.within_radius, ADOPTED_SHARE
    )
    clusters = _components_to_buckets(connected_components(candidate_edges), nodes)
    candidate_ids = hint_broadcast_if_small(
        clusters.select(F.col("node").alias("doc_id"))
    )
    shingle_sets = checkpoint_and_free_shuffles(
        _compute_signatures(
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(),
            shingle_words,
            index,
            with_sets=True,
        )
    )
    shingle_sets = shingle_sets.select(
        F.col("doc_id").alias("node"), "signature", "shingles"
    )
    verified_edges = build_bucket_edges(
        hint_broadcast_if_small(clusters),
        shingle_sets,
        _make_jaccard_linker(index, threshold),
    )

    roots = connected_components(
        verified_edges.union(
            doc_to_node.filter("doc_id != node").select("doc_id", "node")
        )
    )
    with_roots = doc_signatures.join(
        hint_broadcast_if_small(roots.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    component_id = F.coalesce("root", "doc_id")
    is_kept = F.col("root").isNull()
    return with_roots.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "version",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the documents kept by `find_near_duplicate_groups`, with all columns. Duplicate rows appear once."""
    groups = find_near_duplicate_groups(documents, shingle_words, similarity)
    kept_counts = groups.groupBy(*DOCUMENT_KEY).agg(
        F.count_if("kept").alias("kept_rows")
    )
    duplicates = checkpoint_and_free_shuffles(kept_counts.filter("kept_rows != 1"))
    kept_rows_col = unused_column_name(documents)
    annotated = join_document_results(
        documents, duplicates, lambda result: {kept_rows_col: result["kept_rows"]}
    )
    retained = annotated.filter(F.col(kept_rows_col).isNull())
    if not duplicates.filter("kept_rows > 1").isEmpty():
        retained = retained.union(
            annotated.filter(F.col(kept_rows_col) > 1).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return retained.drop(kept_rows_col)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: HammingIndex, with_sets: bool = False
) -> DataFrame:
    """Compute each text's `n_shingles`, shingle set `digest` and `signature`, plus its `shingles` if `with_sets`."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = list(_shingle_sets(batch["text"], shingle_words))
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            "signature": list(index.sign(shingle_sets)),
            "shingles": pa.array(
                [
                    shingles.tobytes() if with_sets else None
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
        }
        return pa.record_batch({name: batch[name] for name in DOCUMENT_KEY} | columns)

    schema = "doc_id bigint, version int, n_shingles bigint, digest binary, signature binary, shingles binary"
    return map_texts(texts, compute_batch_signatures, schema)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(texts, WHITE_SPACE)
    ngram_hashes = hash_ngrams(words.hashes(), words.remaining(), shingle_words)
    for start, stop in pairwise(words.offsets):
        shingles = np.sort(
            ngram_hashes[start : min(stop, max(stop - shingle_words, start) + 1)]
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _build_index_entries(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in iter_row_chunks(len(batch), index.symbols)
        ):
            symbols = index.unpack(batch_slice["signature"])
            yield pa.record_batch(
                {
                    "node": batch_slice["node"],
                    "keys": to_list_array(index.keys(symbols)),
                }
            )

    keyed = signatures.mapInArrow(compute_keys, "node bigint, keys array<bigint>")
    return keyed.select(F.explode("keys").alias("bucket"), "node")


def _components_to_buckets(roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Convert components to bucket membership rows, with fewer nodes per block for larger shingle sets."""
    members = roots.union(roots.select("root", "root").distinct()).join(
        nodes.select("node", "n_shingles"), "node"
    )
    weighted_size = F.sum(1 + F.col("n_shingles") / SHINGLES_PER_NODE)
    with_blocks = join_skewed(
        members,
        members.groupBy("root").agg(block_count(weighted_size).alias("blocks")),
        "root",
    )
    return checkpoint_and_free_shuffles(
        with_blocks.select(
            F.col("root").alias("bucket"),
            F.col("root").alias("leader"),
            "blocks",
            "node",
        )
    )


def _make_jaccard_linker(index: HammingIndex, threshold: Fraction) -> Linker:
    """Build a `Linker` matching rows within the radius whose `shingles` meet the Jaccard threshold."""

    def linker(tile: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        within_radius = index.within_radius(tile)
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])

        def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
            matches = within_radius(row, candidates)
            if len(neighbors := candidates[matches]):
                neighbor_shingles = np.concatenate(
                    [shingle_sets[neighbor] for neighbor in neighbors]
                )
                is_shared = (
                    shingle_sets[row].take(
                        np.searchsorted(shingle_sets[row], neighbor_shingles),
                        mode="clip",
                    )
                    == neighbor_shingles
                )
                intersection_sizes = np.add.reduceat(
                    is_shared,
                    np.cumsum(sizes[neighbors]) - sizes[neighbors],
                    dtype=np.int64,
                )
                union_sizes = sizes[row] + sizes[neighbors] - intersection_sizes
                matches[np.flatnonzero(matches)] = (
                    threshold.denominator * intersection_sizes
                    >= threshold.numerator * union_sizes
                )
            return matches

        return is_linked

    return linker
