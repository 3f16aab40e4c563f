"""Tests for MinHash document deduplication, checked against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    sort_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    reference_connected_components,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted_rows
from tillwise.llm.minhash import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text, size):
    words = ascii_lower(text).split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


@pytest.mark.parametrize(
    "index",
    [HammingIndex(6, 4, 0), HammingIndex(24, 5, 1), HammingIndex(5, 7, 2)],
    ids=str,
)
def test_signatures_within_radius_share_key_with_worst_case_mismatches(index):
    rng = np.random.default_rng(1)
    signature = rng.integers(0, 2**16, index.symbols, np.uint16)
    positions = np.arange(index.symbols).reshape(index.chunks, -1)
    for _ in range(50):
        balanced_mismatches = rng.permutation(
            rng.permuted(positions, axis=1)[:, : index.chunk_errors + 1].ravel()
        )
        for mismatches, shares_key in (
            (balanced_mismatches[1:], True),
            (balanced_mismatches, False),
        ):
            keys = index.keys(
                np.array(
                    [signature, signature ^ np.isin(positions.ravel(), mismatches)]
                )
            )
            assert (
                bool(set(keys[0]) & set(keys[1]))
                == shares_key
                == (len(mismatches) <= index.radius)
            )


def test_signature_distance_is_binomial_and_meets_target_miss_rate():
    index = HammingIndex.for_similarity(0.8)
    rng = np.random.default_rng(2)
    unions = rng.integers(0, 2**64, (3000, 50), np.uint64)
    left, right = (
        np.frombuffer(b"".join(index.sign(sets)), np.uint16)
        for sets in (unions[:, :45], unions[:, 5:])
    )
    distances = (left != right).reshape(len(unions), -1).sum(axis=1)
    assert (distances.mean(), distances.var()) == pytest.approx(
        (0.2 * index.symbols, 0.16 * index.symbols), rel=0.08
    )
    assert distances.max() <= index.radius and index.miss_rate(0.8) <= 1e-6


def test_duplicate_groups_match_brute_force_components(spark, at_scale):
    rng = random.Random(4)
    texts = [random_words(rng, rng.choice([3, 60, 100])) for _ in range(15)]
    for _ in range(135):
        variant = list(texts[1] if rng.random() < 0.4 else rng.choice(texts))
        for word in random_words(rng, rng.choice([0, 1, 1, 2, 3, 5])):
            variant[rng.randrange(len(variant))] = word
        texts.append(variant)
    documents = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), map(" ".join, texts))
    )
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in documents.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = reference_connected_components(shingle_sets, edges)
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, documents.items())).drop(
            "version"
        )
    ) == sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in expected.items()
    )
    assert 20 < len(set(expected.values())) < 100


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    cases = [
        (1, "a b c d e f g h", True),
        (2, "A b\nc d e f g h i", False),
        (3, "p q r s t u v", True),
        (4, "p q r s t u v w", True),
        (5, "é short", True),
        (6, " é  SHORT ", False),
        (7, "É short", True),
        *[
            (doc_id, text, True)
            for doc_id, text in zip(range(8, 12), [None, None, "", " "])
        ],
        (12, "a repeated row", True),
        (12, "a repeated row", False),
        (12, "the same id", True),
        (None, "a b c d e f g h", True),
        (13, long_text, True),
        (14, f"{long_text} and more", False),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, [case[:2] for case in cases])
        )
    ).collect()
    assert sort_by_id((row.doc_id, row.text) for row in result) == sort_by_id(
        case[:2] for case in cases if case[2]
    )
    assert preserves_conflicting_columns(result)
