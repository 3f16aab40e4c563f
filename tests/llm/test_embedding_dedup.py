"""Tests for spherical-cap filters and embedding deduplication, checked against an all-pairs comparison."""

import numpy as np
import pytest

from tests.llm.support import (
    sort_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillwise.functions.frames import create_local_df
from tillwise.llm.cap_filters import CODEWORDS, CapFilters, cap_threshold, list_decode
from tillwise.llm.embedding_dedup import find_embedding_duplicate_groups

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_list_decode_returns_exactly_the_directions_above_threshold():
    scores = np.random.default_rng(1).standard_normal((200, 2, CODEWORDS))
    direction_scores = (scores[:, 0, :, None] + scores[:, 1, None, :]).reshape(
        len(scores), -1
    )
    expected = sorted(zip(*np.nonzero(direction_scores >= cap_threshold(2))))
    assert sorted(zip(*list_decode(scores))) == expected and len(expected) > 100


@pytest.mark.parametrize("dimensions", [8, 256])
def test_similar_pairs_meet_target_recall_and_orthogonal_pairs_rarely_collide(
    dimensions,
):
    rng = np.random.default_rng(2)
    filters = CapFilters.for_cosine(0.98, 10_000, miss_rate=0.01)
    vectors = normalize_vectors(rng.normal(size=(1000, dimensions)))
    noise = rng.normal(size=(1000, dimensions))
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )

    def compute_collision_rate(other_vectors):
        collisions = set(zip(*filters.passed(vectors))) & set(
            zip(*filters.passed(other_vectors))
        )
        return len({row for row, _ in collisions}) / len(vectors)

    assert (
        compute_collision_rate(0.98 * vectors + (1 - 0.98**2) ** 0.5 * orthogonal)
        >= 0.97
    )
    assert compute_collision_rate(orthogonal) <= 0.002


def test_degrees_and_components_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(25, 32))[
        np.r_[np.zeros(60, int), rng.integers(0, 25, 90)]
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.05, 0.14, 0.2], (len(centroids), 1)
    )
    ids = rng.permutation(len(vectors)) - 20
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    embeddings_df = create_local_df(spark, zip(ids, vectors.tolist(), labels), SCHEMA)
    assert collect_sorted_rows(
        find_embedding_duplicate_groups(embeddings_df, within="label")
    ) == sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_invalid_vectors_never_match_and_similarity_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    cases = [
        (1, [3.0, 4.0], 0, 3, 1),
        (2, [3e200, 4e200], 0, 3, 1),
        *[(3, [3e-200, 4e-200], 0, 3, 1)] * 2,
        (4, [-3.0, -4.0], 0, 0, 4),
        (5, [3.0, 4.0, 0.0], 0, 0, 5),
        (6, [3.0, 4.0], 1, 0, 6),
        (7, [3.0, 4.0], None, 0, 7),
        (8, [3.0, 4.0], None, 0, 8),
        (None, [3.0, 4.0], 0, 0, None),
        *(
            (vec_id, vector, 0, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, start=10)
        ),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, [case[:3] for case in cases], SCHEMA)
    )
    expected = [
        (vec_id, degree, root, vec_id == root) for vec_id, _, _, degree, root in cases
    ]
    assert sort_by_id(
        find_embedding_duplicate_groups(embeddings_df, within="label").collect()
    ) == sort_by_id(expected)
