"""Tests for word hashing, range merging, connected components and within-bucket similarity search."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_rows
from tillwise.functions.frames import create_local_df
from tillwise.llm import buckets, components
from tillwise.llm.buckets import build_bucket_edges, find_candidate_buckets
from tillwise.llm.corpus import merge_ranges
from tillwise.llm.words import WHITE_SPACE, Words, hash_ngrams


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAb\0é \n\t\x85", max_size=40), max_size=6))
def test_ngram_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(texts, pa.string()), WHITE_SPACE)
    tokenized = [(text or "").encode().lower().split() for text in texts]
    ngrams = [
        tuple(tokens[start : start + 2])
        for tokens in tokenized
        for start in range(len(tokens))
    ]
    hashes = hash_ngrams(words.hashes(), words.remaining(), 2).tolist()
    assert words.counts().tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_merges_nested_overlapping_and_adjacent_ranges(spark):
    input_ranges = [[(7, 9), (0, 5), (1, 2), (5, 6), (8, 12)], []]
    df = create_local_df(
        spark,
        enumerate(input_ranges),
        "id int, ranges array<struct<start int, stop int>>",
    )
    assert collect_sorted_rows(df.select("id", merge_ranges(F.col("ranges")))) == [
        (0, [(0, 6), (7, 12)]),
        (1, []),
    ]


def test_connected_components_handles_path_and_star_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "TASK_EDGES", (10, 40))
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 460)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    result_df = components.connected_components(
        create_local_df(spark, edges, components.EDGE_SCHEMA).repartition(5)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_large_bucket_search_uses_small_tiles_and_few_comparisons(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(buckets, "SCOUT_SHARE", 1)
    # The bucket leader (node 0) is outside the largest component.
    positions = (
        {node: 0 for node in range(150)}
        | {0: -5}
        | {200: 1, 201: 2, 202: 3, 300: 10, 301: 11, 400: 20}
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def build_matcher(tile):
        assert len(tile) < 40
        tile_positions = tile["place"].to_numpy()

        def is_match(index, candidates):
            comparison_count.add(len(candidates))
            return np.abs(tile_positions[candidates] - tile_positions[index]) <= 1

        return is_match

    payloads_df = create_local_df(spark, positions.items(), "node bigint, place bigint")
    members_df = find_candidate_buckets(
        payloads_df.selectExpr("explode(array(5L, 6L, 1000 + node)) AS bucket", "node")
    )
    assert collect_sorted_rows(members_df.select("bucket", "leader").distinct()) == [
        (5, 0)
    ]
    all_edges = [
        (src, dst)
        for src, dst in combinations(positions, 2)
        if abs(positions[src] - positions[dst]) <= 1
    ]
    edges = collect_sorted_rows(
        build_bucket_edges(members_df, payloads_df, build_matcher)
    )
    assert reference_connected_components(
        positions, edges
    ) == reference_connected_components(positions, all_edges)
    assert comparison_count.value < len(all_edges) / 5
