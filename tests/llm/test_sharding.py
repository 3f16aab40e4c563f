"""Tests for sharding by jump consistent hashing."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    sort_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillwise.errors import TillwiseError
from tillwise.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)


def scalar_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.r_[
        np.array([0, 2**64 - 1], np.uint64),
        np.random.default_rng(1).integers(0, 2**64, 500, np.uint64),
    ]
    assert jump_hash(keys, shards).tolist() == [
        scalar_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark, tmp_path):
    docs_df = spark.range(34_000).toDF("doc_id")
    write_shards(docs_df, f"{tmp_path}/shards", 16)
    shard_sizes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count()
    )
    assert shard_sizes == [
        (shard, pytest.approx(34_000 / 16, rel=0.08)) for shard in range(16)
    ]
    moved_counts_df = find_moved_rows(docs_df, 16, 17).groupBy("grown_shard").count()
    assert collect_sorted_rows(moved_counts_df) == [
        (16, pytest.approx(34_000 / 17, rel=0.08))
    ]
    with pytest.raises(TillwiseError, match="0 shards"):
        find_moved_rows(docs_df, 0, 1)


def test_shard_assignment_is_independent_of_partitioning_and_key_width(spark):
    docs_df = spark.range(500).toDF("doc_id")
    int_key_df = docs_df.selectExpr(
        "int(doc_id) AS doc_id", "'old' AS shard"
    ).repartition(7)
    assert collect_sorted_rows(assign_shards(docs_df, 5)) == collect_sorted_rows(
        assign_shards(int_key_df, 5)
    )


def test_slots_are_contiguous_with_hot_null_and_duplicate_keys(spark, at_scale):
    rows = (
        [(doc_id, None) for doc_id in range(300)]
        + [(7, "hot")] * 200
        + [(None, "")] * 100
        + [(8, "x" * 10**6)]
    )
    sharded = assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows)), 4
    ).collect()
    slots_by_shard = defaultdict(list)
    for row in sharded:
        slots_by_shard[row.shard].append(row.slot)
    assert sort_by_id((row.doc_id, row.text) for row in sharded) == sort_by_id(
        rows
    ) and preserves_conflicting_columns(sharded)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in sharded}) == 301
