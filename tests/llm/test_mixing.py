"""Tests for mixing sources to target weights."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillwise.functions.frames import create_local_df
from tillwise.llm.mixing import cyclic_weights, mix_sources, plan_mix, with_copies


def create_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def test_cyclic_weights_orders_sources_by_code_point_with_nulls_last(spark):
    sorted_sources = ["", "Z", "a", "src10", "src2", "é", "￮", "📦", None]
    docs_df = create_local_df(
        spark, [(source,) for source in sorted_sources[::-1] * 2], "source string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert dict(cyclic_weights(docs_df, [5, 2, 1]).collect()) == dict(
            zip(sorted_sources, [5, 2, 1] * 3)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_threshold_sampling_matches_full_sort_and_is_monotonic_in_budget(
    spark, at_scale
):
    rng = random.Random(7)
    sources = (
        ["hot"] * 500
        + ["mid"] * 200
        + [None] * 80
        + ["tiny"] * 10
        + ["unweighted"] * 10
    )
    rows = [
        (doc_id, source, rng.choice([0, 1, 20, 50, 90]))
        for doc_id, source in enumerate(sources)
    ]
    sizes_df = create_local_df(spark, rows, "doc_id bigint, source string, size bigint")
    source_sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in set(sources)
    }
    plan = plan_mix(
        sizes_df,
        create_weights_df(spark, {"hot": 1, "mid": 1, None: 2, "tiny": 5}),
        [0.3, 1.5],
    )

    small_remainder, large_remainder = (
        budget * sum(source_sizes.values()) - 2 * source_sizes["tiny"]
        for budget in (0.3, 1.5)
    )
    max_sizes = {name: 2 * size for name, size in source_sizes.items()} | {
        "unweighted": 0
    }
    targets = {
        0.3: max_sizes
        | {
            "hot": small_remainder / 4,
            "mid": small_remainder / 4,
            None: small_remainder / 2,
        },
        1.5: max_sizes | {"hot": large_remainder - max_sizes["mid"] - max_sizes[None]},
    }
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(42), "doc_id"), 4)
    mixes = {
        budget: with_copies(sizes_df, plan, budget).orderBy(sort_key).collect()
        for budget in targets
    }
    for budget, mix in mixes.items():
        for source, target in targets[budget].items():
            source_rows = [row for row in mix if row.source == source]
            min_error = min(
                abs(total - target)
                for total in accumulate([0] + [row.size for row in source_rows] * 2)
            )
            assert (source_rows[0].source_size, source_rows[0].target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert abs(
                sum(row.size * row.copies for row in source_rows) - target
            ) == pytest.approx(min_error)
    assert all(
        small_row.copies <= large_row.copies <= 2
        for small_row, large_row in zip(*mixes.values())
    )


def test_mix_repeats_whole_rows_and_handles_edge_cases_without_python_udfs(
    spark, plans
):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "a\tb\nc\x0bd", None),
        (2, None, "empty"),
        (3, "a " * 8, "out"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string, source string")
    )
    mixed_df = mix_sources(
        docs_df,
        create_weights_df(spark, {"x": 9, None: 1, "empty": 1, "out": 0}),
        budget=0.75,
    )
    assert mixed_df.columns == docs_df.columns and preserves_conflicting_columns(
        mixed_df.collect()
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == {(1,): 4, (None,): 1}
    assert plans and not [plan for plan in plans if "Python" in plan or "Arrow" in plan]
