"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    ascii_lower,
    sort_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
    random_words,
)
from tillwise.functions.frames import create_local_df
from tillwise.llm.decontamination import drop_contaminated, find_contamination, winnow


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3), max_size=30), st.integers(1, 8))
def test_winnow_selects_first_minimum_of_each_window(hashes, width):
    starts = range(len(hashes) - width + 1)
    expected = {
        start + int(np.argmin(hashes[start : start + width])) for start in starts
    }
    assert (
        set(winnow(np.array(hashes, int), np.arange(len(hashes)) < len(starts), width))
        == expected
    )


@pytest.mark.parametrize("gram_words", [2, 6])
def test_contamination_matches_brute_force(spark, at_scale, gram_words):
    rng = random.Random(5)
    items = [random_words(rng, size) for size in (2, 7, 9, 10, 11, 40, 40)] + [
        rng.choices("ab", k=30),
        ["la"] * 14,
    ]
    items.append(items[5][:25])

    def generate_text():
        words = []
        for item in (items[5], rng.choice(items), rng.choice(items)):
            start = rng.choice([0, rng.randrange(len(item))])
            words += (
                random_words(rng, rng.randrange(3))
                + item[start : start + rng.choice([0, 9, 10, 11, 30])]
            )
        return "".join(
            word + rng.choice([" ", " ", ", ", "\n", "-"])
            for word in words + rng.choices("ab", k=12)
        )

    benchmark = [(i * 7, " ".join(item).title()) for i, item in enumerate(items)] + [
        (1, "?!"),
        (2, None),
    ]
    documents = {doc_id: generate_text() for doc_id in range(120)}
    benchmark_df = create_local_df(spark, benchmark, "item_id bigint, text string")
    result = find_contamination(
        create_documents_df(spark, documents.items()),
        benchmark_df,
        gram_words=gram_words,
    ).collect()
    assert len(result) == 120 and 30 < sum(row.contaminated for row in result) < 115
    for row in result:
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(documents[row.doc_id], benchmark)


def test_filters_edge_case_rows_independently(spark):
    item = "one two three four five six seven eight nine ten"
    cases = [
        (1, "word " * 200_000 + item, False),
        (2, item[:-4], True),
        (3, "ten", True),
        (4, None, True),
        (5, "", True),
        *[(6, item, False), (6, "clean", True)] * 2,
        (None, "say: Zebra!", False),
        (None, "zebras", True),
    ]
    benchmark_df = create_local_df(
        spark,
        [("a", item), ("a", item), (None, "zebra")],
        "item_id string, text string",
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result = drop_contaminated(
        docs_df, with_conflicting_columns(benchmark_df)
    ).collect()
    assert sort_by_id((row.doc_id, row.text) for row in result) == sort_by_id(
        case[:2] for case in cases if case[2]
    )
    assert preserves_conflicting_columns(result)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(cases)
