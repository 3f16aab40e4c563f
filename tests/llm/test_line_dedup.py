"""Tests for near-duplicate line removal, checked against an all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import (
    sort_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
    random_words,
)
from tillwise.errors import TillwiseError
from tillwise.llm.line_dedup import remove_similar_lines


def brute_force_line_dedup(documents, threshold):
    seen_token_sets, cleaned = [], []
    for doc_id, text in sorted(documents):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            tokens = set(re.findall(r"[^ \t\r]+", line.lower()))
            if not tokens or all(
                Fraction(len(tokens & seen), len(tokens | seen)) < threshold
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        cleaned.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_by_id(cleaned)


@pytest.mark.parametrize("similarity", ["0.8", "0.5"])
def test_line_dedup_matches_brute_force(spark, at_scale, similarity):
    rng = random.Random(2)
    originals = [random_words(rng, size) for size in (1, 4, 5, 9, 10, 25, 300)]

    def generate_variant():
        original = originals[3] if rng.random() < 1 / 3 else rng.choice(originals)
        drop_rate = rng.choice([0, 0.1, 0.3])
        retained_words = [word for word in original if rng.random() >= drop_rate]
        return rng.choice(" \t").join(
            retained_words + random_words(rng, rng.randrange(3))
        )

    documents = [
        (doc_id, "\n".join(generate_variant() for _ in range(6)))
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    result = remove_similar_lines(
        create_documents_df(spark, documents), float(similarity)
    ).collect()
    assert sort_by_id(result) == brute_force_line_dedup(documents, Fraction(similarity))
    assert 100 < sum(row.n_removed for row in result) < 350


def test_handles_edge_case_rows_ties_and_chained_matches(spark):
    long_line = " ".join(f"w{i}" for i in range(30_000))
    cases = [
        (None, "no id", "no id"),
        (1, "a b c d\n\n \r\nNo  ID\r", "a b c d\n\n \r"),
        (2, "a b c d e", ""),
        (3, "b c d e", ""),
        (4, None, None),
        (5, "", ""),
        (6, "twice\ntwice", "twice"),
        (6, "twice\ntwice", "twice"),
        (6, "same id\nother text", "same id\nother text"),
        (7, long_line, long_line),
        (8, f"first\n{long_line} more\nlast", "first\nlast"),
    ]
    result = remove_similar_lines(
        with_conflicting_columns(
            create_documents_df(spark, [case[:2] for case in cases])
        )
    ).collect()
    assert sort_by_id((row.doc_id, row.text) for row in result) == sort_by_id(
        case[::2] for case in cases
    )
    assert preserves_conflicting_columns(result)


def test_rejects_out_of_range_similarity(spark):
    with pytest.raises(TillwiseError, match="above 0"):
        remove_similar_lines(create_documents_df(spark, []), 0)


def test_plans_avoid_python_udfs_and_per_row_rarity_table_copies(spark, plans):
    remove_similar_lines(
        create_documents_df(spark, [(1, "a b c d e"), (2, "a b c d e f")])
    ).collect()
    assert not [
        plan
        for plan in plans
        if re.search("Python|Arrow|Pandas|AS rarity|Cartesian|NestedLoop", plan)
    ]
