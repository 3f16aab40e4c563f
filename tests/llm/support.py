"""Helpers for building small test corpora. All texts are synthetic."""

import random
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from tests.support import split_for_scale
from tillwise.functions.frames import create_local_df

# Size limits low enough that a few dozen rows exercise the code paths meant for billions.
TINY_LIMITS = {
    "buckets.BLOCK_NODES": 6,
    "chat.PART_BITS": 1,
    "line_dedup.HOT_LINES": (200, 200),
    "line_dedup.LONG_LINE": 9,
    "line_dedup.PIVOT_GROWTH": 16,
    "line_dedup.RARITY_SLOTS": (64, 64),
    "mixing.BUCKET_BITS": 4,
    "sharding.MIN_RUNS": 1,
    "sharding.RUN_ROWS": 20,
    "words.PIECE_BYTES": 2000,
}
# Extra column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "version",
    "node",
    "row",
    "key",
    "lookup",
    "size",
    "salt",
    "count",
    "kept_rows",
    "others",
    "a.b",
)


@contextmanager
def split_corpus_for_scale(spark):
    """Make operators salt, tile and batch as they would on a very large corpus."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    with split_for_scale(), ExitStack() as stack:
        stack.callback(spark.conf.unset, "spark.sql.execution.arrow.maxRecordsPerBatch")
        for name, value in TINY_LIMITS.items():
            stack.enter_context(patch(f"tillwise.llm.{name}", value))
        yield


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    """Add each of `CONFLICTING_COLUMNS` to `df`, using the column name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows):
    """Return whether `rows` is non-empty and the columns added by `with_conflicting_columns` are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def sort_by_id(rows):
    """Return rows as tuples in a deterministic order, sorting by `repr` because they may contain None."""
    return sorted(map(tuple, rows), key=repr)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words. Short words recur frequently."""
    syllables = [
        "ba",
        "co",
        "dé",
        "fu",
        "gra",
        "hi",
        "jo",
        "klu",
        "me",
        "ßo",
        "pri",
        "tha",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def random_sentences(rng: random.Random, count: int) -> str:
    """Generate sentences of synthetic words."""
    return " ".join(
        f"{' '.join(random_words(rng, rng.randint(4, 14))).capitalize()}."
        for _ in range(count)
    )


def ascii_lower(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                changed = True
    return roots
