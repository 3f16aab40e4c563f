"""Tests for sentence span deduplication."""

import random
import re

from tests.llm.support import (
    ascii_lower,
    sort_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    random_sentences,
    with_conflicting_columns,
)
from tillwise.llm.span_dedup import SpanRule, remove_repeated_spans


def expected_remaining_words(documents, rule):
    seen_spans, words_by_doc = set(), {}
    for doc_id, text in sorted(documents):
        sentences = [
            tuple(part.split())
            for part in re.split(r"(?<=[.!?])\s+|\n", text)
            if part.strip()
        ]
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                word_count = sum(map(len, sentences[start:stop]))
                if word_count >= rule.min_words and (
                    stop - start >= rule.sentences or word_count >= rule.enough_words
                ):
                    span = ascii_lower(repr(sentences[start:stop]))
                    duplicate_indices |= (
                        set(range(start, stop)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
                    break
        words_by_doc[doc_id] = [
            word
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
            for word in sentence
        ]
    return words_by_doc


def test_removes_duplicate_spans_and_reports_byte_offsets(spark, at_scale):
    rng = random.Random(3)
    passages = [random_sentences(rng, size) for size in (1, 2, 3, 4, 8)]

    def generate_text():
        parts = [
            random_sentences(rng, 2),
            rng.choice(passages),
            random_sentences(rng, rng.randrange(3)),
            *rng.choices(passages, k=2),
        ]
        return "".join(part + rng.choice([" ", "\n", "  "]) for part in parts)

    documents = {doc_id: generate_text() for doc_id in rng.sample(range(1000), 80)}
    actual = remove_repeated_spans(
        create_documents_df(spark, documents.items())
    ).collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected_remaining_words(
        documents.items(), SpanRule()
    )
    assert sum(row.removed_bytes > 0 for row in actual) > 40
    for row in actual:
        text_bytes = bytearray(documents[row.doc_id].encode())
        for start, stop in reversed(row.removed_spans):
            del text_bytes[start:stop]
        assert text_bytes.decode().split() == row.text.split()
        assert len(text_bytes) + row.removed_bytes == len(
            documents[row.doc_id].encode()
        )


def test_handles_edge_case_rows_line_breaks_and_sentence_lengths(spark):
    passage = 'Één two. "Three four!" Five six?'
    long_sentence = "a b c d e f g h i j."
    cases = [
        (
            1,
            f"{passage}\nYes. No. So.\n{long_sentence}",
            f"{passage}\nYes. No. So.\n{long_sentence}",
        ),
        (2, f"Mine. {passage}\nNext line.", "Mine.\nNext line."),
        (
            3,
            f"Yes. No. So.\n{passage.replace('two', ' TWO')}\nEnd",
            "Yes. No. So.\nEnd",
        ),
        (4, f"{long_sentence} Rest", "Rest"),
        (4, f"{long_sentence} Rest", "Rest"),
        (4, "Same id.", "Same id."),
        (5, None, None),
        (6, " \n", " \n"),
        (7, "Up and down. " * 20_000, "Up and down. "),
        (None, passage, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    actual = remove_repeated_spans(docs_df, SpanRule(3, 6, 10)).collect()
    assert sort_by_id((row.doc_id, row.text) for row in actual) == sort_by_id(
        case[::2] for case in cases
    )
    assert preserves_conflicting_columns(actual)
