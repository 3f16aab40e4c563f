"""Tests for chat formatting. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillwise.errors import TillwiseError
from tillwise.functions.frames import create_local_df
from tillwise.llm.chat import ChatTemplate, format_conversations, format_parts

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "</turn>"}
BRACKET_TEMPLATE = ChatTemplate(
    "[from:", "|", "[end]", separator="", escape="%", learn_turn_close=True
)


def test_loss_applies_only_to_assistant_text(spark):
    turns_df = create_local_df(
        spark, [(1, 1, "assistant", "a\\b</turn>"), (1, 0, "user", "Hi")], SCHEMA
    )
    (row,), (bracket_row,) = (
        format_conversations(turns_df).collect(),
        format_conversations(turns_df, BRACKET_TEMPLATE).collect(),
    )
    assert (
        row.text == "<turn>user<says>Hi</turn>\n<turn>assistant<says>a\\0b\\3</turn>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["a\\0b\\3"]
    assert [segment.text for segment in bracket_row.segments if segment.loss] == [
        "a\\b</turn>",
        "[end]",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["tags", "brackets"]
)
def test_round_trips_text_and_validates_turn_order_across_parts(
    spark, at_scale, template
):
    rng = random.Random(6)
    fragments = [
        "<turn>",
        "</turn>",
        "<says>",
        "</tu",
        "rn>",
        "\\1",
        "[end]",
        "[from:",
        *"\\03%|\n📦",
    ]
    role_sequences = [
        "ua",
        "sua",
        "uau",
        "a",
        "uua",
        "usa",
        "uatta",
        "uax",
        "s",
        "ua" * 40,
        "ua" * 9 + "aua" + "ua" * 9,
    ]
    role_sequences += [
        "".join(rng.choices(["ua", "ua", "ta", "u", "s"], k=4)) for _ in range(40)
    ]
    conversations = [
        [
            (ROLES[role], "".join(rng.choices(fragments, k=rng.randrange(6))))
            for role in roles
        ]
        for roles in role_sequences
    ]
    rows = [
        (conv_id, turn - 3, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    turns_df = create_local_df(spark, rng.sample(rows, len(rows)), SCHEMA)
    formatted = (
        format_conversations(turns_df, template)
        .withColumn("parsed", template.parse(F.col("text")))
        .collect()
    )
    assert len(formatted) == len(role_sequences)
    for row in formatted:
        roles = role_sequences[row.conv_id]
        n_accepted = len(re.match("s?(u(a((u|t+)a)*(u|t+)?)?)?", roles)[0])
        assert row.parsed == conversations[row.conv_id] and row.text == "".join(
            segment.text for segment in row.segments
        )
        assert (row.n_turns, row.n_accepted, row.valid) == (
            len(roles),
            n_accepted,
            n_accepted == len(roles),
        )
        assert row.complete == (row.valid and roles.endswith("a"))
    assert max(collect_sorted_rows(format_parts(turns_df, template), "n_turns")) == (2,)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 5, "user", long_text)] * 2
    formatted_df = format_conversations(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    )
    assert collect_sorted_rows(
        formatted_df, "conv_id", ChatTemplate().parse(F.col("text")), "n_accepted"
    ) == [
        (1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")], 0),
        (None, [("user", long_text)] * 2, 1),
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"turn_close": "###"},
        {"text_open": "<turn>"},
        {"escape": "<"},
        {"turn_open": ""},
    ],
)
def test_rejects_unparseable_template(changes):
    with pytest.raises(TillwiseError):
        ChatTemplate(**changes)
