"""Formatting conversations for training: text segments with loss flags, from a declarative template.

A finite-state machine over the roles checks the order of turns. A long conversation is cut into parts. Each part
first tells where it would lead from every state, and chaining those summaries gives the state in which it really
begins, so that no task needs all of a conversation's turns. All of it is built-in expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import TillwiseError
from tillwise.llm.corpus import hint_broadcast_if_small, checkpoint_and_free_shuffles
from tillwise.schema import require_columns

# A part holds the turns whose numbers agree but for so many low bits.
PART_BITS = 10
# The machine stays in this state once a role has come out of order.
REJECTED = "rejected"


def _default_role_transitions() -> dict[str, dict[str, str]]:
    """An optional system turn, then user and assistant in turn; the assistant may call tools."""
    return {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"assistant": "answered", "tool": "informed"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_open`, its role, `text_open`, its text, `turn_close` and `separator`.

    The texts of the `learned_roles` are under the loss, and with `learn_turn_close` their closing marker too.
    `transitions` gives for each state the roles that may come next and where they lead; the first state is the
    initial one. A conversation is complete if it ends in one of the `final_states`.

    Inside roles and texts, `escape` and the three markers are written as `escape` and a digit from 0 to 3.
    """

    turn_open: str = "<turn>"
    text_open: str = "<says>"
    turn_close: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"
    learned_roles: Sequence[str] = ("assistant",)
    learn_turn_close: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final_states: Sequence[str] = ("answered",)

    def __post_init__(self):
        escape, *markers = self._controls()
        if (
            len(escape) != 1
            or escape.isdigit()
            or any(not m or m[0].isdigit() or escape in m for m in markers)
        ):
            raise TillwiseError(
                "The escape must be one character that no marker holds; none may begin with a digit"
            )
        # Otherwise the end of a text and the marker after it could spell another marker.
        tails = [marker[cut:] for marker in markers for cut in range(len(marker))]
        clashes = sum(
            tail.startswith(marker) or marker.startswith(tail)
            for tail in tails
            for marker in markers
        )
        if clashes > len(markers) or any(
            marker in self.separator for marker in markers
        ):
            raise TillwiseError(
                "Markers must not overlap themselves or each other, nor stand in the separator"
            )

    def escaped(self, text: Column) -> Column:
        """`text` without any marker in it."""
        codes = enumerate(self._controls())
        return reduce(
            lambda done, code: F.replace(
                done, F.lit(code[1]), F.lit(f"{self.escape}{code[0]}")
            ),
            codes,
            text,
        )

    def unescaped(self, text: Column) -> Column:
        """The text that `escaped` was given."""
        codes = reversed(list(enumerate(self._controls())))
        return reduce(
            lambda done, code: F.replace(
                done, F.lit(f"{self.escape}{code[0]}"), F.lit(code[1])
            ),
            codes,
            text,
        )

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of (`text`, `loss`)."""
        learned = role.isin(*self.learned_roles)
        pieces = (
            (
                F.concat(
                    F.lit(self.turn_open), self.escaped(role), F.lit(self.text_open)
                ),
                F.lit(False),
            ),
            (self.escaped(text), learned),
            (F.lit(self.turn_close), learned & F.lit(self.learn_turn_close)),
            (F.lit(self.separator), F.lit(False)),
        )
        return F.array(
            *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces)
        )

    def parse(self, formatted: Column) -> Column:
        """The (`role`, `text`) turns of a formatted conversation."""

        def turn(written: Column) -> Column:
            inner = F.substring_index(written, self.turn_close, 1)
            role, text = (
                self.unescaped(F.substring_index(inner, self.text_open, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_open)), ""), turn
        )

    def states(self) -> list[str]:
        """All states, the initial one first."""
        reached = (
            state for moves in self.transitions.values() for state in moves.values()
        )
        return list(dict.fromkeys([*self.transitions, *reached, REJECTED]))

    def run(self, state: Column, roles: Column) -> Column:
        """The `state` to which `roles` lead from `state`, and how many of them were `accepted` on the way."""
        moves = [
            (old, role, new)
            for old, row in self.transitions.items()
            for role, new in row.items()
        ]

        def step(so_far: Column, role: Column) -> Column:
            options = (
                F.when((so_far["state"] == old) & (role == due), new)
                for old, due, new in moves
            )
            reached = F.coalesce(*options, F.lit(REJECTED))
            accepted = so_far["accepted"] + (reached != REJECTED).cast("int")
            return F.struct(reached.alias("state"), accepted.alias("accepted"))

        return F.aggregate(
            roles, F.struct(state.alias("state"), F.lit(0).alias("accepted")), step
        )

    def _controls(self) -> tuple[str, ...]:
        return self.escape, self.turn_open, self.text_open, self.turn_close


def format_parts(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """From rows (`conv_id`, `turn`, `role`, `text`) to a row for each part of a conversation.

    Returns `conv_id`, `part` (ascending with the turns), `is_whole` (the only part), `segments`, `n_turns`,
    `n_accepted` (turns before the conversation's first one out of order) and the `state` after the part.

    Every turn is formatted, in order or not. Turns are ordered by number, null last, then by role and text, and
    a repeated row is a further turn. A null role or text is empty. Rows without a `conv_id` form one conversation.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "table of turns")
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("number")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.struct("conv_id").alias("key"), number, role, text)
    by_part = rows.groupBy("key", F.shiftright("number", PART_BITS).alias("part"))

    def in_order(*columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("number", *columns))).alias("turns")

    entries = hint_broadcast_if_small(
        checkpoint_and_free_shuffles(
            _entry_states(by_part.agg(in_order("role")), template)
        )
    )
    parts = by_part.agg(in_order("role", "text")).join(entries, ["key", "part"], "left")
    entry = F.coalesce("entry", F.lit(template.states()[0]))
    return parts.withColumn("run", template.run(entry, F.col("turns.role"))).select(
        "key.conv_id",
        "part",
        F.col("entry").isNull().alias("is_whole"),
        F.flatten(
            F.transform(
                "turns", lambda turn: template.segments(turn["role"], turn["text"])
            )
        ).alias("segments"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.col("run.accepted").cast("bigint").alias("n_accepted"),
        "run.state",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """`format_parts`, put together: a training example for each conversation, which must then fit into one row.

    Returns `conv_id`, the formatted `text`, the `segments` (`text`, `loss`) that it consists of, `n_turns`,
    `n_accepted`, `valid` (no turn is out of order) and `complete` (it also ends in a final state).
    """
    parts = format_parts(turns, template)
    joined = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("part", "segments")))["segments"]
            ).alias("segments"),
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_accepted").alias("n_accepted"),
            F.max_by("state", "part").alias("state"),
        )
    )
    whole = parts.filter("is_whole").select(*joined.columns).union(joined)
    return whole.select(
        "conv_id",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        "n_turns",
        "n_accepted",
        (F.col("state") != REJECTED).alias("valid"),
        F.col("state").isin(*template.final_states).alias("complete"),
    )


def _entry_states(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """The state (`entry`) in which each part begins, for the conversations that have several."""
    states = F.lit(template.states())
    exits = F.transform(
        states, lambda state: template.run(state, F.col("turns.role"))["state"]
    )
    several = parts.withColumn(
        "parts", F.count("*").over(Window.partitionBy("key"))
    ).filter("parts > 1")
    summary = F.struct("part", exits.alias("exits"))
    chains = several.groupBy("key").agg(
        F.sort_array(F.collect_list(summary)).alias("chain")
    )

    def follow(entries: Column, part: Column) -> Column:
        return F.array_append(
            entries, F.map_from_arrays(states, part["exits"])[F.element_at(entries, -1)]
        )

    entries = F.slice(
        F.aggregate("chain", F.slice(states, 1, 1), follow), 1, F.size("chain")
    )
    return chains.select(
        "key",
        F.inline(
            F.arrays_zip(F.col("chain.part").alias("part"), entries.alias("entry"))
        ),
    )
