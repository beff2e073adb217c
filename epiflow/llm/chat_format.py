"""Render conversations as training text with a loss mask.

A template states the markers of each role, whether its text is learned, and
which roles may follow each other. A state machine walks through the turns of
a conversation in order, tells turns that come out of order, and emits text
segments with a loss flag. Control strings inside texts are escaped, so that
the turns can be read back from the text alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Markers:
    """What stands around a turn's text, and whether the text is learned."""

    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and in which order they may come.

    ``follows`` names, for the start and each role, the roles that may come
    next. Turns of a role without markers are written with the role's name
    between ``unknown[0]`` and ``unknown[1]`` and end with ``unknown[2]``.
    Apart from spaces around it, each marker is one control string, whose first
    character must not come again in any control string.
    """

    roles: Mapping[str, Markers]
    follows: Mapping[str, tuple[str, ...]]
    unknown: tuple[str, str, str]

    def __post_init__(self):
        if any(set(tail) & {c[0] for c in self.controls} for tail in (c[1:] for c in self.controls)):
            raise ValueError("the first character of a control string comes again in a control string")

    @cached_property
    def controls(self) -> list[str]:
        marks = [*self.unknown, *(m for r in self.roles.values() for m in (r.before, r.after))]
        return sorted({m.strip(" ") for m in marks} - {""})

    @cached_property
    def _control(self) -> tuple[re.Pattern, re.Pattern]:
        """A control string's first character, without and with a backslash behind it."""
        first = "[" + "".join(re.escape(c) for c in sorted({c[0] for c in self.controls})) + "]"
        rest = "|".join(re.escape(c[1:]) for c in self.controls)
        return re.compile(rf"({first})(?=\\*(?:{rest}))"), re.compile(rf"({first})\\(?=\\*(?:{rest}))")

    @cached_property
    def _turn(self) -> re.Pattern:
        named = [(f"role{i}", m) for i, m in enumerate(self.roles.values())]
        named.sort(key=lambda item: not item[1].before)  # a turn without an opening marker is what remains
        opened, said, closed = map(re.escape, self.unknown)
        return re.compile("|".join([f"{opened}(?P<name>.*?){said}(?P<text>.*?){closed}",
                                    *(f"{re.escape(m.before)}(?P<{n}>.*?){re.escape(m.after)}" for n, m in named)]), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._control[0].sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._control[1].sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as ``(text, loss)``, without empty segments."""
        markers, body = self.roles.get(role), self.escape(text)
        if markers is None:
            opened, said, closed = self.unknown
            return [(opened + self.escape(role) + said + body + closed, False)]
        if not markers.learned:
            return [(markers.before + body + markers.after, False)]
        return [s for s in ((markers.before, False), (body, True), (markers.after, False)) if s[0]]

    def read(self, text: str) -> list[tuple[str, str]]:
        """The turns ``(role, text)`` that a formatted text holds."""
        turns, at, names = [], 0, list(self.roles)
        while at < len(text):
            found = self._turn.match(text, at)
            if found is None:
                raise ValueError(f"no turn at character {at}")
            kind, at = found.lastgroup, found.end()
            role = self.unescape(found["name"]) if kind == "text" else names[int(kind.removeprefix("role"))]
            turns.append((role, self.unescape(found[kind])))
        return turns


INSTRUCTIONS = ChatTemplate(
    roles={"system": Markers("[SYS] ", " [/SYS]"), "user": Markers("[INST] ", " [/INST]"),
           "assistant": Markers("", "</s>", learned=True)},
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    unknown=("[ROLE] ", " [SAYS] ", " [/ROLE]"))

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def _formatted(template: ChatTemplate) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), START, 0
        for batch in batches:
            rows = []
            for turn in batch.to_pylist():
                if turn["conv_id"] != conversation:
                    conversation, state, position = turn["conv_id"], START, 0
                segments = template.segments(turn["role"], turn["text"])
                rows.append({"conv_id": conversation, "position": position,
                             "in_order": turn["role"] in template.follows.get(state, ()),
                             "segments": [{"text": text, "loss": loss} for text, loss in segments]})
                state, position = turn["role"], position + 1
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                batch.schema.field("conv_id"), ("position", pa.int64()), ("in_order", pa.bool_()), ("segments", _SEGMENTS)]))
    return each


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Write the turns ``(conv_id, turn, role, text)`` of each conversation by a template.

    Returns ``(conv_id, position, in_order, segments)``, one row per turn with
    positions from 0. The segments ``(text, loss)`` of a conversation's rows,
    one after another, are its training text. ``in_order`` is false where the
    template does not let the role follow the one before it; such turns are
    written all the same, and the order goes on from them.

    Rows of one conversation come together and in order. Turns with a null or
    equal number are ordered by role and text, null numbers first; repeated
    rows are turns of their own. Null texts and roles count as empty, and rows
    with a null ``conv_id`` are one conversation. Other columns are ignored; an
    empty table gives no rows. Turns stream through a task one by one, so a
    conversation of any length needs little memory.
    """
    kind = dict(turns.dtypes)["conv_id"]
    ordered = (turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _formatted(template), f"conv_id {kind}, position long, in_order boolean, segments array<struct<text string, loss boolean>>")


class _Summary:
    """Running counts and digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learned, self.chars, self.out_of_order = conv_id, 0, 0, 0, 0
        self.all_turns, self.all_learned = hashlib.sha256(), hashlib.sha256()

    def add(self, row: dict, template: ChatTemplate) -> None:
        text = "".join(s["text"] for s in row["segments"])
        for role, said in template.read(text):
            self.turns += 1
            self.all_turns.update(f"{role}\n{said}\n".encode())
        learned = template.unescape("".join(s["text"] for s in row["segments"] if s["loss"]))
        self.all_learned.update(learned.encode())
        self.learned, self.chars = self.learned + len(learned), self.chars + len(text)
        self.out_of_order += not row["in_order"]

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all_turns.hexdigest(),
                "loss_chars": self.learned, "loss_sha256": self.all_learned.hexdigest(),
                "formatted_chars": self.chars, "n_out_of_order": self.out_of_order}


def _summarized(template: ChatTemplate) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None
        for batch in batches:
            schema = schema or pa.schema([
                batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_out_of_order", pa.int64())])
            done = []
            for row in batch.to_pylist():
                if current is None or row["position"] == 0:
                    done += [current.row()] if current else []
                    current = _Summary(row["conv_id"])
                current.add(row, template)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)
    return each


def summarize_formatted(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back, to check that nothing was lost.

    Takes what :func:`format_conversations` returns, in its order. Returns per
    conversation ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_out_of_order)``: the turns as read from the text, and
    the unescaped text under the loss mask.
    """
    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(_summarized(template), f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                                       "loss_sha256 string, formatted_chars long, n_out_of_order long")
