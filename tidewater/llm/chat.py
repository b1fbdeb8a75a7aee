"""Chat conversations as training text, with the parts a model should learn marked.

A :class:`ChatTemplate` declares how each role's turn is wrapped and which roles are learned. A finite-state
machine over the roles tells whether a conversation's turns come in a valid order. Control strings that occur
inside a text are escaped, so the formatted text always reads back to the turns it was made from.

Null texts and roles count as empty. Turns with the same number follow each other by role, then by text.
Conversations in an invalid order are formatted all the same and flagged from the turn that broke it. Other
columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TurnMarks:
    """What stands before and after a turn's text, and whether the text is learned."""

    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, marks for any other role (its name stands between ``before`` and ``after_role``), and
    the roles that may follow each state. The state is the last role, or '' at the start."""

    roles: dict[str, TurnMarks] = field(default_factory=lambda: {
        "system": TurnMarks("<<SYS>>", "<</SYS>>\n"),
        "user": TurnMarks("[INST] ", " [/INST]"),
        "assistant": TurnMarks("<s> ", " </s>", learned=True),
    })
    other: TurnMarks = TurnMarks("[ROLE]", "[/TURN]")
    after_role: str = "[/ROLE]"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def control_strings(self) -> list[str]:
        marks = [m for t in [*self.roles.values(), self.other] for m in (t.before, t.after)]
        return sorted({m.strip() for m in [*marks, self.after_role]}, key=len, reverse=True)


class TurnCodec:
    """Writes turns in a template's format and reads them back."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        controls = template.control_strings()
        # A control string inside a text gets one more backslash after its first character.
        self._plain = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls))
        self._escaped = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in controls))
        named = [(role, m.before, m.after) for role, m in template.roles.items()]
        self._turns = [(role, re.compile(re.escape(before) + "(.*?)" + re.escape(after), re.S))
                       for role, before, after in named]
        self._other = re.compile(re.escape(template.other.before) + "(.*?)" + re.escape(template.after_role)
                                 + "(.*?)" + re.escape(template.other.after), re.S)

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's formatted text as (text, learned) segments; joined, they are the whole turn."""
        marks = self.template.roles.get(role)
        body = self.escape(text)
        if marks is None:
            marks = self.template.other
            return [(marks.before + self.escape(role) + self.template.after_role + body + marks.after, False)]
        if not marks.learned:
            return [(marks.before + body + marks.after, False)]
        return [(marks.before, False), (body, True), (marks.after, False)]

    def read_turn(self, formatted: str) -> tuple[str, str] | None:
        """The role and text of one whole formatted turn, or None while it is incomplete."""
        for role, pattern in self._turns:
            if m := pattern.fullmatch(formatted):
                return role, self.unescape(m[1])
        m = self._other.fullmatch(formatted)
        return (self.unescape(m[1]), self.unescape(m[2])) if m else None


SEGMENT_FIELDS = "segment long, role string, text string, learned boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per text segment of every conversation of ``turns`` (conv_id, turn, role, text), with its number in
    the conversation, its loss flag ``learned`` and whether the turns so far came ``in_order``.

    Conversations are sorted and streamed, so memory does not grow with a conversation's length; each one's
    rows follow each other in the result."""
    template = template or ChatTemplate()
    # Ids are kept as they are in Arrow, so null and very large ones pass unchanged.
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TurnCodec(template)
        current, state, in_order, number = object(), "", True, 0
        for batch in batches:
            rows = []
            convs, roles, texts = (batch.column(i).to_pylist() for i in range(3))
            for conv, role, text in zip(convs, roles, texts):
                if conv != current:
                    current, state, in_order, number = conv, "", True, 0
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                for segment, learned in codec.segments(role, text):
                    rows.append((conv, number, role, segment, learned, in_order))
                    number += 1
            if rows:
                id_arrow = batch.schema.field(0).type
                types = [id_arrow, pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]
                names = ["conv_id", "segment", "role", "text", "learned", "in_order"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    ordered = (turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return (ordered.select("conv_id", "role", "text")
            .mapInArrow(stream, f"conv_id {id_type}, {SEGMENT_FIELDS}"))


def conversation_digests(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation, read back from its formatted ``segments`` as :func:`format_conversations` leaves
    them: the number of turns, the SHA-256 of all roles and texts, the characters and SHA-256 of the learned
    text, the formatted length, and whether all turns came in order."""
    template = template or ChatTemplate()
    id_type = segments.schema["conv_id"].dataType.simpleString()
    fields = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
              "in_order boolean")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TurnCodec(template)
        nothing = object()
        current, done, id_arrow = nothing, [], None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

        def close():
            if current is not nothing:
                if pending:
                    raise ValueError(f"conversation {current} ends inside a turn")
                done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), length, valid))

        def flush():
            types = [id_arrow, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done.clear()
            return out

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for conv, text, learned, in_order in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if conv != current:
                    close()
                    current, pending, n_turns, length, loss_chars, valid = conv, "", 0, 0, 0, True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                length += len(text)
                valid = valid and in_order
                pending += text
                if learned:
                    plain = codec.unescape(text)
                    loss_chars += len(plain)
                    loss.update(plain.encode())
                elif turn := codec.read_turn(pending):
                    turns.update(f"{turn[0]}\n{turn[1]}\n".encode())
                    n_turns += 1
                    pending = ""
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    return (segments.select("conv_id", "text", "learned", "in_order")
            .mapInArrow(stream, f"conv_id {id_type}, {fields}"))
