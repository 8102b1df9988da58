"""Chat formatting with any template, and the spans of its turns.

A template is a function from turns, ``[(role, text), ...]``, to the formatted
text; nothing else is known about it.  The turns of a conversation are
rendered one more at a time, and two consecutive outputs are compared: what
the second adds is the new turn's piece.  If the second does not begin with
the first, the template rewrites history, and the turn is marked.

Each turn is rendered after all turns before it, whatever the template, so the
work grows with the square of a conversation's length.  A template can promise
with a true attribute ``context_free`` that a turn's piece depends on that turn
alone, so that pieces can be used one by one.  Every piece is held to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Output rows are handed on in batches of about so many characters.
BATCH_CHARS = 1 << 20


def escape(text: str) -> str:
    """Break up every control string of ``marked_turns``, reversibly."""
    return re.sub("#(?=#)", r"#\\", text.replace("\\", "\\\\").replace("</", "<\\/"))


def unescape(text: str) -> str:
    """Undo ``escape``: a backslash stands before a character as it is."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: Sequence[Turn]) -> str:
    """A template: ``### role:`` and a line break, the text, then ``</turn>``
    on a line of its own."""
    return "".join(f"### {_escaped_role(role)}:\n{escape(text)}\n</turn>\n" for role, text in turns)


marked_turns.context_free = True


def _escaped_role(role: str) -> str:
    return escape(role).replace(":", r"\:")


def read_marked_turn(piece: str) -> Turn:
    """The role and text of one piece that ``marked_turns`` made."""
    role = re.match(r"### ((?:[^:\\]|\\.)*):\n", piece, re.DOTALL)
    return unescape(role[1]), unescape(piece[role.end() : -len("\n</turn>\n")])


def _common(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _text_span(template: Template, before: Sequence[Turn], known: str, role: str, piece: str) -> tuple[int, int] | None:
    """Where a turn's text stands in its piece, from rendering the turn with
    an empty and with a one-letter text; None if the piece has another frame."""
    empty = template([*before, (role, "")])[len(known) :]
    letter = "a" if "a" not in empty else next(c for c in map(chr, range(0x4E00, 0x9FFF)) if c not in empty)
    start = _common(empty, template([*before, (role, letter)])[len(known) :])
    end = len(piece) - (len(empty) - start)
    framed = end >= start and piece.startswith(empty[:start]) and piece.endswith(empty[start:])
    return (start, end) if framed else None


def render_turns(
    turns: Sequence[Turn] | Iterator[Turn], template: Template, loss_roles: Sequence[str]
) -> Iterator[tuple[str | None, int | None, int | None, bool]]:
    """For each turn its piece, the span of its text if it is trained on, and
    whether rendering it changed what stood before."""
    context_free = getattr(template, "context_free", False)
    before: list[Turn] = []
    known = ""
    for role, text in turns:
        output = template([*before, (role, text)])
        rewrites = not output.startswith(known)
        piece = None if rewrites else output[len(known) :]
        span = None
        if piece is not None and role in loss_roles:
            span = _text_span(template, before, known, role, piece)
        before.append((role, text))
        if context_free and piece != template([(role, text)]):
            raise ValueError(f"the template is not context-free: it renders the first {len(before)} turns differently")
        yield (piece, *(span or (None, None)), rewrites)
        known = output


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += size(row)
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One row for each turn: ``conv_id``, ``turn_no`` (from 1), ``piece``,
    ``loss_start``, ``loss_end`` and ``rewrites``.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are not read.  The pieces of a conversation, one after the other, are its
    formatted text, and the model is trained on the characters from
    ``loss_start`` to ``loss_end`` of each piece (null: none).  Turns come in
    order of ``turn``, null first, then role and text, so ties and repeated
    rows have a fixed place.  Null roles and texts count as empty; a null
    ``conv_id`` is a conversation.  Where the template changes what it made of
    the turns before, ``rewrites`` is true and the piece is null.

    A task holds the turns of one conversation at a time.  A template that
    breaks its promise to be context-free raises an error.
    """
    own_type = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                rendered = render_turns(((r["role"], r["text"]) for r in own), template, loss_roles)
                for turn_no, row in enumerate(rendered, 1):
                    yield (conv_id, turn_no, *row)

        yield from _batched(pieces(), schema, lambda r: 50 + len(r[2] or ""))

    fields = f"conv_id {own_type}, turn_no long, piece string, loss_start long, loss_end long, rewrites boolean"
    schema = _arrow_schema(fields)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, fields)


def _arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def conversation_digests(formatted: DataFrame, read_turn: Callable[[str], Turn] = read_marked_turn) -> DataFrame:
    """One row for each conversation, read back from its formatted pieces:
    ``n_turns``, ``turns_sha256`` (of role, line break, text and line break for
    each turn), ``loss_chars`` and ``loss_sha256`` (of all text trained on) and
    ``formatted_chars``.

    ``formatted`` must come from ``format_conversations``, whose tasks hold
    whole conversations; only their order is made sure of again.
    """
    own_type = formatted.schema["conv_id"].dataType.simpleString()
    fields = (
        f"conv_id {own_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )
    schema = _arrow_schema(fields)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n = loss_chars = chars = 0
                for row in own:
                    role, text = read_turn(row["piece"])
                    turns.update(f"{role}\n{text}\n".encode())
                    if row["loss_start"] is not None:
                        trained = unescape(row["piece"][row["loss_start"] : row["loss_end"]])
                        loss.update(trained.encode())
                        loss_chars += len(trained)
                    n += 1
                    chars += len(row["piece"])
                yield conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batched(conversations(), schema, lambda _: 200)

    return formatted.sortWithinPartitions("conv_id", "turn_no").mapInArrow(digest, fields)
