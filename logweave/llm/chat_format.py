"""Chats as training text, with attachments as placeholders.

A turn's content is a list of typed parts.  A visitor takes them in order: text
is written with its control strings escaped, an image, audio clip or document as
a placeholder, whose reference and number of tokens (once the model has expanded
it) are recorded.  Turns are marked by control strings, which escaped text never
contains, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

# Control strings of this and other common templates; none may stand in a text unescaped.
CONTROL_STRINGS = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>"]

# Formatted characters per output row; a longer chat continues in further rows.
PART_CHARS = 1 << 20

CONTENT = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
"""Type of a turn's content: ``text`` for text parts, ``ref`` and the measures for attachments."""

_ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, escaped ones included."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


@dataclass
class TokenCosts:
    """Tokens that a model spends on attachments."""

    image_patch: int = 28
    """An image takes one token per square of this many pixels."""
    audio_per_second: float = 25.0
    document_per_page: int = 1024


@dataclass
class PartVisitor:
    """Flattens the parts of one turn; each kind of part has its method."""

    costs: TokenCosts
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        if kind not in ("text", *PLACEHOLDERS):
            raise ValueError(f"unknown kind of content: {kind}")
        getattr(self, kind)(part)

    def text(self, part: dict) -> None:
        self._write(escape(part["text"] or ""))

    def image(self, part: dict) -> None:
        patches = (math.ceil((part[side] or 0) / self.costs.image_patch) for side in ("width", "height"))
        self._attach(part, math.prod(patches))

    def audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.costs.audio_per_second))

    def document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.costs.document_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": self.length, "tokens": tokens})
        self._write(PLACEHOLDERS[part["kind"]])

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]))
_FORMATTED = ("part long, text string, loss array<struct<start:long,end:long>>, "
              "attachments array<struct<kind:string,ref:string,at:long,tokens:long>>")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "content", learn_roles: tuple[str, ...] = ("assistant",),
                 costs: TokenCosts | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """Chats as text: ``(id, part, text, loss, attachments)``, each chat's rows together and in order.

    ``turns`` has one row per turn, ``content_col`` of type :data:`CONTENT`.  ``loss``
    lists the spans of ``text`` that the model learns from, those of ``learn_roles``;
    ``attachments`` lists each attachment with the place of its placeholder.  Spans
    and places count code points.

    Turns go by number, those without one last, equal ones by role and content.  A
    null role or text counts as empty, as does null content.  Null ids form one
    chat; repeated rows are turns of their own.  A chat of more than ``part_chars``
    characters continues in further rows, cut between turns, so that a chat of any
    length is written turn by turn.
    """
    costs = costs or TokenCosts()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, number, length, pieces, loss, attachments = None, 0, 0, [], [], []

        def written() -> pa.RecordBatch:
            columns = [pa.array([chat[0]], id_type), pa.array([number]), pa.array(["".join(pieces)]),
                       pa.array([loss], _SPANS), pa.array([attachments], _ATTACHMENTS)]
            return pa.RecordBatch.from_arrays(columns, ["id", "part", "text", "loss", "attachments"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for row in batch.to_pylist():
                if pieces and (chat != (row["id"],) or length >= part_chars):
                    yield written()
                    number = number + 1 if chat == (row["id"],) else 0
                    length, pieces, loss, attachments = 0, [], [], []
                chat = (row["id"],)
                visitor = PartVisitor(costs)
                for part in row["content"] or []:
                    visitor.visit(part)
                opening = f"{TURN}{escape(row['role'] or '')}{SAYS}"
                start = length + len(opening)
                if row["role"] in learn_roles:
                    loss.append({"start": start, "end": start + visitor.length})
                attachments += [a | {"at": start + a["at"]} for a in visitor.attachments]
                pieces += [opening, *visitor.pieces, END]
                length = start + visitor.length + len(END)
        if pieces:
            yield written()

    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(content_col).cast(CONTENT).alias("content"))
    ordered = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_last(), "role", "content")
    return ordered.select("id", "role", "content").mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, {_FORMATTED}")


_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted chat; placeholders stay."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What :func:`format_chats` wrote, read back: one row per chat.

    ``turns_sha256`` digests role, line feed, text, line feed of each turn,
    ``loss_sha256`` the text that the model learns from, of ``loss_chars`` code points.
    ``formatted`` must come straight from :func:`format_chats`, whose order it relies on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = None

        def summed() -> pa.RecordBatch:
            values = [n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([chat[0]], id_type), *(pa.array([v]) for v in values)], names)

        for batch in batches:
            id_type = batch.schema.field("id").type
            for row in batch.to_pylist():
                if chat != (row["id"],):
                    if chat:
                        yield summed()
                    chat, turns, loss, n_turns, loss_chars, chars = (row["id"],), hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for role, said in read_turns(row["text"]):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in row["loss"]:
                    learnt = unescape(row["text"][span["start"] : span["end"]])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                chars += len(row["text"])
        if chat:
            yield summed()

    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(run, f"id {formatted.schema['id'].dataType.simpleString()}, n_turns long, "
                                     "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def text_content(text_col: str = "text") -> Column:
    """Content with one text part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.col(text_col).alias("text"), F.lit(None).cast("string").alias("ref"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))
