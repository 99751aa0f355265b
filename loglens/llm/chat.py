"""Formats conversations for training as marked-up text with a loss mask, and reads them back.

A template declares the marks around a turn, the roles to learn from and which role may follow which. A
finite-state machine over the roles walks through each conversation and writes a few segments per turn.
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
class ChatTemplate:
    """Marks begin with <| as no escaped text does; follows names, for each state, the roles that may come."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )


def escape(text: str) -> str:
    """Puts one more backslash between any < and |, so that the text holds no mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


SEGMENT = "conv_id bigint, segment string, loss boolean, in_order boolean"


def _write(template: ChatTemplate):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), ""
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                conv, role, text = row["conv_id"], row["role"] or "", row["text"] or ""
                if conv != last:
                    last, state = conv, ""
                fits, state = role in template.follows.get(state, ()), role
                out.append((conv, template.before + escape(role) + template.between, False, fits))
                out.append((conv, escape(text), role in template.learned, fits))
                out.append((conv, template.after, False, fits))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.int64(), pa.string(), pa.bool_(), pa.bool_())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "segment", "loss", "in_order"])

    return write


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The text of each conversation (conv_id, turn, role, text) as segments in order, each with its loss flag.

    Segments of a conversation stand together, in order, in one partition; joined they are its text.
    in_order says whether the turn's role may follow the one before. All turns are formatted, whether in
    order or not. Null roles and texts count as empty; rows of one turn are ordered by role and text; rows
    without a conversation form one. Turns stream through a task, so a long conversation needs no more
    memory than a short one.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(_write(template), SEGMENT)


@dataclass
class _Digest:
    conv_id: int | None
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    misplaced: int = 0

    def __post_init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> tuple:
        hashes = self.turns.hexdigest(), self.loss.hexdigest()
        return self.conv_id, self.n_turns, hashes[0], self.loss_chars, hashes[1], self.formatted_chars, self.misplaced


DIGEST = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_misplaced bigint"
)


def _read(template: ChatTemplate):
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in DIGEST.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Digest | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or now.conv_id != row["conv_id"]:
                    done += [now.row()] if now else []
                    now = _Digest(row["conv_id"])
                segment = row["segment"]
                now.formatted_chars += len(segment)
                if segment.startswith(template.before):
                    now.n_turns += 1
                    now.misplaced += not row["in_order"]
                    role = segment[len(template.before) : len(segment) - len(template.between)]
                    now.turns.update(unescape(role).encode() + b"\n")
                elif segment == template.after:
                    now.turns.update(b"\n")
                else:
                    text = unescape(segment)
                    now.turns.update(text.encode())
                    if row["loss"]:
                        now.loss_chars += len(text)
                        now.loss.update(text.encode())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*done)) or [()] * 7, kinds)], names)
        if now:
            yield pa.record_batch([pa.array([x], k) for x, k in zip(now.row(), kinds)], names)

    return read


def chat_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Reads formatted conversations back: counts and SHA-256 digests of their turns and of the text to learn.

    turns_sha256 covers role, line feed, text, line feed of each turn; loss_sha256 all text under the loss
    mask; n_misplaced counts turns whose role may not follow the one before.
    """
    return segments.mapInArrow(_read(template), DIGEST)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations after formatting them and reading them back."""
    return chat_digests(format_chats(turns))
