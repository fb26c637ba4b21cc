r"""Conversations as one marked-up text each, with a mask for the text to learn from.

A turn is written as ``### role: text </turn>`` on lines of its own.  Texts may
hold anything, marks included, so every turn is read back by the same parser
that reads whole conversations.  If the turn that comes back differs from the
turn that went in, its conflicting parts are escaped and it is read again, until
both are the same: a mark inside a text gets a backslash in front, and a role that
is no plain word is written as a JSON string.  Most texts stay as they are.

A conversation's formatted text is the concatenation of its turns' texts in
order.  It is kept as one row a turn, so a conversation of any length fits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import in_chunks

#: Characters of text in one batch of results.
CHUNK = 4 << 20

END = " </turn>\n"
_MARK = r"(?:(?<!#)###|</turn>)"
_MARKS = re.compile(_MARK)
_ESCAPED = re.compile(r"\\(?=" + _MARK + ")")
_FREE_MARK = re.compile(r"(?<![\\#])###|(?<!\\)</turn>")
_HEAD = re.compile(r'### (?:([\w-]+)|("(?:[^"\\]|\\.)*+")): ')


class NotFormatted(ValueError):
    """A text that no conversation is formatted as."""


def read_turn(text: str, at: int = 0) -> tuple[str, str, int, int, int]:
    """The turn that starts at ``at``: its role and text, where its text stands, and where the turn ends."""
    head = _HEAD.match(text, at)
    if head is None:
        raise NotFormatted("no turn starts here")
    start = head.end()
    mark = _FREE_MARK.search(text, start)
    stop = mark.start() - 1 if mark else -1
    if stop < start or not text.startswith(END, stop):
        raise NotFormatted("a turn does not end")
    try:
        role = head[1] or json.loads(head[2])
    except json.JSONDecodeError as err:
        raise NotFormatted("a turn has no readable role") from err
    return role, _ESCAPED.sub("", text[start:stop]), start, stop, stop + len(END)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as text that reads back as the same turn, and where the turn's own text stands in it."""
    escaped = _MARKS.sub(lambda mark: "\\" + mark[0], text)
    for shown_role, shown_text in ((role, text), (role, escaped), (json.dumps(role), text), (json.dumps(role), escaped)):
        written = f"### {shown_role}: {shown_text}{END}"
        try:
            *turn, start, stop, end = read_turn(written)
        except NotFormatted:
            continue
        if turn == [role, text] and end == len(written):
            return written, start, stop
    raise AssertionError("an escaped turn did not read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end`` of every row of ``conversations``.

    ``formatted`` is the turn's part of the conversation.  The characters from
    ``loss_start`` to before ``loss_end`` are the ones to learn from: an
    assistant's text, and none of any other role.  A null text or role counts as empty;
    repeated rows stay repeated; other columns are left out.
    """
    kinds = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    names = ["conv_id", "turn", "formatted", "loss_start", "loss_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = ([v or "" for v in batch.column(c).to_pylist()] for c in ("role", "text"))
            for a, b in in_chunks([len(t) for t in texts], CHUNK):
                formatted, starts, stops = zip(*map(write_turn, roles[a:b], texts[a:b]), strict=True)
                stops = [stop if role == "assistant" else start for role, start, stop in zip(roles[a:b], starts, stops, strict=True)]
                keys = [batch.column(c)[a:b] for c in ("conv_id", "turn")]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(formatted, pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], names
                )

    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long"
    )


class Digest:
    """What has been read of one conversation so far."""

    def __init__(self) -> None:
        self.turns, self.loss = sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        at = 0
        while at < len(formatted):
            role, text, _, _, at = read_turn(formatted, at)
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learnt = _ESCAPED.sub("", formatted[loss_start:loss_end])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted turns read back as.

    ``n_turns``; ``turns_sha256`` over role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` of the text to learn from, without escapes;
    and ``formatted_chars``.  Turns count in the order of ``turn``, null first,
    then of their formatted text; rows without ``conv_id`` make one conversation.

    A digest takes its text in order, so one conversation's turns pass through
    one task, sorted beforehand and one at a time: a task holds a batch of turns
    and the digests of one conversation, however long it is.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []

        def done(n: int) -> pa.RecordBatch:
            columns = zip(*(d.row() for d in digests[:n]), strict=True)
            out = pa.RecordBatch.from_arrays([pa.array(ids[:n], id_type), *map(pa.array, columns)], names)
            del ids[:n], digests[:n]
            return out

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for row_id, *part in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if not ids or ids[-1] != row_id:
                    ids.append(row_id)
                    digests.append(Digest())
                digests[-1].add(*part)
            # The last conversation may go on in the next batch.
            if len(ids) > 1:
                yield done(len(ids) - 1)
        if ids:
            yield done(1)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
