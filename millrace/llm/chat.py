"""Chat conversations as token sequences with a loss mask.

A turn becomes ``[INST]role[/INST]text</s>``, and ``<s>`` opens a conversation.  Role
and text are encoded each on its own and the marks are spliced in as reserved ids
above the vocabulary, so no text can produce a mark.  Mark strings inside a text are
escaped as well, which keeps the formatted string unambiguous; ``unescape`` is the exact
inverse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.packing import encoder

BEGIN, TURN, SAYS, END = "<s>", "[INST]", "[/INST]", "</s>"
MARKS = (BEGIN, TURN, SAYS, END)
# A mark string with any number of backslashes after its first character.
_MARK = re.compile("|".join(f"{re.escape(m[0])}\\\\*{re.escape(m[1:])}" for m in MARKS))
_ESCAPED = re.compile("|".join(f"{re.escape(m[0])}\\\\+{re.escape(m[1:])}" for m in MARKS))
COLUMNS = "conv_id {id}, position bigint, ids array<int>, loss_mask array<boolean>, formatted string"


def escape(text: str) -> str:
    """Put a backslash into each mark string, and one more where there are some already."""
    return _MARK.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class Template:
    """Encodes and reads single turns; the marks take the ids right above the vocabulary."""

    def __init__(self, tokenizer_dir: str) -> None:
        self.encoder = encoder(tokenizer_dir)
        self.first_mark = self.encoder.n_vocab
        self.mark_ids = {mark: self.first_mark + i for i, mark in enumerate(MARKS)}

    def turn(self, role: str, text: str, opens: bool, learned: bool) -> tuple[np.ndarray, np.ndarray, str]:
        """Ids, loss mask (the text's tokens if ``learned``) and formatted string of a turn."""
        parts = [BEGIN] * opens + [TURN, escape(role), SAYS, escape(text), END]
        segments = [[self.mark_ids[p]] if i != len(parts) - 4 and i != len(parts) - 2
                    else self.encoder.encode_ordinary(p) for i, p in enumerate(parts)]
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in segments])])
        steps = np.zeros(bounds[-1] + 1, np.int32)
        if learned:
            np.add.at(steps, bounds[-3:-1], [1, -1])
        return np.concatenate(segments).astype(np.int32), np.cumsum(steps)[:-1] > 0, "".join(parts)

    def read(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of an encoded turn."""
        marks = np.flatnonzero(ids >= self.first_mark)[-3:]
        return tuple(self.text(ids[a + 1:b]) for a, b in zip(marks, marks[1:], strict=False))

    def text(self, ids: np.ndarray) -> str:
        """The original text of one segment's ids."""
        return unescape(self.encoder.decode(ids.tolist()))


def format_conversations(turns: DataFrame, tokenizer_dir: str, learn_from: str = "assistant") -> DataFrame:
    """One row per turn of ``turns`` (``conv_id, turn, role, text``; other columns are left out).

    Returns ``conv_id, position`` (0, 1, ... in a conversation), ``ids, loss_mask, formatted``.  A
    conversation's sequence is its rows one after the other; they come sorted within
    the task that holds the conversation, and streaming over them needs memory for
    one turn only.  The loss mask covers the texts of role ``learn_from``.  Turns sort
    by number (null first), then role and text; repeated rows stay.  A null role or
    text is empty, and null ids form one conversation.
    """
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, last, position = Template(tokenizer_dir), (), 0
        for batch in batches:
            rows: list[list] = [[], [], [], []]
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                position = position + 1 if last == (conv,) else 0
                last = (conv,)
                made = template.turn(role, text, position == 0, role == learn_from)
                for column, value in zip(rows, (position, *made), strict=True):
                    column.append(value)
            types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, t) for v, t in zip(rows, types, strict=True))],
                names=["conv_id", "position", "ids", "loss_mask", "formatted"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(form, COLUMNS.format(id=kind))
