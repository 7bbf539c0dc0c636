"""Chat conversations as token ids with a loss mask, assembled token by token.

Each turn's text is encoded by itself, between two reserved ids that no text can
produce. A formatted conversation can thus be read back exactly, also where a
text quotes the template's own control strings: these get one more backslash
behind their first character, which reading takes away again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sensorframe.llm.bpe import BytePairCodec, codec
from sensorframe.llm.turns import BLOCK_TURNS, turn_blocks
from sensorframe.llm.words import release_memory

# Opening and closing control strings of each role; the last pair is for other roles, whose name comes first.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL = [*(mark for pair in MARKS.values() for mark in pair), *OTHER]
STEP_BLOCKS = 200

_tails = "|".join(regex.escape(mark[1:]) for mark in CONTROL)
_QUOTED = regex.compile(rf"([<\[])(\\*)(?={_tails})")
_ESCAPED = regex.compile(rf"([<\[])\\(\\*)(?={_tails})")


def escape(text: str) -> str:
    """``text`` without any control string: each one in it gets a backslash behind its first character."""
    return _QUOTED.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text given to :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


class ChatCodec:
    """Writes and reads turns as ids; control strings have the ids behind the vocabulary, in the order of ``CONTROL``."""

    def __init__(self, texts: BytePairCodec):
        self.texts = texts
        self.first = len(texts.pieces)
        self.marks = {mark: np.array([self.first + i], "<u4").tobytes() for i, mark in enumerate(CONTROL)}

    def segments(self, role: str | None, text: str | None) -> tuple[list[bytes], int]:
        """The packed ids of one turn - all before its text, the text, the closing mark - and their length as text."""
        safe = escape(text or "")
        body = self.texts.encode(safe)
        if role in MARKS:
            opening, closing = MARKS[role]
            return [self.marks[opening], body, self.marks[closing]], len(opening) + len(safe) + len(closing)
        name = escape(role or "")
        start = self.marks[OTHER[0]] + self.texts.encode(name) + self.marks[OTHER[1]]
        return [start, body, self.marks[OTHER[2]]], sum(map(len, (*OTHER, name, safe)))

    def assemble(self, turns: Sequence[tuple[str | None, str | None]], learned: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids of all turns, which of them count for the loss (the texts of ``learned`` roles), and their length as text."""
        made = [self.segments(role, text) for role, text in turns]
        parts = [part for own, _ in made for part in own]
        ends = np.cumsum([len(part) // 4 for part in parts], dtype=np.int64)
        asked = np.array([role in learned for role, _ in turns], dtype=bool)
        steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
        np.add.at(steps, ends[0::3][asked], 1)              # a text starts where the part before it ends
        np.add.at(steps, ends[1::3][asked], -1)
        return np.frombuffer(b"".join(parts), "<u4"), np.cumsum(steps)[:-1] > 0, sum(size for _, size in made)

    def text_of(self, ids: np.ndarray) -> str:
        return self.texts.decode(ids.astype("<u4").tobytes()).decode()

    def render(self, ids: np.ndarray) -> str:
        """The formatted text, control strings included."""
        at = np.append(np.flatnonzero(ids >= self.first), len(ids))
        out = [self.text_of(ids[:at[0]])]
        for here, after in zip(at[:-1], at[1:]):
            out += [CONTROL[ids[here] - self.first], self.text_of(ids[here + 1:after])]
        return "".join(out)

    def read(self, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """(role, text, the part of the text that counts for the loss) of every turn."""
        roles = {pair[0]: role for role, pair in MARKS.items()}
        at = np.flatnonzero(ids >= self.first).tolist()
        turn = iter(at)
        for opening in turn:
            mark = CONTROL[ids[opening] - self.first]
            role = roles.get(mark)
            if role is None:
                start = next(turn)
                role, opening = unescape(self.text_of(ids[opening + 1:start])), start
            closing = next(turn)
            body, counts = ids[opening + 1:closing], loss[opening + 1:closing]
            text = unescape(self.text_of(body))
            yield role, text, text if counts.all() and len(counts) else unescape(self.text_of(body[counts]))


def format_conversations(conversations: DataFrame, rank_file: str, learned: Sequence[str] = ("assistant",),
                         block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(conv_id, block, ids, loss, n_chars): all conversations as token ids with a loss mask.

    ``conversations`` has conv_id, turn, role and text; further columns are left
    out. Turns follow each other by ``turn``, nulls first. A conversation comes in
    blocks of ``block_turns`` turn numbers, so one of any length fits; joined by
    ``block`` (nulls first) they are the whole. ``loss`` is true for the text of
    the ``learned`` roles, without their marks. ``n_chars`` is the length of the
    formatted text. A null text or role counts as empty; rows that come twice are
    formatted twice; an empty table gives an empty result. ``rank_file`` is a path
    on the machine that starts the job.
    """
    conversations.sparkSession.sparkContext.addFile(rank_file)
    name, learned = os.path.basename(rank_file), tuple(learned)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = ChatCodec(codec(name))
        for whole in batches:
            for at in range(0, len(whole), STEP_BLOCKS):
                batch = whole.slice(at, STEP_BLOCKS)
                done = [chat.assemble([(t["role"], t["text"]) for t in turns], learned) for turns in batch["turns"].to_pylist()]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in done)]), pa.int32())
                ids = np.concatenate([ids for ids, _, _ in done]).astype(np.int32)
                loss = np.concatenate([mask for _, mask, _ in done])
                yield pa.record_batch({
                    "conv_id": batch["conv_id"], "block": batch["block"],
                    "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    "loss": pa.ListArray.from_arrays(offsets, pa.array(loss)),
                    "n_chars": pa.array([size for *_, size in done], pa.int64())})
        chat.texts.clear()
        release_memory()

    blocks = turn_blocks(conversations, block_turns=block_turns)
    return blocks.mapInArrow(write, f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block long, "
                                    "ids array<int>, loss array<boolean>, n_chars long")
