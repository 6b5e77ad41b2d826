"""Formatting conversations as budgeted, turn-aligned training windows.

Running sums of turn sizes decide where a conversation is cut: a window takes
turns until the next one would pass the token budget.  Later windows repeat the
system turn and the last turns before the cut, as far as a history budget
allows, so that replies keep their context.  The loss mask covers each assistant
text once: repeated turns are context only.

Turns are written as ``<turn>role</role>text</turn>`` and a line break.  Inside
texts and roles, backslashes are doubled and a backslash breaks up those markers,
so whatever a text says, it reads back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.subwords import encode, read_ranks

_MARKER = re.compile(r"<(?=/?(?:turn|role)>)")
_TURN = re.compile(r"<turn>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
WINDOWS = ("conv_id long, window long, text string, loss array<struct<start:long,stop:long>>, "
           "repeated long, tokens long")


def escape(text: str) -> str:
    return _MARKER.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(window: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(window)]


class _Conversation:
    """Turns of one conversation, given in order; holds one window and its context."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: list[tuple[str, str, int]] = []
        self.context: list[tuple[str, str, int]] = []
        self.new: list[tuple[str, str, int]] = []
        self.total = self.begin = self.window = 0  # running sums of tokens

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        """Take a turn; give the window that it no longer fits into, if any."""
        held = sum(t[2] for t in self.system + self.context)
        if self.new and held + self.total + tokens - self.begin > self.budget:
            yield self.row()
            self._cut(tokens)
        self.new.append((role, text, tokens))
        self.total += tokens

    def _cut(self, next_tokens: int) -> None:
        if not self.window and self.new[0][0] == "system":
            self.system = self.new[:1]
        room = min(self.history, self.budget - next_tokens - sum(t[2] for t in self.system))
        self.window, self.begin, kept = self.window + 1, self.total, []
        for turn in reversed((self.context + self.new)[len(self.system) if self.window == 1 else 0:]):
            room -= turn[2]
            if room < 0:
                break
            kept.append(turn)
        self.context, self.new = kept[::-1], []

    def row(self) -> tuple:
        text, loss, at = [], [], 0
        before = self.system * (self.window > 0) + self.context
        for i, (role, body, _) in enumerate(before + self.new):
            head, body = f"<turn>{escape(role)}</role>", escape(body)
            if role == "assistant" and i >= len(before):
                loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
            text.append(f"{head}{body}</turn>\n")
            at += len(text[-1])
        return (self.conv_id, self.window, "".join(text), loss, len(before),
                sum(t[2] for t in before + self.new))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation in one task and in order, streamed rather than gathered."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, *, budget: int = 1024, history: int = 256,
                         ranks: str | None = None) -> DataFrame:
    """Windows of all conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id, window, text, loss, repeated, tokens``: ``loss`` holds the
    character spans to train on, ``repeated`` the number of turns at the start
    that only give context.  A turn larger than ``budget`` has a window for
    itself.  Null roles and texts are empty; turns with equal numbers are ordered
    by role and text, and repeated rows stay.  Rows without a ``conv_id`` form one
    conversation.  Tasks hold one window at a time, however long a conversation is.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, open_one = lambda text: len(encode(vocabulary.value, text)), None
        names = [part.split()[0] for part in WINDOWS.split(", ")]
        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame.conv_id.array, frame.role, frame.text):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if open_one is None or open_one.conv_id != conv_id:
                    rows += [open_one.row()] if open_one else []
                    open_one = _Conversation(conv_id, budget, history)
                rows += open_one.add(role, text, size(role) + size(text) + 4)
            yield pd.DataFrame(rows, columns=names)
        if open_one:
            yield pd.DataFrame([open_one.row()], columns=names)

    clean = turns.select(F.col("conv_id").cast("long"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return _in_order(clean, "turn", "role", "text").drop("turn").mapInPandas(windows, WINDOWS)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, n_windows long")


def read_back(windows: DataFrame) -> DataFrame:
    """What each conversation's windows say, as counts and SHA-256 digests.

    Turns that a window repeats are skipped, so the digests are those of the
    conversation itself: role, line break, text and line break of each turn, and
    the texts under the loss mask.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        state, said, loss = None, None, None

        def ended() -> list:
            return [state[0], state[1], said.hexdigest(), state[2], loss.hexdigest(), *state[3:]]

        for frame in frames:
            rows = []
            for w in frame.itertuples(index=False):
                conv_id = None if pd.isna(w.conv_id) else int(w.conv_id)
                if state is None or state[0] != conv_id:
                    rows += [ended()] if state else []
                    state, said, loss = [conv_id, 0, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, text in read_turns(w.text)[int(w.repeated):]:
                    state[1] += 1
                    said.update(f"{role}\n{text}\n".encode())
                for span in w.loss:
                    text = unescape(w.text[span["start"]:span["stop"]])
                    state[2] += len(text)
                    loss.update(text.encode())
                state[3] += len(w.text)
                state[4] += 1
            yield pd.DataFrame(rows, columns=names)
        if state:
            yield pd.DataFrame([ended()], columns=names)

    return _in_order(windows, "window").mapInPandas(digest, DIGESTS)
