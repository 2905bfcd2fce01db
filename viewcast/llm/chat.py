"""Chat training windows: conversations as marked text with a loss mask.

A window holds whole turns. Running sums of the turns' tokens decide where one ends: the next
turn opens a new window when the sum since the last start would pass the budget. Later
windows repeat the opening system turn, and up to ``HISTORY`` turns before them as far as
both take no more than a quarter of the budget and leave room for the next turn. Only assistant
texts that a window shows for the first time count towards the loss. A turn too long for the
room beside the system turn is the only new one of its window, which then passes the budget. A system turn
that fills the whole budget is not repeated.

Turns are marked as ``<|role|>text<|end|>``. Whatever looks like a control string inside a text or
role gets a backslash after its first character (one more if it has some), which reading
takes away again, so every text survives the round trip.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 2
END = "<|end|>"
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|(?P<role>.*?)\|>(?P<text>.*?)<\|end\|>", re.DOTALL)

WINDOW_SCHEMA = "conv_id long, window long, text string, loss array<struct<start: long, end: long>>, repeated int, tokens long"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _mark(role: str) -> str:
    """Opening mark of a turn; a role's own bars are written as ``\\!`` so that they cannot close it."""
    return "<|" + role.replace("\\", "\\\\").replace("|", "\\!") + "|>"


def _role(marked: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "!" else m[1], marked, flags=re.DOTALL)


class Windows:
    """Collects the turns of one conversation and hands out its windows."""

    def __init__(self, conv_id: int | None, budget: int):
        self.conv_id, self.budget, self.number = conv_id, budget, 0
        self.system: tuple | None = None
        self.before: list[tuple] = []
        self.now: list[tuple] = []
        self.sum = self.start = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[dict]:
        turn = (role, text, tokens)
        if self.now and self.sum + tokens - self.start > self.budget:
            yield self.close()
        while not self.now and self.before and self.before[-1] is not self.system and self.sum + tokens - self.start > self.budget:
            oldest = self.before.pop(int(self.before[0] is self.system))
            self.start += oldest[2]
        if not self.number and not self.now and role == "system":
            self.system = turn
        self.now.append(turn)
        self.sum += tokens

    def close(self) -> dict:
        parts, loss, at = [], [], 0
        for n, (role, text, _) in enumerate([*self.before, *self.now]):
            opening, body = _mark(role), escape(text)
            if role == "assistant" and n >= len(self.before) and body:
                loss.append({"start": at + len(opening), "end": at + len(opening) + len(body)})
            parts += [opening, body, END]
            at += len(opening) + len(body) + len(END)
        tokens = sum(t[2] for t in self.before) + sum(t[2] for t in self.now)
        window = {"conv_id": self.conv_id, "window": self.number, "text": "".join(parts), "loss": loss, "repeated": len(self.before), "tokens": tokens}
        self._repeat()
        return window

    def _repeat(self) -> None:
        """Chooses what the next window repeats; its own turns may then take what is left of the budget."""
        first = [self.system] if self.system and self.system[2] < self.budget else []
        room = self.budget // 4 - sum(t[2] for t in first)
        latest = []
        for turn in reversed(self.now[-HISTORY:]):
            if turn is self.system or turn[2] > room:
                break
            latest.insert(0, turn)
            room -= turn[2]
        self.before, self.now, self.number = first + latest, [], self.number + 1
        self.start = self.sum - sum(t[2] for t in self.before)


def format_windows(turns: DataFrame, tokenizer: str, budget: int = BUDGET) -> DataFrame:
    """Windows of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``tokenizer`` is a vocabulary file for the
    ``tokenizers`` library. Turns are taken in order of ``turn``, then role and text; repeated rows
    are turns of their own. Missing texts and roles are empty. Returns ``conv_id, window,
    text``, the spans of ``text`` under the ``loss``, how many opening turns are ``repeated``, and ``tokens``.
    A task streams through its conversations and holds one window at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        reader = Tokenizer.from_file(tokenizer)
        reader.encode_special_tokens = True
        for batch in batches:
            sizes = [len(reader.encode(escape(t), add_special_tokens=False).ids) + 4 for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], names=["conv_id", "turn", "role", "text", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: Windows | None = None
        for batch in batches:
            done = []
            for conv_id, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))):
                if open_ is None or open_.conv_id != conv_id:
                    done += [open_.close()] if open_ else []
                    open_ = Windows(conv_id, budget)
                done += open_.add(role, text, tokens)
            yield pa.RecordBatch.from_pylist(done, _WINDOWS)
        if open_ is not None:
            yield pa.RecordBatch.from_pylist([open_.close()], _WINDOWS)

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.mapInArrow(count, "conv_id long, turn long, role string, text string, tokens long")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, WINDOW_SCHEMA)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_WINDOWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", pa.list_(_SPAN)), ("repeated", pa.int32()), ("tokens", pa.int64())])


def read_turns(window: str, repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of a window's turns, without those repeated from earlier ones."""
    return [(_role(m["role"]), unescape(m["text"])) for m in _TURN.finditer(window)][repeated:]


def digest_windows(windows: DataFrame) -> DataFrame:
    """Reads windows back and sums up each conversation.

    Returns ``conv_id``, its turns and their SHA-256 (role, line feed, text, line feed each), the
    characters and SHA-256 of all text under the loss mask, and the characters of its windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list | None = None

        def result() -> dict:
            return dict(zip(_DIGESTS.names, (now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5])))

        for batch in batches:
            done = []
            for conv_id, text, loss, repeated in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "repeated"))):
                if now is None or now[0] != conv_id:
                    done += [result()] if now else []
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(text, repeated)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                now[1] += len(turns)
                now[2].update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(text)
            yield pa.RecordBatch.from_pylist(done, _DIGESTS)
        if now is not None:
            yield pa.RecordBatch.from_pylist([result()], _DIGESTS)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, DIGEST_SCHEMA)


_DIGESTS = pa.schema([(c.split()[0], pa.int64() if c.split()[1] == "long" else pa.string()) for c in DIGEST_SCHEMA.split(", ")])


def byte_vocabulary(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in a folder of tokenizer files, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
