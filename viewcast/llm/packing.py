"""Packing documents into training windows with related neighbours.

Documents are tokenised and gathered in shards of consecutive rows. Each shard has a
BM25 inverted index over its tokens. A seed document opens a window, the index returns
the unused documents closest to it, and these fill the window greedily. A document that
does not fit is cut: its rest seeds the next window. So every window is full, and no
document is dropped or repeated. What is left at the end of a task is dealt to shorter
sequences of power-of-two lengths, which need no padding.

There is no shuffle: a task packs its own rows and holds one shard at a time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.plans.common import table

WINDOW = 4096
END_ID = 2
#: A shard closes when it holds this many tokens; also the most its index has to hold, but for one long document.
SHARD_TOKENS = 2_000_000
#: Terms of a seed that query the index, rarest and most frequent in the seed first.
QUERY_TERMS = 16
K1, B = 1.2, 0.75
_CACHED_WORDS = 1_500_000
_SPECIAL = re.compile(rb"<\|")
#: Marks that a vocabulary parts from the letters before them; an apostrophe may stay with them.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

SCHEMA = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokens(dict):
    """Token ids of words as little-endian bytes; the first ``_CACHED_WORDS`` words are encoded once.

    For vocabularies that drop white space and never join text across it, and that ignore
    case: a text's ids are then those of its words in turn. The new words of a text that are
    letters only are encoded in one call, and its ids are parted where the vocabulary marks the end of a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = None
        if suffix:
            vocabulary = self._tokenizer.get_vocab()
            self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn(self, words: set[bytes]) -> None:
        """Encodes those of some unknown words that are letters only, unless the ends of their ids cannot be told."""
        new = [w for w in {w.rstrip(_MARKS) for w in words} if w.decode().isalpha() and w not in self]
        if not new or self._ends is None or len(self) + len(new) > _CACHED_WORDS:
            return
        ids = np.array(self._tokenizer.encode_batch_fast([b" ".join(new).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
        if len(ends) == len(new):
            self.update(zip(new, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))

    def _encode(self, text: bytes) -> bytes:
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem.decode().isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self._encode(word)
        if len(self) < _CACHED_WORDS:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """All ids of a text."""
        data = (text or "").encode("utf-8", "replace")
        if _SPECIAL.search(data):
            return self._encode(data)
        words = data.lower().split()
        found = list(map(self.get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = [self[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


class Shard:
    """Token arrays of some documents and the inverted index over them."""

    def __init__(self, tokens: list[np.ndarray]):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        found = [np.unique(t[:-1], return_counts=True) for t in tokens]
        sizes = np.array([len(t) for t, _ in found])
        terms, counts = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        owner = np.repeat(np.arange(len(tokens)), sizes)
        length = np.array([len(t) for t in tokens], float)
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        spread = np.bincount(terms, minlength=1)
        rarity = np.log1p((len(tokens) - spread + 0.5) / (spread + 0.5))
        weight = rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length[owner] / length.mean()))
        self.terms, self.weight = terms, np.where(spread[terms] > 1, weight, 0)
        order = np.argsort(terms, kind="stable")
        self.owner, self.posted = owner[order], weight[order]
        self.begins = np.concatenate(([0], np.cumsum(spread)))

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a term with the seed: best first by its query terms, then by its others."""
        own = slice(self.bounds[seed], self.bounds[seed + 1])
        weight, terms = self.weight[own], self.terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weight, QUERY_TERMS)]
        for some in (terms[:QUERY_TERMS], terms[QUERY_TERMS:]):
            if len(some):
                yield from self._ranked(some)

    def _ranked(self, terms: np.ndarray) -> Iterator[int]:
        """Unused documents that hold one of the terms, best first; all but the first few are sorted only when asked for."""
        lists = [slice(self.begins[t], self.begins[t + 1]) for t in terms]
        score = np.bincount(np.concatenate([self.owner[x] for x in lists]), np.concatenate([self.posted[x] for x in lists]), len(self.free))
        score[~self.free] = 0
        few = min(8, len(score) - 1)
        best = np.argpartition(-score, few)[: few + 1]
        best = best[np.argsort(-score[best], kind="stable")]
        yield from best[score[best] > 0].tolist()
        score[best] = 0
        rest = np.flatnonzero(score > 0)
        yield from rest[np.argsort(-score[rest], kind="stable")].tolist()


class Packer:
    """Fills windows one after the other and hands out the pieces of full ones."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[tuple] = []
        self.filled = 0
        self.pieces: list[tuple] = []

    def add(self, row: tuple[object, np.ndarray], start: int, end: int | None = None) -> int:
        """Puts as much of a document (up to ``end``) as fits into the open window; returns where it was cut."""
        cut = min(len(row[1]) if end is None else end, start + self.window - self.filled)
        self.open.append((row, start, cut))
        self.filled += cut - start
        if self.filled == self.window:
            self._close()
        return cut

    def _close(self) -> None:
        offset = 0
        for (name, ids), start, end in self.open:
            self.pieces.append((name, start, end - start, zlib.crc32(ids[start:end].tobytes()), len(ids), self.sequence, offset))
            offset += end - start
        self.open, self.filled = [], 0
        self.sequence += 1

    def finish(self) -> None:
        """Deals what is left to sequences of power-of-two lengths, longest first."""
        rest, left, whole = self.open, self.filled, self.window
        self.open, self.filled = [], 0
        for row, start, end in rest:
            while start < end:
                if not self.filled:
                    self.window = 1 << (left.bit_length() - 1)
                    left -= self.window
                start = self.add(row, start, end)
        self.window = whole

    def pack(self, names: list, shard: Shard) -> None:
        """Packs a whole shard; the last window may stay open for the next one."""
        unused = 0
        while True:
            while unused < len(names) and not shard.free[unused]:
                unused += 1
            if unused == len(names):
                return
            seed, start = unused, 0
            while seed is not None:
                shard.free[seed] = False
                row = (names[seed], shard.tokens[seed])
                while start < len(row[1]):
                    start = self.add(row, start)
                seed, start = self._fill(names, shard, seed)

    def _fill(self, names: list, shard: Shard, seed: int) -> tuple[int | None, int]:
        """Adds neighbours of the seed until the window is full; returns a document that was cut and where."""
        if not self.filled:
            return None, 0
        for near in shard.neighbours(seed):
            shard.free[near] = False
            row = (names[near], shard.tokens[near])
            cut = self.add(row, 0)
            if not self.filled:
                return (near, cut) if cut < len(row[1]) else (None, 0)
        return None, 0


def pack(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Packs all documents into sequences of at most ``window`` token ids.

    ``tokenizer`` is the path of a word vocabulary for the ``tokenizers`` library, readable
    by every executor. A document's ids end with ``end_id``; a missing or empty text has that id alone.
    Returns one row per piece: ``id``, ``start`` and ``length`` in its document's ids,
    ``ids_crc32`` of its ids, the document's ``doc_tokens``, and ``sequence_id`` and ``offset``,
    its place. All sequences are full but for the last few of each task, whose lengths are powers of
    two. Rows that repeat an id are packed each. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        names, tokens, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(words.ids(text.as_py()) + end, "<u4")
                names.append(name)
                tokens.append(ids)
                size += len(ids)
                if size >= SHARD_TOKENS:
                    packer.pack(names, Shard(tokens))
                    yield from _taken(packer)
                    names, tokens, size = [], [], 0
        if names:
            packer.pack(names, Shard(tokens))
        packer.finish()
        yield from _taken(packer)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, SCHEMA)


def _taken(packer: Packer) -> Iterator[pa.RecordBatch]:
    if packer.pieces:
        columns = zip(*packer.pieces)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[x.split()[0] for x in SCHEMA.split(", ")])
        packer.pieces = []


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the lower-case word vocabulary in a folder of tokenizer files, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in windows of 4096 tokens."""
    return pack(table(spark, data_dir, "documents"), word_vocabulary()).withColumnRenamed("id", "doc_id")
