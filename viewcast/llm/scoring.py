"""Log-probability of documents under language models learned from the corpus.

The main model predicts each byte from the bytes before it (prediction by partial
matching). Contexts of up to ``ORDER`` bytes form a trie. A context gives its own symbols
their share of its count and the rest of the probability to an escape, in proportion
to the number of different symbols it has seen; the escape is shared out by the next
shorter context, with the symbols already offered excluded. Counts come from all training
documents. The tasks that read documents hold the contexts of at least one in ``CONTEXTS`` of all
bytes, so an order has ``CONTEXTS`` contexts at most and their trie has a fixed size bound
at every corpus size. Bytes in rarer contexts are joined with their chances under the whole
trie, which is computed in parts: one for each pair of last bytes.

The base model is a smoothed count of single words. Words that make up at least one in
``FREQUENT`` of all tokens (so at most that many words) are looked up in the task that
reads a document; the others are joined with the full table of counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm.common import id_remainder, lower_words, stored, work_dir
from viewcast.plans.common import table

ORDER = 4
CONTEXTS = 131_072
FREQUENT = 400_000
SMOOTHING = 0.1
_BITS = 6
_CHUNK = 1 << 22


def _classes() -> np.ndarray:
    """64 classes of context bytes: letters and common marks have their own, rarer bytes share one."""
    kind = np.zeros(256, np.uint32)
    kind[1:128] = 31
    kind[ord("a") : ord("z") + 1] = np.arange(1, 27)
    kind[list(b" \t\n\v\f\r")] = 27
    kind[ord("0") : ord("9") + 1] = 28
    kind[ord(".")], kind[ord(",")] = 29, 30
    kind[128:192] = 32 + np.arange(64) % 32
    return kind


CLASSES = _classes()


def _grams(data: bytes) -> np.ndarray:
    """Context classes and symbol of every byte, of texts that each end with a zero byte."""
    symbols = np.frombuffer(data, np.uint8)
    kinds = np.concatenate((np.zeros(ORDER, np.uint32), CLASSES[symbols]))
    context = np.zeros(len(symbols), np.uint32)
    since = np.arange(len(symbols)) - np.maximum.accumulate(np.concatenate(([0], np.where(symbols[:-1] == 0, np.arange(1, len(symbols)), 0)))) if len(symbols) else symbols
    for back in range(1, ORDER + 1):
        context |= np.where(since >= back, kinds[ORDER - back : len(kinds) - back], 0).astype(np.uint32) << np.uint32(_BITS * (back - 1))
    return context


def _coded(text: str | None) -> bytes:
    """A text as the model reads it: lower-case bytes and a final zero byte."""
    return (text or "").encode("utf-8", "replace").lower().replace(b"\0", b" ") + b"\0"


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams (a context and its symbol) and how often the learned texts hold them, 0 for those of other texts alone."""
    for whole in batches:
        for learned in (True, False):
            batch, part, size = whole.filter(whole.column(1) if learned else pc.invert(whole.column(1))), [], 0
            for n, text in enumerate(batch.column(0)):
                part.append(_coded(text.as_py()))
                size += len(part[-1])
                if size >= _CHUNK or n + 1 == batch.num_rows:
                    data = b"".join(part)
                    grams, times = np.unique(_grams(data).astype(np.int64) << 8 | np.frombuffer(data, np.uint8), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(times * learned, pa.int64())], names=["gram", "n"])
                    part, size = [], 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Counter(chain.from_iterable(lower_words(t.as_py()) for t in batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])


@dataclass
class ByteTrie:
    """Contexts of each order, and the log10 probability of every byte after each of them."""

    orders: np.ndarray
    contexts: np.ndarray
    scores: np.ndarray
    _rows: np.ndarray | None = None

    @classmethod
    def build(cls, orders: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray) -> ByteTrie:
        """From the counts of each symbol after each context; order 0 may be missing for an empty corpus."""
        keys = orders.astype(np.int64) << 40 | contexts
        nodes, place = np.unique(keys, return_inverse=True)
        seen = np.zeros((len(nodes) + 1, 256), np.float32)
        seen[place + 1, symbols] = counts
        chance = np.empty(seen.shape, np.float32)
        chance[0] = 1 / 256
        row_of = {int(k): n + 1 for n, k in enumerate(nodes)}
        for n, key in enumerate(nodes.tolist()):
            order, context = key >> 40, key & ((1 << 40) - 1)
            shorter = 0
            while order and not shorter:
                order -= 1
                shorter = row_of.get(order << 40 | context & ((1 << _BITS * order) - 1), 0)
            own, known = seen[n + 1], seen[n + 1] > 0
            kinds, total = known.sum(), own.sum(dtype=np.float64)
            rest = np.where(known, 0, chance[shorter])
            left = rest.sum(dtype=np.float64)
            escape = kinds / (total + kinds) if left > 0 else 0
            chance[n + 1] = own / total * (1 - escape) + (rest / left * escape if left > 0 else 0)
        return cls(np.concatenate(([0], nodes >> 40)), np.concatenate(([0], nodes & ((1 << 40) - 1))), np.log10(chance))

    def _rows_of(self, contexts: np.ndarray) -> np.ndarray:
        """Row of the longest known context of each byte."""
        if self._rows is None:
            rows = np.zeros(1 << _BITS * ORDER, np.uint32)
            for order in range(ORDER + 1):
                own = np.flatnonzero((self.orders == order) & (np.arange(len(self.orders)) > 0))
                rows.reshape(-1, 1 << _BITS * order)[:, self.contexts[own]] = own
            self._rows = rows
        return self._rows[contexts]

    def score(self, data: bytes) -> np.ndarray:
        """log10 probability of every byte of texts that each end with a zero byte."""
        return self.scores[self._rows_of(_grams(data)), np.frombuffer(data, np.uint8)]

    def total(self, data: bytes, chunk: int = _CHUNK) -> float:
        """log10 probability of one whole text, a chunk at a time; each chunk sees the bytes before it."""
        starts = ((a, min(a, ORDER)) for a in range(0, len(data), chunk))
        return sum(float(self.score(data[a - lead : a + chunk])[lead:].sum(dtype=np.float64)) for a, lead in starts)

    def parted(self, data: bytes, chunk: int = _CHUNK) -> tuple[float, np.ndarray, np.ndarray]:
        """Like ``total``, but only of bytes whose whole context is known; the grams of all others and their counts."""
        total, rare = 0.0, []
        for a in range(0, len(data), chunk):
            lead = min(a, ORDER)
            contexts, symbols = _grams(data[a - lead : a + chunk])[lead:], np.frombuffer(data[a : a + chunk], np.uint8)
            rows = self._rows_of(contexts)
            others = np.flatnonzero(self.orders[rows] < ORDER)
            scores = self.scores[rows, symbols]
            scores[others] = 0
            total += float(scores.sum(dtype=np.float64))
            rare.append(contexts[others].astype(np.int64) << 8 | symbols[others])
        return total, *np.unique(np.concatenate(rare), return_counts=True)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}


def _suffix(contexts: np.ndarray, order: int) -> np.ndarray:
    return contexts & ((1 << _BITS * order) - 1)


def _gram_keys(grams: np.ndarray) -> pa.Array:
    """Grams as binary keys that no word equals: they start with a space."""
    data = np.full((len(grams), 5), ord(" "), np.uint8)
    data[:, 1:] = grams.astype(">u4").view(np.uint8).reshape(-1, 4)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(5), len(grams), [None, pa.py_buffer(data)]).cast(pa.binary())


def count_grams(texts: DataFrame, folder: str) -> DataFrame:
    """``gram, n`` of all rows of ``text, learned``; only rows that are learned count."""
    return stored(texts.mapInArrow(_count_bytes, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), f"{folder}/grams")


def _contexts(grams: DataFrame, orders: range) -> DataFrame:
    """``k, context, symbol, n``: how often each symbol follows each context of these orders."""
    suffix = lambda order: F.struct(F.lit(order).alias("k"), F.shiftright("gram", 8).bitwiseAND(F.lit((1 << _BITS * order) - 1)).alias("context"))
    parts = grams.where("n > 0").select(F.explode(F.array(*map(suffix, orders))).alias("c"), F.col("gram").bitwiseAND(F.lit(255)).alias("symbol"), "n")
    return parts.groupBy("c.k", "c.context", "symbol").agg(F.sum("n").alias("n"))


def frequent_trie(grams: DataFrame, folder: str) -> ByteTrie:
    """The contexts of at least one in ``CONTEXTS`` of all bytes."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    parts = stored(_contexts(grams, range(ORDER + 1)), f"{folder}/contexts")
    large = parts.groupBy("k", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= total / CONTEXTS)
    kept = parts.join(large, ["k", "context"]).select("k", "context", "symbol", "n").toArrow()
    return ByteTrie.build(*[kept.column(c).to_numpy() for c in ("k", "context", "symbol", "n")])


def train_trie(texts: DataFrame, folder: str) -> ByteTrie:
    """Learns the frequent byte contexts of a single text column from all rows."""
    return frequent_trie(count_grams(texts.withColumn("learned", F.lit(True)), folder), folder)


def gram_scores(grams: DataFrame) -> DataFrame:
    """``word, chance``: the key of every gram and its log10 probability under the whole trie, however rare its context.

    Contexts that end with the same two bytes are one group: at most 4,161 of them, whatever the size of the corpus.
    """
    short = _contexts(grams, range(2)).toArrow()
    short = np.stack([short.column(c).to_numpy() for c in ("k", "context", "symbol", "n")]).astype(np.int64)

    def run(group: pa.Table) -> pa.Table:
        gram, n = (group.column(c).to_numpy() for c in ("gram", "n"))
        contexts, symbols = gram >> 8, gram & 255
        counts = [short[:, (short[0] == 0) | (short[1] == _suffix(contexts[0], 1))]]
        for order in range(2, ORDER + 1):
            found, place = np.unique(_suffix(contexts, order)[n > 0] << 8 | symbols[n > 0], return_inverse=True)
            counts.append(np.stack([np.full(len(found), order), found >> 8, found & 255, np.bincount(place, n[n > 0], len(found)).astype(np.int64)]))
        trie = ByteTrie.build(*np.concatenate(counts, axis=1))
        rows, keys = np.zeros(len(gram), np.int64), trie.orders[1:] << 40 | trie.contexts[1:]
        for order in range(ORDER + 1 if len(keys) else 0):
            wanted = order << 40 | _suffix(contexts, order)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            rows = np.where(keys[at] == wanted, at + 1, rows)
        return pa.table({"word": _gram_keys(gram), "chance": trie.scores[rows, symbols].astype(np.float64)})

    ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 2 * _BITS) - 1)).alias("ending")
    return grams.groupBy(ending).applyInArrow(run, "word binary, chance double")


def score_documents(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every row of ``docs`` by models learned from the rows where the SQL condition ``training`` holds.

    Returns ``id``, ``n_tokens`` (words between ASCII white space and one end), ``n_known``
    (tokens seen in training), ``train_tokens`` (all training tokens), ``base_score`` and
    ``score``, the log10 probabilities of the text under the word counts and the byte
    contexts. A missing text counts as empty. A-Z are lower-cased. Rows that repeat an id are
    scored each. Without training rows all tokens are unknown and all bytes equally likely.
    """
    folder = work_dir(docs.sparkSession, "scoring")
    text = F.col(text_column).cast("string").alias("text")
    texts = docs.where(training).select(text)
    counts = stored(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/words")
    ends = texts.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = words + ends
    whole = tokens + SMOOTHING * (distinct + bool(ends) + 1)
    frequent = counts.where(F.col("n") >= max(1, tokens / FREQUENT)).toArrow()
    known = dict(zip(frequent.column("word").to_pylist(), np.log10((frequent.column("n").to_numpy() + SMOOTHING) / whole).tolist()))
    end_score = float(np.log10((ends + SMOOTHING) / whole))
    grams = count_grams(docs.select(text, F.coalesce(F.expr(training), F.lit(False)).alias("learned")), folder)
    trie = frequent_trie(grams, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, rare, bytes_of = [], ([], [], []), []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                score, *others = trie.parted(_coded(text))
                bytes_of.append((np.full(len(others[0]), row), *others))
                tokens = lower_words(text)
                found = list(map(known.get, tokens))
                others = Counter(w for w, s in zip(tokens, found) if s is None)
                hits = [s for s in found if s is not None]
                rows.append((row, name, b"\0%d" % row, 0, len(tokens) + 1, len(hits) + bool(ends), sum(hits) + end_score, score))
                rare[0].extend([row] * len(others))
                rare[1].extend(others)
                rare[2].extend(others.values())
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PARTS.types)] if rows else [pa.array([], t) for t in _PARTS.types], schema=_PARTS)
            yield _to_join(pa.array(rare[0], pa.int64()), pa.array(rare[1], pa.binary()), pa.array(rare[2], pa.int64()))
            if bytes_of:
                numbers, others, times = map(np.concatenate, zip(*bytes_of))
                yield _to_join(pa.array(numbers), _gram_keys(others), pa.array(times))

    parts = docs.select(F.col(id_column).cast("long").alias("id"), text).mapInArrow(run, "row long, id long, word binary, times long, n_tokens long, n_known long, base double, score double")
    seen = F.coalesce(F.col("n"), F.lit(0))
    entries = counts.unionByName(gram_scores(grams), allowMissingColumns=True)
    parts = parts.join(entries, "word", "left").select(
        "row", "id", "n_tokens",
        F.coalesce("score", F.col("times") * F.col("chance")).alias("score"),
        F.coalesce("n_known", F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.coalesce("base", F.when(F.col("chance").isNull(), F.col("times") * F.log10((seen + SMOOTHING) / whole))).alias("base"),
    )
    total = parts.groupBy("row").agg(F.max("id").alias("id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))
    return total.select("id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


_PARTS = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("word", pa.binary()), ("times", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


def _to_join(rows: pa.Array, keys: pa.Array, times: pa.Array) -> pa.RecordBatch:
    """How often documents hold words or grams that are not looked up in the task."""
    columns = {"row": rows, "word": keys, "times": times}
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(rows), f.type)) for f in _PARTS], schema=_PARTS)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents by models learned from nine tenths of them.

    The tenth whose id has a CRC-32 divisible by 10 is held out of training.
    """
    docs = table(spark, data_dir, "documents")
    found = score_documents(docs, "crc32(coalesce(cast(doc_id as string), '')) % 10 <> 0")
    return found.select(F.col("id").alias("doc_id"), (id_remainder("id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
