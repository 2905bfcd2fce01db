"""Language identification with a byte convolutional network.

Texts are read as UTF-8 bytes in windows of fixed length. Each byte has a small learned
vector; filters of several widths slide over them, each filter keeps its largest response
in the window, and a softmax layer turns these into one probability per language. A
text's probabilities are the mean over all of its windows, weighted by their bytes.

Training runs in NumPy on the driver, on a bounded sample of labelled texts
(``rows_per_language`` of each language, two windows of each text). The trained network
is a few kilobytes and goes to every task; prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm.common import id_remainder
from viewcast.plans.common import table

WINDOW = 256
WIDTHS = (3, 4, 5)
FILTERS = 16
VECTOR = 8
ROWS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
#: Windows in one matrix product, so that its operands stay in cache.
_CHUNK = 64


@dataclass
class ByteNetwork:
    """Weights: byte vectors, filters (shorter ones padded with zero rows), their biases and the softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def _spread(self, windows: np.ndarray) -> np.ndarray:
        """The vectors under each filter position: (windows, positions, width * vector)."""
        width = max(WIDTHS)
        flat = self.vectors[windows].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, width * VECTOR, axis=1)[:, ::VECTOR]

    def _features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        under = np.ascontiguousarray(self._spread(windows))
        reply = under.reshape(-1, under.shape[2]) @ self.filters
        reply = reply.reshape(len(windows), -1, self.filters.shape[1])
        return under, reply, np.maximum(reply.max(axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities per window of bytes."""
        parts = [self._features(windows[a : a + _CHUNK])[2] for a in range(0, len(windows), _CHUNK)]
        return _softmax(np.concatenate(parts) @ self.dense + self.dense_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with zero bytes; the text and the bytes of each."""
    coded = [t.encode("utf-8", "replace") for t in texts]
    size = np.array([len(c) for c in coded])
    count = -(-size // WINDOW)
    data = b"".join(c.ljust(n * WINDOW, b"\0") for c, n in zip(coded, count.tolist()))
    owner = np.repeat(np.arange(len(texts)), count)
    first = np.repeat(np.cumsum(count) - count, count)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), owner, np.minimum(WINDOW, size[owner] - (np.arange(len(owner)) - first) * WINDOW)


def train(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 7) -> ByteNetwork:
    """Fits a network to labelled snippets with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data = np.stack([np.frombuffer(t.encode("utf-8", "replace")[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in texts])
    truth = np.array([languages.index(x) for x in labels])
    count = FILTERS * len(WIDTHS)
    shape = np.repeat(np.array(WIDTHS), FILTERS) * VECTOR
    mask = (np.arange(max(WIDTHS) * VECTOR)[:, None] < shape).astype(np.float32)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
        (rng.normal(0, 1, mask.shape) / np.sqrt(shape) * mask).astype(np.float32),
        np.zeros(count, np.float32),
        rng.normal(0, 0.1, (count, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    names = ("vectors", "filters", "bias", "dense", "dense_bias")
    first = {n: np.zeros_like(getattr(net, n)) for n in names}
    second = {n: np.zeros_like(getattr(net, n)) for n in names}
    step, columns = 0, np.arange(count)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), _CHUNK):
            rows = order[at : at + _CHUNK]
            under, reply, pooled = net._features(data[rows])
            loss = _softmax(pooled @ net.dense + net.dense_bias)
            loss[np.arange(len(rows)), truth[rows]] -= 1
            loss /= len(rows)
            back = (loss @ net.dense.T) * (pooled > 0)
            best = reply.argmax(axis=1)
            seen = under[np.arange(len(rows))[:, None], best]
            reached = data[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
            spread = (back[:, :, None] * net.filters.T[columns]).reshape(-1, VECTOR)
            grad = {
                "dense": pooled.T @ loss,
                "dense_bias": loss.sum(axis=0),
                "bias": back.sum(axis=0),
                "filters": np.einsum("nf,nfk->kf", back, seen) * mask,
                "vectors": np.stack([np.bincount(reached.ravel(), spread[:, v], 256) for v in range(VECTOR)], axis=1),
            }
            step += 1
            for n in names:
                first[n] += 0.1 * (grad[n] - first[n])
                second[n] += 0.001 * (grad[n] ** 2 - second[n])
                move = 0.005 * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - move).astype(np.float32))
    return net


def train_on(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, id_column: str = "doc_id") -> ByteNetwork:
    """Fits a network to ``docs`` (``text`` and ``lang``; rows where either is missing or the text has no letter are left out).

    Chooses about ``rows_per_language`` texts of each language by a hash of their id, the
    same for the same rows, and brings two snippets of each to the driver. When no row is
    labelled, the network knows no language.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("id", "lang"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < rows_per_language)
    place = lambda seed: F.pmod(F.hash(F.lit(seed), "id"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    snippets = chosen.select("lang", F.explode(F.array(*[F.substring("text", place(k), F.lit(WINDOW)) for k in (1, 2)])).alias("snippet"))
    rows = sorted(snippets.where(F.col("snippet").rlike(r"\p{L}")).collect())
    if not rows:
        return ByteNetwork([], *[np.empty(0, np.float32)] * 5)
    return train([r.snippet for r in rows], [r.lang for r in rows])


def language_of(network: ByteNetwork, text: str | Column = "text") -> Column:
    """Struct ``language, score`` of a text column: the likeliest language of the whole text and its probability.

    A missing text, or one without a letter, has language ``und`` and score 0; so has every text if the network knows no language.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            able = [i for i, t in enumerate(texts) if network.languages and t is not None and any(map(str.isalpha, t))]
            for part in _portions([texts.iloc[i] for i in able], able):
                windows, owner, size = windows_of([t for t, _ in part])
                summed = np.zeros((len(part), len(network.languages)))
                np.add.at(summed, owner, network.probabilities(windows) * size[:, None])
                summed /= summed.sum(axis=1, keepdims=True)
                rows = [i for _, i in part]
                names[rows] = np.array(network.languages, object)[summed.argmax(axis=1)]
                scores[rows] = summed.max(axis=1)
            yield pd.DataFrame({"language": names, "score": np.minimum(scores, 1.0)})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    column = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(predict, "language string, score double").asNondeterministic()(column.cast("string"))


def _portions(texts: list[str], rows: list[int], most: int = 1 << 21) -> Iterator[list[tuple[str, int]]]:
    """Groups of texts of about ``most`` characters, so that a batch of long texts is not spread out at once."""
    part, size = [], 0
    for text, row in zip(texts, rows):
        part.append((text, row))
        size += len(text)
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    The third whose id has CRC-32 remainder 1 modulo 3 is held out of training.
    """
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    network = train_on(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
