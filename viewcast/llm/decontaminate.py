"""Benchmark decontamination: find training documents that contain test items.

The test items form a BM25 inverted index. Every document is cut into overlapping
passages, and each passage is a query: block-max WAND returns all items whose score
reaches ``min_score`` of the item's score against itself. Items found this way are then
verified against the whole document: enough of the question's five-word shingles and
of the answer's words must occur in it.

The index goes to every task, so its size is bounded: items are indexed in slices of at
most ``slice_chars`` characters, and the documents are searched once per slice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.plans.common import table

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_ANSWER_OVERLAP = 0.5
MIN_SCORE = 0.7
#: Longer items are indexed in segments of this many words; a passage holds any segment whole.
SEGMENT_WORDS = 64
STRIDE = 32
SLICE_CHARS = 16_000_000
K1, B = 1.2, 0.75
#: Segments in a block of the index.
BLOCK = 32
#: Allowance for rounding when a score is held against ``MIN_SCORE``.
SLACK = 1e-9
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles_of(words: list[str]) -> set[tuple[str, ...]]:
    """Five-word shingles; a shorter text is one shingle."""
    width = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


@dataclass
class ItemIndex:
    """Inverted index of item segments; scores are fractions of a segment's score against itself.

    A segment can only reach ``MIN_SCORE`` if a passage holds one of its pivot terms: the rarest
    terms, as many as it takes that the others together stay below. So only the pivot
    terms' postings are walked. The segments found there are skipped when the largest
    weights in their block, summed over the passage's terms, stay below as well.
    """

    item_ids: list
    questions: list[set]
    answers: list[list[str]]
    owner: list[int] = field(default_factory=list)
    terms: dict[str, int] = field(default_factory=dict)
    #: Per segment: the weight of each term.
    weights: list[dict[int, float]] = field(default_factory=list)
    #: Per term: the segments it is a pivot of, and the largest weight in each block of segments.
    pivots: list[list[int]] = field(default_factory=list)
    blocks: list[dict[int, float]] = field(default_factory=list)

    @classmethod
    def build(cls, items: list[tuple]) -> ItemIndex:
        """``items``: (id, question, answer). Items without a word in the question are left out."""
        kept = [(i, words_of(q), words_of(a)) for i, q, a in items]
        kept = [x for x in kept if x[1]]
        index = cls([x[0] for x in kept], [shingles_of(x[1]) for x in kept], [x[2] for x in kept])
        segments = []
        for n, (_, words, _) in enumerate(kept):
            for part in np.array_split(np.arange(len(words)), -(-len(words) // SEGMENT_WORDS)):
                index.owner.append(n)
                segments.append(Counter(words[i] for i in part))
        spread = Counter(t for s in segments for t in s)
        index.terms = {t: n for n, t in enumerate(spread)}
        index.pivots, index.blocks = [[] for _ in spread], [{} for _ in spread]
        mean = sum(s.total() for s in segments) / max(1, len(segments))
        for n, segment in enumerate(segments):
            norm = K1 * (1 - B + B * segment.total() / mean)
            raw = {t: log(1 + (len(segments) - spread[t] + 0.5) / (spread[t] + 0.5)) * c * (K1 + 1) / (c + norm) for t, c in segment.items()}
            own, rest = sum(raw.values()), 1.0
            index.weights.append({index.terms[t]: w / own for t, w in raw.items()})
            for t in sorted(raw, key=lambda t: (spread[t], -raw[t], t)):
                if rest >= MIN_SCORE - SLACK:
                    index.pivots[index.terms[t]].append(n)
                    rest -= raw[t] / own
            for t, w in index.weights[-1].items():
                index.blocks[t][n // BLOCK] = max(w, index.blocks[t].get(n // BLOCK, 0.0))
        return index

    def search(self, query: set[int]) -> list[tuple[int, float]]:
        """All segments that score at least ``MIN_SCORE`` against a passage's terms."""
        found, bounds = [], {}
        for segment in sorted({n for t in query for n in self.pivots[t]}):
            block = segment // BLOCK
            if block not in bounds:
                bounds[block] = sum(self.blocks[t].get(block, 0.0) for t in query)
            if bounds[block] >= MIN_SCORE - SLACK:
                score = sum(w for t, w in self.weights[segment].items() if t in query)
                if score >= MIN_SCORE - SLACK:
                    found.append((segment, score))
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """Items that a document contains: number, best score, share of the question and of the answer."""
        words = words_of(text)
        terms = [self.terms.get(w, -1) for w in words]
        pivot = [n for n, t in enumerate(terms) if t >= 0 and self.pivots[t]]
        best: dict[int, float] = {}
        for start in sorted({max(0, (n // STRIDE - k) * STRIDE) for n in pivot for k in range(SEGMENT_WORDS // STRIDE + 1)}):
            for segment, score in self.search(set(terms[start : start + SEGMENT_WORDS + STRIDE]) - {-1}):
                n = self.owner[segment]
                best[n] = max(best.get(n, 0.0), score)
        if not best:
            return []
        inside, known = {min(SHINGLE_WORDS, len(words)): shingles_of(words)}, set(words)
        found = []
        for n, score in best.items():
            question = self.questions[n]
            width = len(next(iter(question)))
            if width not in inside:
                inside[width] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
            overlap = len(question & inside[width]) / len(question)
            answer = sum(w in known for w in self.answers[n]) / len(self.answers[n]) if self.answers[n] else 1.0
            if overlap >= MIN_OVERLAP and answer >= MIN_ANSWER_OVERLAP:
                found.append((n, min(score, 1.0), overlap, answer))
        return found


def contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that contain a test item, one row per document row and item.

    ``items`` has columns ``item_id, question, answer``; a missing answer needs no match,
    and items without a question are left out. Repeated items count once. Returns ``id,
    item_id, score, question_overlap, answer_overlap``. Documents without text match
    nothing; other columns of ``docs`` are ignored.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("question").cast("string"), F.col("answer").cast("string")).distinct()
    total = items.agg(F.sum(F.length("question") + F.coalesce(F.length("answer"), F.lit(0)))).first()[0] or 0
    slices = total // SLICE_CHARS + 1
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = None
    for n in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(slices)) == n)
        index = ItemIndex.build(sorted(map(tuple, part.collect()), key=str))
        hits = rows.mapInArrow(_search(index), "id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = hits if found is None else found.union(hits)
    return found


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *leak) for i, text in enumerate(batch.column(1)) for leak in index.leaks(text.as_py())]
            place, item, score, question, answer = zip(*rows) if rows else [()] * 5
            ids = [index.item_ids[n] for n in item]
            columns = [batch.column(0).take(pa.array(place, pa.int64())), pa.array(ids, pa.int64())]
            columns += [pa.array(x, pa.float64()) for x in (score, question, answer)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def items_of(benchmark: DataFrame) -> DataFrame:
    """Items of a table of plain texts: the whole text is the question, its last sentence the answer."""
    answer = F.regexp_extract("text", r"(?s)([^.!?]*[.!?]?)\s*$", 1)
    return benchmark.select("item_id", F.col("text").alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the overlap found."""
    found = contaminated(table(spark, data_dir, "documents"), items_of(table(spark, data_dir, "benchmark")))
    return found.withColumnRenamed("id", "doc_id")
