"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of the 64-bit shingle hashes: set if more than
half of the document's shingles have it set. Two fingerprints link when they differ
in at most ``max_bits`` bits, so at least ``8 - max_bits`` of their 8 bytes agree.
The inverted index therefore posts every distinct fingerprint under combinations of
byte positions: of any ``8 - max_bits`` positions, half lie in the first or in the last
four bytes, so all combinations of that many positions within each half find every
link. Candidates of a posting list are tallied by the bytes they share, and those that
reach the guaranteed minimum are verified bit by bit.

Exact copies share a fingerprint and enter the index once. A long posting list is dealt
in blocks to several tasks, and a task returns a spanning forest of the links it
finds, never all pairs, so a group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm.common import connected_components, lower_words, stored, work_dir
from viewcast.plans.common import table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Postings in one block of a long list; a task compares two blocks at most.
BLOCK = 4096
#: Shingles hashed between two tallies, to bound memory on very long texts.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, unsigned.

    A text with fewer words than a shingle is one shingle; without any word it is 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def position_masks(max_bits: int) -> list[int]:
    """Byte masks of the index: combinations of positions of which every linked pair shares one."""
    size = -(-(8 - max_bits) // 2)
    return [sum(0xFF << (8 * p) for p in chosen) for half in (range(4), range(4, 8)) for chosen in combinations(half, size)]


def _linked(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints link: tally of shared bytes first, then the bits."""
    apart = one ^ other
    low = np.uint64(0x0101010101010101)
    folded = apart | (apart >> np.uint64(4))
    folded |= folded >> np.uint64(2)
    folded |= folded >> np.uint64(1)
    shared = 8 - np.bitwise_count(folded & low)
    return (shared >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)


def forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all links of ``values`` do, fewer than there are values."""
    left, right = [], []
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = _linked(rest, node, max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), node))
                right.append(found)
                queue.extend(found)
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def _links(max_bits: int):
    """Reads postings sorted by list and block pair, and returns each list's links."""

    def of_lists(lists: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.flatnonzero(np.concatenate(([True], lists[1:] != lists[:-1], [True])))
        length = np.diff(bounds)
        pairs = [(values[:0], values[:0])]
        starts = bounds[:-1][length == 2]
        near = _linked(values[starts], values[starts + 1], max_bits)
        pairs.append((values[starts[near]], values[starts[near] + 1]))
        pairs += [forest(values[a : a + n], max_bits) for a, n in zip(bounds[:-1], length) if n > 2]
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            lists = np.concatenate((lists, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy().view(np.uint64)))
            if not len(lists) or lists[0] == lists[-1]:
                continue
            cut = int(np.flatnonzero(lists != lists[-1])[-1]) + 1
            yield _pairs(of_lists(lists[:cut], values[:cut]))
            lists, values = lists[cut:], values[cut:]
        if len(lists):
            yield _pairs(of_lists(lists, values))

    def _pairs(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])

    return run


def links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other, directly or through others."""
    masks = position_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    postings = distinct.select("fingerprint", F.explode(keys).alias("list"))
    sizes = postings.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    parts = postings.join(sizes, "list").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    parts = parts.withColumn("own", F.pmod(F.xxhash64(F.lit("block"), "fingerprint"), F.col("blocks")).cast("int"))
    cells = parts.select("fingerprint", "list", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = cells.select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint")
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(_links(max_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Groups of documents whose fingerprints link, directly or through others.

    Returns ``id, fingerprint, component_id`` for every row of ``docs``, where
    ``component_id`` is the smallest id of the group, the row's own for a document alone.
    Missing and empty texts have fingerprint 0 and link with each other. Rows that repeat
    an id each return a row. A group whose ids are all missing has no component id. Other
    columns of ``docs`` are ignored.
    """
    folder = work_dir(docs.sparkSession, "simhash")
    rows = stored(fingerprints(docs, id_column, text_column, shingle_words), f"{folder}/fingerprints")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{folder}/distinct")
    groups = connected_components(links(firsts, max_bits), folder).withColumnRenamed("node", "fingerprint")
    members = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
