"""Hard negatives: for an anchor and each of its positives, similar vectors of other labels.

Scores are inner products of whole-number vectors. A search reads one list per dimension, sorted by
that component, from the end that the anchor's sign favours. Rows met in any list are scored in full. No row not yet met can
score more than the sum of the anchor's products with the components the lists have come down to.
A search ends once this threshold lies below the ``k``-th score of every window of scores asked for.

Positives are the best rows of the anchor's label. Each positive's score sets a window for the scores
of its negatives, and a second search fills the windows of all positives of an anchor together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.llm.common import stored, work_dir
from viewcast.llm.vectors import finite, matrix, one_row_an_id, scaled, search_blocks
from viewcast.plans.common import table

#: Entries read from each list before the first test of the threshold; every further round reads twice as many.
FIRST_ENTRIES = 32
#: A window without bounds.
LEAST, MOST = -(2**63), 2**63 - 1


class SortedLists:
    """Rows with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchor: np.ndarray, fit: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and scores of the ``k`` best rows marked in ``fit`` within each window of scores (bounds included).

        Higher scores come first, ties by smaller id.
        """
        used = np.flatnonzero(anchor)
        down = anchor[used] > 0
        size, depth, step = len(self.ids), 0, FIRST_ENTRIES
        met = np.zeros(size, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            end = min(size, depth + step) if len(used) else size
            places = np.arange(depth, end)
            read = self.order[np.where(down, size - 1 - places[:, None], places[:, None]), used] if len(used) else places
            fresh = np.zeros(size, bool)
            fresh[read] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh & fit)
            rows, scores = np.concatenate((rows, new)), np.concatenate((scores, self.vectors[new] @ anchor))
            inside = [np.flatnonzero((scores >= low) & (scores <= high)) for low, high in windows]
            if met.all():
                break
            threshold = int(self.values[np.where(down, size - end, end - 1), used] @ anchor[used])
            if all(threshold < (low if len(own) < k else np.partition(scores[own], len(own) - k)[len(own) - k]) for own, (low, _) in zip(inside, windows)):
                break
            depth, step = end, 2 * step
        found = []
        for own in inside:
            own = own[np.lexsort((self.ids[rows[own]], -scores[own]))[:k]]
            found.append((rows[own], scores[own]))
        return found


def best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each window of an anchor, the ``k`` best other rows of its label, or of other labels, with scores inside.

    ``rows`` has ``id, vector`` (whole numbers) and ``label``. ``anchors`` has these and ``windows``, an array of
    ``(name, low, high)``. Returns ``anchor_id, name, rank, id, score``.
    """

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels = found["id"].to_numpy(), found["label"].to_numpy()
        lists = SortedLists(ids, matrix(found["vector"], np.int64))
        out = []
        for name, label, anchor, windows in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"], np.int64), asked["windows"].to_pylist()):
            fit = (labels == label) == same_label
            fit &= ids != name
            best = lists.best(anchor, fit, [(w["low"], w["high"]) for w in windows], k)
            out += [(name, w["name"], i, s) for w, (own, scores) in zip(windows, best) for i, s in zip(ids[own].tolist(), scores.tolist())]
        columns = zip(*out) if out else [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "name", "id", "score"), columns)})

    near = search_blocks(rows, anchors, search, "anchor_id long, name long, id long, score long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("anchor_id", "name", "rank", "id", "score")


def _hundredths(number: Column) -> Column:
    """A whole number divided by 100 and rounded down, exactly."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best rows of other labels for each anchor and positive, less similar than the positive by a margin.

    Both tables have ``id``, ``vector`` (an array of whole numbers) and ``label``; rows with a missing value among these, or an empty vector, take
    no part, and other columns are ignored. An anchor's positives are its best other rows of the same label. A negative's score lies
    between ``share`` percent of the positive's, bounds included, so a positive with a negative score has none. Higher scores
    come first, ties by smaller id. Of anchors that share an id, the one with the least vector counts. Scores must fit in 64 bits.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"), F.col("label").cast("long").alias("label"))
        known = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
        return df.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(known, F.lit(False)))

    folder = work_dir(spark, "negatives")
    rows, anchors = usable(rows), one_row_an_id(usable(anchors), "vector", "label")
    window = lambda name, low, high: F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    all_scores = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(LEAST), F.lit(MOST))))
    chosen = best_in_windows(rows, all_scores, positives, same_label=True)
    chosen = stored(chosen.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")

    low, high = (F.col("positive_score") * percent for percent in share)
    within = F.collect_list(window(F.col("positive_id"), -_hundredths(-low), _hundredths(high))).alias("windows")
    asked = anchors.join(chosen.groupBy(F.col("anchor_id").alias("id")).agg(within), "id")
    found = best_in_windows(rows, asked, negatives, same_label=False)
    found = found.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(chosen, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, by labels that are wrong for every seventh row."""
    rows = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select(F.col("vec_id").alias("id"), scaled(F.col("embedding"), 256).alias("vector"), label.alias("label"))
    return hard_negatives(rows, rows.where("id % 100 = 0"))
