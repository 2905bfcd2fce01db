"""Shared helpers: the text tokens, intermediate tables and graph components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.session import checkpoint_dir


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run's tables, on the storage all executors share.

    It lies in ``spark.checkpoint.dir``, or in the warehouse when that is unset.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once and reads it back, so that later jobs neither repeat its work nor depend on its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % divisor


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z lower-cased and all other letters kept."""
    return (text or "").encode("utf-8", "replace").lower().split()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node of every node of an undirected graph.

    ``edges`` has two columns of node ids. Rounds of large-star and small-star steps
    hang every node below the smallest neighbour it knows, until each component is one
    star. A round costs four joins or groupings over the edges and
    their number grows with the logarithm of the longest path. Nodes without an edge
    (or with an edge to themselves only) are not returned. Returns ``node, component``.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    stars, turn = stored(stars, f"{folder}/edges-0"), 0
    while not _are_stars(stars):
        turn += 1
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m")), F.struct(F.col("v").alias("u"), F.col("m")))).alias("e"))
        stars = stored(small.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct(), f"{folder}/edges-{turn}")
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(stars.select(F.col("v"), F.col("v")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs below one other node, which itself hangs below none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below")), F.struct(F.col("v").alias("node"), F.lit(0).alias("below")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.below").alias("below"), F.min("e.below").alias("least"))
    return nodes.where("below > 1 or (below = 1 and least = 0)").isEmpty()
