"""Session-level helpers: lineage cuts and parallelism defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once for several consumers.

    Uses a reliable checkpoint in the session's checkpoint folder, which survives
    the loss of executors and cuts the lineage; without one it persists to memory
    and disk, which Spark recomputes from lineage if an executor is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder on shared storage and reads it back, so that nothing
    after it depends on the files ``df`` came from."""
    spark = df.sparkSession
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_partitions(spark: SparkSession) -> int:
    """Task count for per-series numerical stages: the shuffle partition setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
