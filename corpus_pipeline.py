"""Prepares a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes the
result of each stage as Parquet on shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm import common, decontaminate, language, packing, passages, simhash
from viewcast.plans.common import table

#: A document whose language is less likely than this is rejected.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those that look like none of the known languages.

    A table without any labelled text gives no language to know, and stays whole.
    """
    network = language.train_on(docs)
    if not network.languages:
        return docs
    name = common.free_name(docs, "found")
    found = docs.withColumn(name, language.language_of(network))
    kept = (F.col(f"{name}.language") != language.UNDETERMINED) & (F.col(f"{name}.score") >= MIN_LANGUAGE_SCORE)
    return found.where(kept).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    extra = groups.where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document holds too, and updates the text's length."""
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = decontaminate.contaminated(docs, decontaminate.items_of(table(spark, data_dir, "benchmark")))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training windows."""
    return packing.pack(docs, packing.word_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder and returns the packed pieces."""
    folder = common.work_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = common.stored(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
