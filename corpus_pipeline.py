"""Preparation of a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.decontaminate import find_benchmark_items
from postflow.llm.jaccard import one_of_each_class
from postflow.llm.jobs import GOOD_SCORE
from postflow.llm.packing import pack_documents
from postflow.llm.quality import score_quality, train_quality
from postflow.llm.repeats import without_repeats
from postflow.llm.storage import row_keys, stored, tokenizer_path
from postflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, train_quality(docs, labels)).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, holds already."""
    return without_repeats(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    row_key = row_keys()[0]
    leaks = find_benchmark_items(docs.select(row_key.alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    found = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(found, row_key == found["leak"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("repeats", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
