"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(doc_id: Column, folds: int, remainder: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == remainder, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of about ``per_class`` documents of each label, at most so many ids of each.

    ``labels`` has ``doc_id`` and ``label``; null ids and labels are passed over. Documents are
    drawn by a hash of their id, so the same input gives the same sample in any partitioning.
    Returns ``label`` and ``text``.
    """
    labels = labels.select("doc_id", "label").where("doc_id is not null and label is not null")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sizes = labels.groupBy("label").agg(F.count("*").alias("n"))  # a row for each class
    chosen = (labels.join(F.broadcast(sizes), "label").withColumn("draw", drawn)
              .where(F.col("draw") * F.col("n") < 2 * per_class)
              .withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id")))
              .where(F.col("nth") <= per_class).select("doc_id", "label").distinct())
    # At most per_class ids for each label.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
