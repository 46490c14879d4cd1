"""Sentence feeds: one copy per sentence id, and words with their positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import split_tokens


def distinct_sentences(sentences: DataFrame) -> DataFrame:
    """One row per sentence_id (redelivered rows are identical copies)."""
    return sentences.dropDuplicates(["sentence_id"])


def sentence_words(sentences: DataFrame, mode: str = "drop_empty", keep=("sentence_id", "source", "emitted_at"),
                   dedupe: bool = True) -> DataFrame:
    """One row per word: the kept columns, ``pos`` (0-based among kept pieces) and ``word``.

    Null sentences give no words; case and every character other than the separator are kept.
    """
    src = distinct_sentences(sentences) if dedupe else sentences
    src = src.where(F.col("sentence").isNotNull())
    return src.select(*keep, F.posexplode(split_tokens("sentence", mode)).alias("pos", "word")) \
              .withColumn("pos", F.col("pos").cast("int"))
