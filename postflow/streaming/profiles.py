"""Streaming one-to-one join of the two profile feeds with a pending timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.streams import table_stream
from postflow.streaming.joins import event_stream, one_to_one
from postflow.streaming.runner import StreamRun


def stream_single_join(spark: SparkSession, base_dir: str, root: str | None = None, timeout_seconds: int = 30,
                       lateness_seconds: int = 172_800) -> DataFrame:
    """gender, age for every group completed within the timeout, over both feeds as streams.

    Rows wait for ``lateness_seconds``, which covers how far one feed can run ahead of the other.
    """
    run = StreamRun(spark, "stream_single_join", root)
    streams = [event_stream(table_stream(spark, base_dir, table), "user_id", "ts", F.col(value))
               for table, value in (("gender_feed", "gender"), ("age_feed", "age"))]
    pairs = one_to_one(streams, timeout_seconds, False, lateness_seconds, run, "stream_single_join")
    return pairs.select(F.col("vals")[0].alias("gender"), F.col("vals")[1].cast("int").alias("age"))
