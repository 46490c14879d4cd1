"""Streaming word jobs over the sentence feeds.

Totals count every word however late it comes. Windowed jobs close a window once the watermark
passes it, which waits ``LATENESS`` for late rows, also for rows that come in a later run. Redelivered sentences are removed by their id.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import split_tokens, utc_micros
from postflow.operators.counting import floor_div
from postflow.operators.ranking import top_n_per_group
from postflow.operators.windows import sliding_counts, slots_per_window
from postflow.sources.streams import table_stream
from postflow.streaming.held import HeldRows, run_held
from postflow.streaming.rankings import boards_of, check_board, ranking_schema
from postflow.streaming.runner import StreamRun, run_available
from postflow.streaming.sinks import epoch_exists, read_epochs, write_epoch
from postflow.streaming.state import open_windows

LATENESS = 3600  # seconds
WEEK_START = "2026-05-04 00:00:00"


def _words(df: DataFrame) -> DataFrame:
    return df.select("sentence_id", "emitted_at",
                     F.posexplode(split_tokens("sentence", "drop_empty")).alias("pos", "word"))


def running_totals(sentences: DataFrame) -> DataFrame:
    """word, count: running totals of a sentence stream that never expire (emit in update mode)."""
    unique = sentences.select("sentence_id", "emitted_at", "sentence").dropDuplicates(["sentence_id"])
    return _words(unique).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stream_word_count(spark: SparkSession, base_dir: str, root: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """word, count: the per-word totals table after the sentence stream is consumed.

    Every micro-batch writes its changed totals as one version of an append-only totals log;
    the table is the newest version of each word.
    """
    run = StreamRun(spark, "stream_word_count", root)
    stream = table_stream(spark, base_dir, "sentences", files_per_trigger)
    writer = (running_totals(stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: write_epoch(df, run.out, epoch)))
    run_available(writer, "stream_word_count", run.checkpoint, spark)
    return current_totals(spark, run.out)


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals table: each word's count from its newest version."""
    log = read_epochs(spark, out, "word string, count long")
    return log.groupBy("word").agg(F.max_by("count", "epoch").alias("count"))


def stream_trending_words(spark: SparkSession, base_dir: str, root: str | None = None, window_seconds: int = 9,
                          slide_seconds: int = 3, n: int = 5, emit_seconds: int | None = None) -> DataFrame:
    """window_end, rank, word, count: the top ``n`` of every window.

    A window is published once, when no sentence can be late for it any more. Until then its sentences are held, and
    it is ranked as far as it has come. With ``emit_seconds`` the rankings of open windows are also
    published at that interval while the stream runs; ``boards_of`` has the newest.
    """
    check_board(n, emit_seconds)
    slots_per_window(window_seconds, slide_seconds)
    run, schema = StreamRun(spark, "stream_trending_words", root), ranking_schema("word")
    held = HeldRows(spark, run.checkpoint, "sentences", "sentence_id bigint, emitted_at timestamp, sentence string", LATENESS)
    at_us, boards = F.unix_micros("emitted_at"), boards_of(run, schema)

    def since(rows: DataFrame, passed: int) -> DataFrame:
        """Sentences, each once, of the windows that were open then."""
        return rows.where(at_us >= passed - window_seconds * 1_000_000).dropDuplicates(["sentence_id"])

    def ranked(sentences: DataFrame, after: int, until: int | None = None) -> DataFrame:
        counts = sliding_counts(_words(sentences), "word", at_us, window_seconds, slide_seconds)
        end_us = F.unix_micros("window_end")
        counts = counts.where((end_us > after) if until is None else (end_us > after) & (end_us <= until))
        return top_n_per_group(counts, ["window_end"], key="word", count="count", n=n).select("window_end", "rank", "word", "count")

    def publish(batch: DataFrame, epoch: int) -> None:
        if epoch_exists(spark, run.out, epoch):
            return
        before, now = held.advance(batch.select(F.lit(0).alias("input"), at_us.alias("at_us")), epoch)
        rows = batch.unionByName(held.rows.before(epoch))
        held.rows.write(since(rows, max(before, now)), epoch)
        write_epoch(ranked(since(rows, before), before, now), run.out, epoch)

    still_open = lambda: ranked(held.rows.latest(), held.passed())
    sentences = table_stream(spark, base_dir, "sentences").select("sentence_id", "emitted_at", "sentence")
    run_held(sentences.writeStream.foreachBatch(publish), "stream_trending_words", run.checkpoint, spark, meanwhile_seconds=emit_seconds or 1,
             meanwhile=None if emit_seconds is None else lambda: boards.write(still_open(), time.time_ns() // 1_000_000))
    return read_epochs(spark, run.out, schema).drop("epoch").unionByName(still_open())


def rolling_counts(sentences: DataFrame, window_seconds: int, slide_seconds: int, lateness: int = LATENESS) -> DataFrame:
    """window, word, count of a sentence stream, and one count of 0 after a word has left.

    Each occurrence also enters as a weight-0 copy one slide later, so the first window after a
    word leaves holds only zero weights. The watermark waits a slide longer, to cover the copies.
    """
    shifted = F.col("emitted_at") + F.make_interval(secs=F.lit(slide_seconds))
    copies = F.explode(F.array(F.struct(F.col("emitted_at").alias("ts"), F.lit(1).alias("weight")),
                               F.struct(shifted.alias("ts"), F.lit(0).alias("weight"))))
    rows = sentences.select("sentence_id", "sentence", copies.alias("c")).select("sentence_id", "sentence", "c.ts", "c.weight")
    rows = rows.withWatermark("ts", f"{lateness + slide_seconds} seconds").dropDuplicatesWithinWatermark(["sentence_id", "weight"])
    return (rows.select("ts", "weight", F.explode(split_tokens("sentence", "drop_empty")).alias("word"))
            .groupBy(F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"), "word")
            .agg(F.sum("weight").cast("bigint").alias("count")))


def stream_rolling_count(spark: SparkSession, base_dir: str, root: str | None = None,
                         window_seconds: int = 300, slide_seconds: int = 60, start: str = WEEK_START) -> DataFrame:
    """window_end, word, count, span_seconds of every window, plus a zero row after a word has left.

    A window is written once, when the watermark passes its end. Those still open are added as far as they
    have come, from the state of the stream.
    """
    slots_per_window(window_seconds, slide_seconds)
    run = StreamRun(spark, "stream_rolling_count", root)
    counts = rolling_counts(table_stream(spark, base_dir, "sentences"), window_seconds, slide_seconds)
    run_available(counts.select(F.col("window.end").alias("window_end"), "word", "count").writeStream.outputMode("append")
                  .foreachBatch(lambda df, epoch: write_epoch(df, run.out, epoch)), "stream_rolling_count", run.checkpoint, spark)
    closed = read_epochs(spark, run.out, "window_end timestamp, word string, count long").drop("epoch")
    since = floor_div(F.unix_micros("window_end") - utc_micros(start), 1_000_000)
    return closed.unionByName(open_windows(spark, run.checkpoint, "word")).withColumn(
        "span_seconds", F.least(F.lit(window_seconds).cast("bigint"), since))
