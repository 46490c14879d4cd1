"""Streaming jobs over the word log consumed as a replayable batched stream.

The log is cut into transactional batches (``take`` rows per partition, see ``sources.replay``). How far each
partition has been cut is stored, so a later run goes on where the last one ended and gives every row the
batch it has in the whole log. A batch waits until each partition has its rows for it: only then is it
delivered, in batch-id order, and its results are stored once. Results of batches that still wait are
added from the log itself, as far as they have come.

State is a versioned snapshot that also names the last batch it holds, so neither a repeated micro-batch
nor a batch delivered again in a later one is added twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.batches import batch_totals, bucket_deltas, bucket_totals, count_changes
from postflow.operators.counting import floor_div
from postflow.sources.replay import assign_batches
from postflow.sources.tables import read_table
from postflow.streaming.runner import StreamRun, run_available
from postflow.streaming.sinks import Versions, committed_epochs, epoch_exists, read_epochs, write_epoch

TAKE = 3
BATCH_SCHEMA = "log_partition int, log_offset bigint, word string, batch_id bigint"


class BatchedLog:
    """The batches of a growing log: those already delivered, and those that still wait."""

    def __init__(self, run: StreamRun, log: DataFrame, take: int = TAKE):
        self.spark, self.folder, self.take = run.spark, run.sub("batches"), take
        self.log = log.select("log_partition", "log_offset", "word")
        #: For each partition the last offset delivered; ``batches`` is how many batches all have.
        self.ends = Versions(run.spark, run.sub("ends"), "log_partition int, last_offset bigint, batches bigint")

    def waiting(self) -> DataFrame:
        """Rows that are not delivered yet, with their ``batch_id``.

        A partition that appears later begins with the first batch that is not delivered yet.
        """
        ends = self.ends.latest()
        begun = ends.agg(F.max("batches")).first()[0] or 0
        # One row for each partition of the log.
        ends = F.broadcast(ends.select(F.col("log_partition").alias("of"), "last_offset"))
        rest = (self.log.join(ends, F.col("log_partition") == F.col("of"), "left")
                .where("last_offset is null or log_offset > last_offset").drop("of", "last_offset"))
        return assign_batches(rest, self.take).withColumn("batch_id", (F.col("batch_id") + begun).cast("bigint"))

    def deliver(self) -> DataFrame:
        """Append the batches that have become whole to the stream of batches."""
        waiting = self.waiting()
        rows = waiting.groupBy("log_partition").agg(F.count("*").alias("n"))
        known = self.ends.latest()
        begun = known.agg(F.max("batches")).first()[0] or 0
        # Partitions without new rows have no further batch yet.
        further = rows.join(known.select("log_partition"), "log_partition", "full_outer").agg(
            F.min(floor_div(F.coalesce("n", F.lit(0)), self.take))).first()[0]
        end = begun + (further or 0)
        ready = waiting.where(F.col("batch_id") < end)
        ready.select("log_partition", "log_offset", "word", "batch_id").write.mode("append").parquet(self.folder)
        if end > begun:
            last = ready.groupBy("log_partition").agg(F.max("log_offset").alias("last_offset"))
            version = max(committed_epochs(self.spark, self.ends.root), default=-1) + 1
            self.ends.write(last.withColumn("batches", F.lit(end).cast("bigint")).coalesce(1), version)
        return self.spark.readStream.schema(BATCH_SCHEMA).parquet(self.folder)


def _last_batch(state: DataFrame) -> int:
    last = state.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def _totals_since(df: DataFrame, state: DataFrame) -> tuple[DataFrame, int, int]:
    """Totals of the batches that ``state`` lacks, and its own last batch and total."""
    newest = state.first()
    last, before = (newest["batch_id"], newest["total"]) if newest else (-1, 0)
    return batch_totals(df.where(F.col("batch_id") > last)).select("batch_id", (F.col("total") + before).alias("total")), last, before


def _total_state(spark: SparkSession, run: StreamRun) -> Versions:
    return Versions(spark, run.state, "batch_id long, total long")


def global_count_writer(spark: SparkSession, run: StreamRun) -> Callable[[DataFrame, int], None]:
    """Store batch_id, total for the batches of each micro-batch that are not stored yet."""
    state = _total_state(spark, run)

    def commit(df: DataFrame, epoch: int) -> None:
        if epoch_exists(spark, run.out, epoch):
            return
        totals, last, before = _totals_since(df, state.before(epoch))
        totals = totals.persist()
        state.write(totals.agg(F.coalesce(F.max("batch_id"), F.lit(last)).cast("bigint").alias("batch_id"),
                               F.coalesce(F.max("total"), F.lit(before)).cast("bigint").alias("total")), epoch)
        write_epoch(totals, run.out, epoch)
        totals.unpersist()

    return commit


def stream_global_count(spark: SparkSession, base_dir: str, root: str | None = None, take: int = TAKE) -> DataFrame:
    """batch_id, total: exactly-once running row total after each batch (null words count)."""
    run = StreamRun(spark, "stream_global_count", root)
    batches = BatchedLog(run, read_table(spark, base_dir, "word_log"), take)
    run_available(batches.deliver().writeStream.foreachBatch(global_count_writer(spark, run)), "stream_global_count", run.checkpoint, spark)
    waiting, _, _ = _totals_since(batches.waiting(), _total_state(spark, run).latest())
    return read_epochs(spark, run.out, "batch_id long, total long").drop("epoch").unionByName(waiting)


COUNT_CHANGE_SCHEMA = "batch_id long, word string, count long, prev_count long"


def _word_state(spark: SparkSession, run: StreamRun) -> Versions:
    return Versions(spark, run.state, "word string, count long, batch_id long")


def _changes_since(df: DataFrame, state: DataFrame) -> DataFrame:
    """Count changes of the batches that ``state`` (counts and last batch of all words) lacks."""
    fresh = count_changes(df.where(F.col("batch_id") > _last_batch(state)))
    held = state.select("word", F.col("count").alias("_held"))
    before = F.coalesce("_held", F.lit(0))
    return (fresh.join(held, "word", "left")
            .select("batch_id", "word", (F.col("count") + before).alias("count"),
                    F.coalesce(F.col("prev_count") + before, "_held").alias("prev_count")))


def count_change_writer(spark: SparkSession, run: StreamRun, publish: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Hand the count changes of each micro-batch to ``publish`` and keep the words' counts."""
    counts = _word_state(spark, run)

    def commit(df: DataFrame, epoch: int) -> None:
        if epoch_exists(spark, run.out, epoch):
            return
        state = counts.before(epoch)
        changes = _changes_since(df, state).persist()
        newest = changes.groupBy("word").agg(F.max("count").alias("count"), F.max("batch_id").alias("batch_id"))
        # Batches of null words alone change no count, but they are done as well.
        done = df.agg(F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("count"), F.max("batch_id").alias("batch_id"))
        kept = state.where("word is not null").unionByName(newest).unionByName(done)
        counts.write(kept.groupBy("word").agg(F.max("count").alias("count"), F.max("batch_id").alias("batch_id")), epoch)
        publish(changes, epoch)
        changes.unpersist()

    return commit


def stream_count_changes(spark: SparkSession, base_dir: str, root: str | None = None, take: int = TAKE) -> DataFrame:
    """batch_id, word, count, prev_count over the whole replayed stream."""
    run = StreamRun(spark, "stream_count_changes", root)
    batches = BatchedLog(run, read_table(spark, base_dir, "word_log"), take)
    commit = count_change_writer(spark, run, lambda changes, epoch: write_epoch(changes, run.out, epoch))
    run_available(batches.deliver().writeStream.foreachBatch(commit), "stream_count_changes", run.checkpoint, spark)
    waiting = _changes_since(batches.waiting(), _word_state(spark, run).latest())
    return read_epochs(spark, run.out, COUNT_CHANGE_SCHEMA).drop("epoch").unionByName(waiting)


def _band_sizes(spark: SparkSession, run: StreamRun) -> Versions:
    return Versions(spark, run.sub("sizes"), "bucket long, size long")


def _touched_bands(changes: DataFrame, sizes: DataFrame, bucket_size: int) -> DataFrame:
    """batch_id, bucket, count: sizes of the bands that each batch touches, from those before."""
    return (bucket_totals(bucket_deltas(changes, bucket_size)).join(sizes, "bucket", "left")
            .select("batch_id", "bucket", (F.col("count") + F.coalesce("size", F.lit(0))).alias("count")))


def histogram_writer(spark: SparkSession, run: StreamRun, bucket_size: int = 10) -> Callable[[DataFrame, int], None]:
    """Store batch_id, bucket, count for the bands that each batch touched, and the bands' sizes."""
    bands = _band_sizes(spark, run)

    def publish(changes: DataFrame, epoch: int) -> None:
        sizes = bands.before(epoch)
        touched = _touched_bands(changes, sizes, bucket_size).persist()
        newest = touched.groupBy("bucket").agg(F.max_by("count", "batch_id").alias("new_size"))
        bands.write(sizes.join(newest, "bucket", "full_outer").select("bucket", F.coalesce("new_size", "size").alias("size")), epoch)
        write_epoch(touched, run.out, epoch)
        touched.unpersist()

    return count_change_writer(spark, run, publish)


def stream_histogram(spark: SparkSession, base_dir: str, root: str | None = None, take: int = TAKE,
                     bucket_size: int = 10) -> DataFrame:
    """batch_id, bucket, count: sizes of the bands each batch touched, with retractions."""
    run = StreamRun(spark, "stream_histogram", root)
    batches = BatchedLog(run, read_table(spark, base_dir, "word_log"), take)
    run_available(batches.deliver().writeStream.foreachBatch(histogram_writer(spark, run, bucket_size)), "stream_histogram", run.checkpoint, spark)
    changes = _changes_since(batches.waiting(), _word_state(spark, run).latest())
    waiting = _touched_bands(changes, _band_sizes(spark, run).latest(), bucket_size)
    return read_epochs(spark, run.out, "batch_id long, bucket long, count long").drop("epoch").unionByName(waiting)


# The stream's final totals restate the batch running totals.
STREAM_GLOBAL_COUNT_SQL = """
WITH b AS (SELECT CAST((row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) - 1) // 3 AS BIGINT) AS batch_id
           FROM word_log),
c AS (SELECT batch_id, count(*) AS n FROM b GROUP BY batch_id)
SELECT batch_id, CAST(sum(n) OVER (ORDER BY batch_id) AS BIGINT) AS total FROM c"""
