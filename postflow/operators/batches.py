"""Per-batch counts of a replayed log: batch totals, running counts per key and count bands.

Every running quantity is a blocked prefix sum over ``batch_id`` (see ``prefix``), so neither
a global total nor a key present in every batch funnels the work into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.counting import floor_div
from postflow.operators.prefix import running_sum


def _block(batch_col: str, batches_per_block: int):
    return floor_div(F.col(batch_col), batches_per_block)


def batch_totals(batched: DataFrame, batches_per_block: int = 4096) -> DataFrame:
    """batch_id, count, total: rows per batch and the running total up to each batch."""
    counts = batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("count"))
    return running_sum(counts, [], ["batch_id"], "count", _block("batch_id", batches_per_block), "total") \
        .select("batch_id", "count", F.col("total").cast("bigint"))


def count_changes(batched: DataFrame, key: str = "word", batches_per_block: int = 1024) -> DataFrame:
    """batch_id, key, count, prev_count for every key occurring in a batch.

    ``count`` is the key's occurrences in all batches up to this one; ``prev_count`` the value
    after the previous batch, null the first time.
    """
    per_batch = (batched.where(F.col(key).isNotNull())
                 .groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("_n")))
    running = running_sum(per_batch, [key], ["batch_id"], "_n", _block("batch_id", batches_per_block), "count")
    prev = F.col("count") - F.col("_n")
    return running.select("batch_id", key, F.col("count").cast("bigint"),
                          F.when(prev > 0, prev).cast("bigint").alias("prev_count"))


def bucket_deltas(changes: DataFrame, bucket_size: int = 10) -> DataFrame:
    """batch_id, bucket, delta: net change in the number of keys per count band.

    A new key adds 1 to its band; a key that changed band adds 1 to the new and -1 to the old.
    Bands that received any change appear, even with a net delta of 0.
    """
    new_b = floor_div(F.col("count"), bucket_size)
    old_b = floor_div(F.col("prev_count"), bucket_size)
    moves = F.when(F.col("prev_count").isNull(),
                   F.array(F.struct(new_b.alias("bucket"), F.lit(1).alias("delta")))) \
             .when(new_b != old_b,
                   F.array(F.struct(new_b.alias("bucket"), F.lit(1).alias("delta")),
                           F.struct(old_b.alias("bucket"), F.lit(-1).alias("delta"))))
    exploded = changes.select("batch_id", F.explode(moves).alias("m"))
    return (exploded.groupBy("batch_id", F.col("m.bucket").alias("bucket"))
            .agg(F.sum("m.delta").cast("bigint").alias("delta")))


def bucket_totals(deltas: DataFrame, batches_per_block: int = 4096) -> DataFrame:
    """batch_id, bucket, count: the size of every touched band after the batch (0 allowed)."""
    running = running_sum(deltas, ["bucket"], ["batch_id"], "delta",
                          _block("batch_id", batches_per_block), "count")
    return running.select("batch_id", "bucket", F.col("count").cast("bigint"))
