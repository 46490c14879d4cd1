"""Running sums, running counts and k-step lags that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task, and a window
without ``partitionBy`` sends the whole table to one task. These operators instead compute
inside blocks of the ordering (for example one minute of event time, or a range of batch
ids), so the unit of work is ``(key, block)``. A small table of per-block totals carries the
state across block boundaries.

``block`` must be a column that never decreases along ``order_cols`` within a key. Keys are held in
structs, which compare equal also where fields are null, so null keys behave as in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keyed(df: DataFrame, partition_cols, block: Column) -> DataFrame:
    """Add ``_key``, the partition columns and the block of a row."""
    return df.withColumn("_key", F.struct(F.struct(F.lit(0), *list(partition_cols or [])).alias("of"), block.alias("block")))


def _before(sizes: DataFrame, size: str) -> DataFrame:
    """_key, _off: the sum of ``size`` over the earlier blocks of the same key."""
    earlier = Window.partitionBy("_key.of").orderBy("_key.block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_key", F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("_off"))


def running_sum(df: DataFrame, partition_cols, order_cols, value: Column | str, block: Column,
                out: str) -> DataFrame:
    """Add ``out`` = cumulative sum of ``value`` over ``order_cols`` within ``partition_cols``.

    Same result as ``sum(value).over(partitionBy(P).orderBy(O).rowsBetween(unbounded, 0))``
    when ``order_cols`` is unique within a key.
    """
    base = _keyed(df, partition_cols, block).withColumn("_val", F.col(value) if isinstance(value, str) else value)
    within = Window.partitionBy("_key").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = _before(base.groupBy("_key").agg(F.sum("_val").alias("_size")), "_size")
    return (base.withColumn("_local", F.sum("_val").over(within)).join(offsets, "_key")
            .withColumn(out, F.col("_local") + F.col("_off")).drop("_key", "_val", "_local", "_off"))


def running_count(df: DataFrame, partition_cols, order_cols, block: Column, out: str) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... in ``order_cols`` order within each key (a row number)."""
    return running_sum(df, partition_cols, order_cols, F.lit(1).cast("bigint"), block, out)


def lag_k(df: DataFrame, partition_cols, order_cols, value: str, k: int, block: Column,
          out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the k-th previous row within the key, null when there is none.

    Inside a block this is an ordinary ``lag``. For the first ``k`` rows of a block the
    k-th previous row sits in an earlier block, among the last ``k`` rows of that block; those
    tails are matched by global position, so the cross-block step is an equi-join of two
    tables of at most ``k`` rows per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    within = Window.partitionBy("_key").orderBy(*order_cols)
    ranked = (_keyed(df, partition_cols, block).withColumn("_rn", F.row_number().over(within))
              .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("_key")))
              .withColumn("_local_lag", F.lag(value, k).over(within)))
    offsets = _before(ranked.groupBy("_key").agg(F.max("_cnt").alias("_size")), "_size")
    edge = (ranked.where((F.col("_rn") <= k) | (F.col("_rn") > F.col("_cnt") - k)).join(offsets, "_key")
            .withColumn("_place", F.col("_off") + F.col("_rn")))
    tails = edge.where(F.col("_rn") > F.col("_cnt") - k).select(
        F.struct("_key.of", F.col("_place").alias("at")).alias("_want"), F.col(value).alias("_prev"))
    heads = (edge.where(F.col("_rn") <= k)
             .select("_key", "_rn", F.struct("_key.of", (F.col("_place") - k).alias("at")).alias("_want"))
             .join(tails, "_want", "left").select("_key", "_rn", "_prev"))
    return (ranked.join(heads, ["_key", "_rn"], "left")
            .withColumn(out, F.when(F.col("_rn") <= k, F.col("_prev")).otherwise(F.col("_local_lag")))
            .drop("_key", "_rn", "_cnt", "_local_lag", "_prev"))
