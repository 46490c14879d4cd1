"""Fixed-size frequency sketches built as distributed aggregates.

A count-min sketch is a ``depth x width`` table of counters. Every input row adds 1 to one
counter per sketch row; a key's estimate is the smallest of its counters, which is never below
the true count and exceeds it by more than ``e/width * N`` with probability at most
``exp(-depth)``. The sketch is a DataFrame of at most ``depth * width`` cells, a size fixed in
advance, so broadcasting it is safe at any input volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) for an overcount of at most ``eps * N`` with probability ``1 - delta``."""
    width = 1 << max(1, math.ceil(math.log2(math.e / eps)))
    depth = max(1, math.ceil(math.log(1 / delta)))
    return depth, width


def _cells(df: DataFrame, col: str, depth: int, width: int) -> DataFrame:
    rows = df.select(F.col(col).alias("_item"), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.withColumn("cell", F.pmod(F.xxhash64(F.col("_item"), F.col("row")), F.lit(width)).cast("int"))


def count_min_sketch(df: DataFrame, col: str, depth: int = 5, width: int = 8192) -> DataFrame:
    """row, cell, count: the non-empty counters of a count-min sketch over ``col``.

    Partial aggregation runs before the shuffle, so each task sends at most
    ``depth * width`` counters.
    """
    return _cells(df.where(F.col(col).isNotNull()), col, depth, width).groupBy("row", "cell").agg(
        F.count(F.lit(1)).alias("count"))


def estimate_counts(keys: DataFrame, sketch: DataFrame, col: str, depth: int = 5, width: int = 8192,
                    out: str = "count_estimate") -> DataFrame:
    """col, estimate for each distinct key: the minimum of its counters (0 for empty cells)."""
    probes = _cells(keys.select(col).distinct(), col, depth, width)
    joined = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return joined.groupBy(F.col("_item").alias(col)).agg(
        F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias(out))
