"""Counting operators: totals per key, count bands, slot counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """key, count: occurrences per key (partial counts are combined before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def count_histogram(counts: DataFrame, count_col: str = "count", bucket_size: int = 10) -> DataFrame:
    """bucket, n_keys: the number of keys whose count lies in each band of ``bucket_size``."""
    if bucket_size < 1:
        raise ValueError("bucket_size must be at least 1")
    return (counts.groupBy(F.floor(F.col(count_col) / bucket_size).cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_keys")))


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a bigint column by a positive integer."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def slot_of(micros: Column, slot_seconds: int) -> Column:
    """Index of the ``slot_seconds``-long slot holding a time given in epoch microseconds."""
    return floor_div(micros.cast("bigint"), slot_seconds * 1_000_000)


def slot_counts(df: DataFrame, key: str, micros: Column, slot_seconds: int) -> DataFrame:
    """key, slot, count: occurrences per key and tumbling slot; absent pairs mean 0."""
    return (df.groupBy(F.col(key), slot_of(micros, slot_seconds).alias("slot"))
            .agg(F.count(F.lit(1)).alias("count")))
