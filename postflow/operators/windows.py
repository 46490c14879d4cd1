"""Sliding-window counts over tables, computed from tumbling slots.

``window(ts, length, slide)`` copies every row into each window that holds it. Here rows are
first aggregated to slots of one slide, and only the (much smaller) slot counts are spread
over the windows. Windows are ``[e - length, e)`` with ``e`` a multiple of the slide since the
epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.counting import slot_of


def slots_per_window(window_seconds: int, slide_seconds: int) -> int:
    if slide_seconds < 1 or window_seconds < slide_seconds:
        raise ValueError("need 1 <= slide <= window")
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a whole number of slides")
    return window_seconds // slide_seconds


def _window_end(slot_end: Column, slide_seconds: int) -> Column:
    return F.timestamp_seconds(slot_end * slide_seconds)


def sliding_counts(df: DataFrame, key: str, micros: Column, window_seconds: int, slide_seconds: int,
                   emit_zero_on_exit: bool = False) -> DataFrame:
    """window_end, key, count for every window and key with at least one row.

    With ``emit_zero_on_exit`` a key also gets one row with count 0 at the first window end
    after it left the window (its count fell from positive to 0).
    """
    k = slots_per_window(window_seconds, slide_seconds)
    slots = df.groupBy(F.col(key), slot_of(micros, slide_seconds).alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"))
    last = k + 1 if emit_zero_on_exit else k
    spread = slots.select(key, "_n", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("_d"),
                          "_slot")
    weighted = spread.select(key, (F.col("_slot") + F.col("_d")).alias("_end"),
                             F.when(F.col("_d") <= k, F.col("_n")).otherwise(F.lit(0)).alias("_w"))
    counts = weighted.groupBy("_end", key).agg(F.sum("_w").cast("bigint").alias("count"))
    return counts.select(_window_end(F.col("_end"), slide_seconds).alias("window_end"), key, "count",
                         F.col("_end").alias("window_end_slot"))


def distinct_sliding_counts(df: DataFrame, key: str, member: str, micros: Column, window_seconds: int,
                            slide_seconds: int) -> DataFrame:
    """window_end, key, count: distinct ``member`` values per key and sliding window.

    Members are first gathered per (key, member) with the set of slots they occur in, so each
    member is counted once per window even if it occurs in several slots of it.
    """
    k = slots_per_window(window_seconds, slide_seconds)
    per_member = (df.select(key, member, slot_of(micros, slide_seconds).alias("_slot"))
                  .groupBy(key, member).agg(F.collect_set("_slot").alias("_slots")))
    ends = F.array_distinct(F.flatten(F.transform("_slots", lambda s: F.sequence(s + 1, s + k))))
    counts = (per_member.select(key, F.explode(ends).alias("_end"))
              .groupBy("_end", key).agg(F.count(F.lit(1)).alias("count")))
    return counts.select(_window_end(F.col("_end"), slide_seconds).alias("window_end"), key, "count")
