"""Periods in which the newest known values of a key stay the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_periods(changes: DataFrame, key: str, time: str, values: list[str], block: Column) -> DataFrame:
    """``key``, ``valid_from``, ``valid_to`` and ``values`` for each longest period without a change.

    ``changes`` has the values that became known at a time; null says nothing new. Of several values with
    one time the greatest counts. ``valid_to`` is excluded, and null in the latest period of a key. Rows with a null key
    or time, or without any value, are passed over.

    ``block`` must never decrease with time. Rows are ordered within (key, block) only, and one row per block carries the
    values and the next change across blocks, so a key that holds much of the table is shared among tasks.
    """
    at = (changes.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.coalesce(*[F.col(v).cast("string") for v in values]).isNotNull())
          .groupBy(key, time).agg(*[F.max(v).alias(v) for v in values]).withColumn("_block", block))
    inside = Window.partitionBy(key, "_block").orderBy(time)
    blocks = Window.partitionBy(key).orderBy("_block")
    carried = (at.groupBy(key, "_block").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(time))).alias(v) for v in values])
               .select(key, "_block", *[F.last(v, True).over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_old_{v}") for v in values]))
    filled = at.join(carried, [key, "_block"]).select(
        key, time, "_block", *[f"_old_{v}" for v in values],
        *[F.coalesce(F.last(v, True).over(inside.rowsBetween(Window.unboundedPreceding, 0)), f"_old_{v}").alias(v) for v in values])
    first = F.row_number().over(inside) == 1
    before = [F.when(first, F.col(f"_old_{v}")).otherwise(F.lag(v).over(inside)).alias(f"_was_{v}") for v in values]
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"_was_{v}"))
    changed = filled.select(key, time, "_block", *values, *before).where(~same).drop(*[f"_was_{v}" for v in values])
    later = (changed.groupBy(key, "_block").agg(F.min(time).alias("_first"))
             .select(key, "_block", F.lead("_first").over(blocks).alias("_next")))
    return (changed.join(later, [key, "_block"])
            .select(key, F.col(time).alias("valid_from"), F.coalesce(F.lead(time).over(inside), "_next").alias("valid_to"), *values))
