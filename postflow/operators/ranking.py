"""Top-N rankings: global, per group, latest-count, merged, and rendered as text.

Ties are broken by key so results are deterministic: count descending, then key ascending
(string keys compare by code point). Spark plans a global top-N as a per-partition bounded
heap (``TakeOrderedAndProject``), and a per-group top-N with a partial ``WindowGroupLimit``
before the shuffle, so only candidates move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_rank_size(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"ranking size must be a positive integer, got {n!r}")


def validate_rankable(df: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """Fail the job on a null key or a negative count (checked lazily, row by row)."""
    bad = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"ranked rows need a non-null {key}"))) \
           .when(F.col(count) < 0, F.raise_error(F.lit(f"ranked rows need a non-negative {count}")))
    return df.where(bad.isNull())


def top_n(df: DataFrame, key: str = "key", count: str = "count", n: int = 10,
          rank: str = "rank", validate: bool = True) -> DataFrame:
    """The ``n`` rows with the largest counts, with a 1-based ``rank``; other columns pass through."""
    check_rank_size(n)
    src = validate_rankable(df, key, count) if validate else df
    order = [F.col(count).desc(), F.col(key).asc()]
    top = src.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group_cols, key: str = "key", count: str = "count", n: int = 10,
                    rank: str = "rank") -> DataFrame:
    """A separate top-``n`` per group; rows with count 0 stay eligible."""
    check_rank_size(n)
    w = Window.partitionBy(*group_cols).orderBy(F.col(count).desc(), F.col(key).asc())
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= n))


def latest_counts(updates: DataFrame, key: str = "key", count: str = "count", order: str = "order") -> DataFrame:
    """One row per key with the count of its newest update (a newer count replaces an older one)."""
    return updates.groupBy(key).agg(F.max_by(F.col(count), F.col(order)).alias(count))


def top_n_latest(updates: DataFrame, key: str = "key", count: str = "count", order: str = "order",
                 n: int = 10) -> DataFrame:
    """Rank keys by their latest count; each key appears once."""
    return top_n(latest_counts(updates, key, count, order), key, count, n)


def merge_rankings(rankings: list[DataFrame], key: str = "key", count: str = "count", n: int = 10) -> DataFrame:
    """Merge rankings in order: a later ranking's count replaces an earlier one (never added).

    Keys whose merged count is 0 are removed before the final top-``n``.
    """
    check_rank_size(n)
    tagged = [r.select(key, count).withColumn("_input", F.lit(i)) for i, r in enumerate(rankings)]
    merged = reduce(lambda a, b: a.unionByName(b), tagged)
    latest = latest_counts(merged, key, count, "_input").where(F.col(count) > 0)
    return top_n(latest, key, count, n)


def ranking_text(ranked: DataFrame, group_col: str, key: str = "key", count: str = "count",
                 rank: str = "rank", out: str = "rankings") -> DataFrame:
    """One line per group: ``[[key|count], [key|count]]`` in rank order."""
    items = F.sort_array(F.collect_list(F.struct(F.col(rank), F.col(key).cast("string").alias("k"),
                                                 F.col(count).cast("string").alias("c"))))
    rendered = F.transform("_items", lambda it: F.concat(F.lit("["), it["k"], F.lit("|"), it["c"], F.lit("]")))
    return (ranked.groupBy(group_col).agg(items.alias("_items"))
            .select(group_col, F.concat(F.lit("["), F.array_join(rendered, ", "), F.lit("]")).alias(out)))
