"""One-to-one joins of feeds on a shared key, with expiry and duplicate detection.

Within a key, each input's rows are numbered by time; the i-th row of one input pairs with the
i-th row of the other. Keys compare null-safely, so null keys match each other. Groups per key
are small (a user's few profile rows), so the per-key windows stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, key: str, ts: str, value: str, out: str = "_n") -> DataFrame:
    """Number each key's rows by (ts, value) with nulls first, from 1."""
    w = Window.partitionBy(key).orderBy(F.col(ts).asc(), F.col(value).asc_nulls_first())
    return df.withColumn(out, F.row_number().over(w))


def paired(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
           ts: str = "ts", how: str = "inner") -> DataFrame:
    """Join the i-th row of each key on the left with the i-th row on the right."""
    a = number_rows(left.select(key, left_value, F.col(ts).alias("_lts")), key, "_lts", left_value)
    b = number_rows(right.select(F.col(key).alias("_rk"), right_value, F.col(ts).alias("_rts")),
                    "_rk", "_rts", right_value).withColumnRenamed("_n", "_rn")
    cond = a[key].eqNullSafe(b["_rk"]) & (a["_n"] == b["_rn"])
    return a.join(b, cond, how)


def single_join(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                out_fields: list[str], ts: str = "ts") -> DataFrame:
    """One output row per pair, with the chosen fields; an unknown field is an error."""
    known = {key, left_value, right_value}
    unknown = [f for f in out_fields if f not in known]
    if unknown:
        raise ValueError(f"unknown output fields {unknown}; available: {sorted(known)}")
    return paired(left, right, key, left_value, right_value, ts).select(*out_fields)


def join_expired(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                 left_side: str, right_side: str, timeout_seconds: int, ts: str = "ts") -> DataFrame:
    """key, side, ts of every row without a partner or whose pair is more than the timeout apart."""
    j = paired(left, right, key, left_value, right_value, ts, how="full_outer")
    gap = F.abs(F.unix_micros("_lts") - F.unix_micros("_rts"))
    late = gap > timeout_seconds * 1_000_000
    k = F.coalesce(F.col(key), F.col("_rk"))
    lrows = j.where(F.col("_n").isNotNull() & (F.col("_rn").isNull() | late)) \
             .select(k.alias(key), F.lit(left_side).alias("side"), F.col("_lts").alias(ts))
    rrows = j.where(F.col("_rn").isNotNull() & (F.col("_n").isNull() | late)) \
             .select(F.col("_rk").alias(key), F.lit(right_side).alias("side"), F.col("_rts").alias(ts))
    return lrows.unionByName(rrows)


def join_duplicates(left: DataFrame, right: DataFrame, key: str, left_side: str, right_side: str,
                    ts: str = "ts") -> DataFrame:
    """key, side, count: each key's first round in which one input delivered twice.

    All rows of a key are ordered by time (left before right on ties) and taken two at a
    time; a round is bad when both its rows come from the same input.
    """
    rows = (left.select(key, ts, F.lit(left_side).alias("side"), F.lit(0).alias("_o"))
            .unionByName(right.select(key, ts, F.lit(right_side).alias("side"), F.lit(1).alias("_o"))))
    w = Window.partitionBy(key).orderBy(ts, "_o")
    rounds = rows.withColumn("_round", F.floor((F.row_number().over(w) - 1) / 2))
    per_round = rounds.groupBy(key, "_round").agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.countDistinct("side").alias("_sides"),
                                                  F.first("side").alias("side"))
    bad = per_round.where((F.col("_rows") == 2) & (F.col("_sides") == 1))
    first = bad.groupBy(key).agg(F.min(F.struct("_round", "side", "_rows")).alias("b"))
    return first.select(key, F.col("b.side").alias("side"), F.col("b._rows").cast("bigint").alias("count"))


def natural_single_join(inputs: list[DataFrame], out_fields: list[str], ts: str = "ts") -> DataFrame:
    """One-to-one join of any number of inputs on the fields they all share.

    The key is every column common to all inputs except ``ts``; keys compare null-safely. Within
    a key, each input's rows are numbered by (ts if it has one, other fields) and the i-th rows of all inputs
    form one output row. Non-key fields must belong to one input only, and every output field
    must exist: both are errors otherwise, as is an empty key.
    """
    if len(inputs) < 2:
        raise ValueError("a join needs at least two inputs")
    common = set(inputs[0].columns)
    for df in inputs[1:]:
        common &= set(df.columns)
    keys = [c for c in inputs[0].columns if c in common and c != ts]
    if not keys:
        raise ValueError("the inputs share no field to join on")
    owners: dict[str, int] = {}
    for i, df in enumerate(inputs):
        for c in df.columns:
            if c in common or c == ts:
                continue
            if c in owners:
                raise ValueError(f"field {c!r} is in more than one input")
            owners[c] = i
    unknown = [f for f in out_fields if f not in owners and f not in keys]
    if unknown:
        raise ValueError(f"unknown output fields {unknown}")
    numbered = []
    for i, df in enumerate(inputs):
        values = [c for c in df.columns if c not in common and c != ts]
        w = Window.partitionBy(*keys).orderBy(
            *([F.col(ts).asc()] if ts in df.columns else []), *[F.col(v).asc_nulls_first() for v in values])
        renamed = df.select(*[F.col(k).alias(f"_k{j}_{i}") for j, k in enumerate(keys)], *values,
                            F.row_number().over(w).alias(f"_n{i}"))
        numbered.append(renamed)
    joined = numbered[0]
    for i, right in enumerate(numbered[1:], start=1):
        cond = F.col("_n0") == F.col(f"_n{i}")
        for j in range(len(keys)):
            cond = cond & F.col(f"_k{j}_0").eqNullSafe(F.col(f"_k{j}_{i}"))
        joined = joined.join(right, cond, "inner")
    key_cols = {k: F.col(f"_k{j}_0").alias(k) for j, k in enumerate(keys)}
    return joined.select(*[key_cols[f] if f in key_cols else F.col(f) for f in out_fields])
