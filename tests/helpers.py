"""Comparison helpers: run reference SQL in DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["tweet_log", "user_follows", "url_shares", "reach_requests", "search_requests",
          "sentences", "word_log", "gender_feed", "age_feed", "stop_words"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duck(base_dir)
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, sql: str, base_dir: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows; return the row count."""
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(base_dir, sql))
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(want.values())} expected, {sum(got.values())} got; "
                             f"missing {missing}; unexpected {extra}")
    return sum(got.values())
