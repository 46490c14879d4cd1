"""Simple request/reply jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.functions.text import append_suffix
from postflow.sources.tables import read_table


def exclaim_requests(spark: SparkSession, base_dir: str, suffix: str = "!") -> DataFrame:
    """request_id, result: each request's args with ``suffix`` appended (null stays null)."""
    r = read_table(spark, base_dir, "search_requests")
    return r.select("request_id", append_suffix("args", suffix).alias("result"))


EXCLAIM_REQUESTS_SQL = "SELECT request_id, args || '!' AS result FROM search_requests"
