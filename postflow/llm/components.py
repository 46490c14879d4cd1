"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the least node of its component.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the least node it knows. The number of edges never grows, and the rounds grow
    with the logarithm of the longest path. Each round is checkpointed. Returns ``node``, ``root``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = (edges.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct().checkpoint())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
