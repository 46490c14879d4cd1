"""Influence of accounts: each passes its score on to the accounts that it follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import dealt_once


def influence_scores(follows: DataFrame, damping: float = 0.85, error: float = 2e-4, max_steps: int = 200) -> DataFrame:
    """account, score: the stationary scores of ``follows`` (``account``, ``follower``), which add up to 1.

    An account hands ``damping`` of its score to those it follows, in equal parts, or to everyone if it follows nobody;
    the rest goes to everyone. Steps are repeated until the relative change of every score, summed over all later steps
    at the rate ``damping``, stays below ``error``. Repeated follows count once. A row with one null name only adds
    the other account.

    Links stay where their follower's score is, so a step only shuffles what accounts receive, after partial sums in
    each task; an account with very many followers costs no more than others. The scores of each step are kept in the
    shared state folder: the lineage stays short and a lost executor repeats one step at most.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    if error <= 0:
        raise ValueError("error must be positive")
    links = dealt_once(follows.select("account", "follower").where("account is not null and follower is not null").distinct(), "follower")
    names = follows.select(F.explode(F.array("account", "follower")).alias("account")).where("account is not null").distinct()
    followed = links.groupBy(F.col("follower").alias("account")).agg(F.count("*").alias("follows"))
    scores = dealt_once(names.join(followed, "account", "left").select("account", F.coalesce("follows", F.lit(0)).alias("follows")), "account")
    n = scores.count()
    scores = scores.withColumn("score", F.lit(1 / max(n, 1)))
    idle = F.sum(F.when(F.col("follows") == 0, F.col("score")).otherwise(0.0)).alias("idle")
    kept = scores.agg(idle).first()["idle"]
    for _ in range(max_steps if n else 0):
        parts = scores.where("follows > 0").select(F.col("account").alias("follower"), (F.col("score") / F.col("follows")).alias("part"))
        received = links.join(parts, "follower").groupBy("account").agg(F.sum("part").alias("received"))
        everyone = (1 - damping + damping * kept) / n
        scores = dealt_once(scores.join(received, "account", "left").select(
            "account", "follows", F.col("score").alias("before"),
            (F.lit(everyone) + damping * F.coalesce("received", F.lit(0.0))).alias("score")), "account")
        state = scores.agg(idle, F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change")).first()
        kept = state["idle"]
        if state["change"] * damping <= error * (1 - damping):
            return scores.select("account", "score")
    if n:
        raise RuntimeError(f"scores still change after {max_steps} steps")
    return scores.select("account", "score")
