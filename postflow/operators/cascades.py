"""How a shared link spread along the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import computed_once


def first_sources(shares: DataFrame, follows: DataFrame) -> DataFrame:
    """url, sharer, shared_at, source: each first share and the followed account that had shared the url first.

    A source shared strictly earlier; of several with the same time the least name counts. ``source`` is null without one.
    """
    first = computed_once(shares.where("url is not null and sharer is not null")
                          .groupBy("url", "sharer").agg(F.min("shared_at").alias("shared_at")))
    # Only follows between two sharers can matter; most of the graph is gone before repeats are dropped.
    sharers = first.select("sharer").distinct()
    links = computed_once(follows.select(F.col("account").alias("source"), F.col("follower").alias("sharer"))
                          .join(sharers.withColumnRenamed("sharer", "source"), "source", "left_semi")
                          .join(sharers, "sharer", "left_semi").distinct())
    followed = links.groupBy("sharer").agg(F.count("*").alias("_followed"))
    # Urls are long and pairs are many, so pairs carry a number instead.
    urls = computed_once(first.groupBy("url").agg(F.count("*").alias("_shares")).withColumn("_url", F.monotonically_increasing_id()))
    numbered = computed_once(first.join(urls, "url").select("_url", "sharer", "shared_at", "_shares"))
    sized = numbered.join(followed, "sharer")
    earlier = numbered.select("_url", F.col("sharer").alias("source"), F.col("shared_at").alias("source_at"))
    # Look through the sharers of the url or through the accounts followed, whichever are fewer.
    by_url = (sized.where("_shares <= _followed").select("_url", "sharer", "shared_at").join(earlier, "_url")
              .where("source_at < shared_at").join(links, ["sharer", "source"], "left_semi"))
    by_follows = (sized.where("_shares > _followed").select("_url", "sharer", "shared_at").join(links, "sharer")
                  .join(earlier, ["_url", "source"]).where("source_at < shared_at"))
    had = (by_url.select("_url", "sharer", "source_at", "source")
           .unionByName(by_follows.select("_url", "sharer", "source_at", "source"))
           .groupBy("_url", "sharer").agg(F.min(F.struct("source_at", "source"))["source"].alias("source")))
    return numbered.join(had, ["_url", "sharer"], "left").join(urls, "_url").select("url", "sharer", "shared_at", "source")


def trace_origins(sourced: DataFrame) -> DataFrame:
    """Add ``origin`` and ``depth`` to rows of ``url``, ``sharer`` and ``source``, by following sources to their end.

    Only sharers from whom others had the url are traced, the rest look up their source once at the end. Every step
    doubles the distance that a row has looked up, so a chain of a million shares takes about 20 joins.
    Rows whose origin is known are only looked up, not joined again. Sources must not form a circle.
    """
    sourced = computed_once(sourced)
    end = F.col("source").isNull()
    passed_on = sourced.select("url", F.col("source").alias("sharer")).where("sharer is not null").distinct()
    at = computed_once(sourced.join(passed_on, ["url", "sharer"], "left_semi")
                       .select("url", "sharer", F.coalesce("source", "sharer").alias("origin"),
                               F.when(end, 0).otherwise(1).cast("bigint").alias("depth"), end.alias("_known")))
    while not at.where("not _known").isEmpty():
        above = at.select("url", F.col("sharer").alias("origin"), F.col("origin").alias("_next"),
                          F.col("depth").alias("_more"), F.col("_known").alias("_end"))
        moved = (at.where("not _known").join(above, ["url", "origin"])
                 .select("url", "sharer", F.col("_next").alias("origin"), (F.col("depth") + F.col("_more")).alias("depth"),
                         F.col("_end").alias("_known")))
        at = computed_once(at.where("_known").unionByName(moved))
    above = at.select("url", F.col("sharer").alias("source"), F.col("origin").alias("_origin"), (F.col("depth") + 1).alias("_depth"))
    return (sourced.join(above, ["url", "source"], "left")
            .select(*sourced.columns, F.coalesce("_origin", "sharer").alias("origin"), F.coalesce("_depth", F.lit(0)).cast("bigint").alias("depth")))
