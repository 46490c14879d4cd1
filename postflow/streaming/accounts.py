"""Streams over what accounts do: posts, shared links and follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.posts import valid_posts
from postflow.sources.streams import table_stream
from postflow.streaming.joins import event_stream, one_to_one
from postflow.streaming.posts import INDEX_TOPIC, topic_stream
from postflow.streaming.runner import StreamRun

DAY = 86_400


def stream_busy_accounts(spark: SparkSession, base_dir: str, root: str | None = None, timeout_seconds: int = DAY,
                         lateness_seconds: int = 2 * DAY) -> DataFrame:
    """account, opened_at, completed_at, post_id, url, followed: accounts that post, share a link and follow someone within a day.

    The three streams are joined one-to-one. Events delivered again count once, and groups that are
    incomplete at the end of a run go on in the next.
    """
    run = StreamRun(spark, "stream_busy_accounts", root)
    posts = valid_posts(topic_stream(spark, base_dir, INDEX_TOPIC))
    streams = [event_stream(posts, "username", "msg_ts", F.col("post_id"), number=F.col("post_id")),
               event_stream(table_stream(spark, base_dir, "url_shares"), "sharer", "shared_at", F.col("url")),
               event_stream(table_stream(spark, base_dir, "user_follows"), "follower", "since", F.col("account"))]
    groups = one_to_one(streams, timeout_seconds, True, lateness_seconds, run, "stream_busy_accounts")
    value = F.col("vals")
    return groups.select(F.col("key").alias("account"), "opened_at", "completed_at", value[0].cast("bigint").alias("post_id"),
                         value[1].alias("url"), value[2].alias("followed"))
