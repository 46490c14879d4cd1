"""A table of all posts, kept up to date from both topics of the message log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.plans.sql_fragments import VALID_POSTS
from postflow.sources.log_files import keep_messages, log_stream
from postflow.sources.posts import MESSAGE_KEY, decode_posts
from postflow.sources.tables import read_table
from postflow.streaming.runner import StreamRun, run_available
from postflow.streaming.sinks import Versions, committed_epochs, epoch_exists, read_epochs, write_epoch

#: ``version`` is the place in the log of the message that the fields before it come from.
POSTS = ("post_id long, username string, created_at timestamp, text string, tags array<string>, "
         "version struct<msg_ts: timestamp, topic: string, log_partition: int, log_offset: bigint>, "
         "first_seen timestamp, indexed boolean, archived boolean")
_NEWEST = ("username", "created_at", "text", "tags")


def newest_posts(rows: DataFrame) -> DataFrame:
    """One row per post, from rows in any order: its newest version and all that was seen of it."""
    return (rows.groupBy("post_id").agg(
        F.max_by(F.struct(*_NEWEST), "version").alias("newest"), F.max("version").alias("version"), F.min("first_seen").alias("first_seen"),
        F.bool_or("indexed").alias("indexed"), F.bool_or("archived").alias("archived"))
        .select("post_id", *(f"newest.{c}" for c in _NEWEST), "version", "first_seen", "indexed", "archived"))


def post_versions(decoded: DataFrame) -> DataFrame:
    """Rows of ``POSTS`` from valid messages of ``decode_posts``."""
    text = F.try_variant_get(F.try_parse_json("value"), "$.text", "variant")
    return decoded.where("is_valid").select(
        F.col("_post.id").alias("post_id"), F.try_variant_get("_post.user.screen_name", "$", "string").alias("username"),
        F.timestamp_millis("_post.created_at").alias("created_at"),
        F.when(F.schema_of_variant(text) == "STRING", F.try_variant_get(text, "$", "string")).alias("text"),
        F.coalesce(F.filter(F.transform("_post.entities.hashtags", lambda tag: tag["text"]), lambda tag: tag.isNotNull()),
                   F.array().cast("array<string>")).alias("tags"),
        F.struct("msg_ts", "topic", "log_partition", "log_offset").alias("version"), F.col("msg_ts").alias("first_seen"),
        (F.col("topic") == "post_index").alias("indexed"), (F.col("topic") == "post_archive").alias("archived"))


class MergedTable:
    """A table stored as a snapshot and the changes since, which ``merge`` brings together.

    A micro-batch writes its own rows alone; every ``compact_after`` micro-batches a new snapshot takes the changes in.
    """

    def __init__(self, run: StreamRun, schema: str, merge: Callable[[DataFrame], DataFrame], compact_after: int = 16):
        self.spark, self.changes, self.schema, self.merge, self.compact_after = run.spark, run.out, schema, merge, compact_after
        self.snapshots = Versions(run.spark, run.state, schema)

    def read(self) -> DataFrame:
        """The table after the last finished micro-batch."""
        merged = max(committed_epochs(self.spark, self.snapshots.root), default=-1)
        since = read_epochs(self.spark, self.changes, self.schema, after=merged).drop("epoch")
        return self.merge(self.snapshots.latest().unionByName(since))

    def add(self, rows: DataFrame, epoch: int) -> None:
        write_epoch(self.merge(rows), self.changes, epoch)
        if epoch - max(committed_epochs(self.spark, self.snapshots.root), default=-1) >= self.compact_after:
            self.snapshots.write(self.read(), epoch)


def stream_post_table(spark: SparkSession, base_dir: str, root: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """post_id, username, created_at, text, tags, first_seen, indexed, archived: every post in its newest version.

    ``messages`` is a stream of the log (see ``sources.streams``). By default new messages of the log table are kept as
    log files and followed by their offsets. Older messages that come later never replace newer values.
    """
    run = StreamRun(spark, "stream_post_table", root)
    table = MergedTable(run, POSTS, newest_posts)
    if messages is None:
        keep_messages(read_table(spark, base_dir, "tweet_log"), run.sub("log"))
        messages = log_stream(spark, run.sub("log"))

    def commit(batch: DataFrame, epoch: int) -> None:
        if epoch_exists(spark, table.changes, epoch):
            return
        decoded = decode_posts(batch.persist())
        bad = decoded.where("not is_valid").select(*MESSAGE_KEY, "value")
        if not bad.isEmpty():
            write_epoch(bad, run.rejects, epoch)
        table.add(post_versions(decoded), epoch)
        batch.unpersist()

    run_available(messages.writeStream.foreachBatch(commit), "stream_post_table", run.checkpoint, spark)
    return table.read().drop("version")


POST_TABLE_SQL = "WITH " + VALID_POSTS + """,
v AS (SELECT *, CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN text END AS body,
             list_filter(json_extract_string(j, '$.entities.hashtags[*].text'), lambda x: x IS NOT NULL) AS tags,
             row_number() OVER (PARTITION BY post_id ORDER BY msg_ts DESC, topic DESC, log_partition DESC, log_offset DESC) AS age,
             min(msg_ts) OVER (PARTITION BY post_id) AS first_seen,
             bool_or(topic = 'post_index') OVER (PARTITION BY post_id) AS indexed,
             bool_or(topic = 'post_archive') OVER (PARTITION BY post_id) AS archived FROM posts)
SELECT post_id, username, make_timestamp(created_at * 1000) AS created_at, body AS text, coalesce(tags, []) AS tags, first_seen, indexed, archived
FROM v WHERE age = 1"""
