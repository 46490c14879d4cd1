"""Jobs over the post log: parsing, rejects, archive keys, tag cleaning, keyword taps, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import normalize_text, post_key as post_key_col, utc_micros
from postflow.operators.hashtags import explode_tags
from postflow.operators.prefix import lag_k
from postflow.operators.rows import filter_keywords
from postflow.operators.taps import tap
from postflow.plans.sql_fragments import INDEX_TAGS, VALID_POSTS
from postflow.session import new_state_dir
from postflow.sources.posts import MESSAGE_KEY, distinct_messages, rejected_messages, split_valid_and_rejected, valid_posts
from postflow.sources.tables import read_table

INDEX_TOPIC = "post_index"
ARCHIVE_TOPIC = "post_archive"
# Start of the activity week, used as the origin of the first gap of every author.
WEEK_START = "2026-05-04 00:00:00"


def _log(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    log = read_table(spark, base_dir, "tweet_log")
    return log.where(F.col("topic") == topic) if topic else log


def parse_posts(spark: SparkSession, base_dir: str, rejects: str | None = None) -> DataFrame:
    """One typed row per distinct valid message of both topics.

    Invalid messages are written to ``rejects``, by default a new folder below
    ``spark.checkpoint.dir``.
    """
    good, bad = split_valid_and_rejected(_log(spark, base_dir))
    bad.dropDuplicates(MESSAGE_KEY).write.parquet(rejects or new_state_dir(spark, "post-rejects"))
    posts = distinct_messages(good)
    return posts.select(*MESSAGE_KEY, "post_id", "username", "raw_tags")


PARSE_POSTS_SQL = "WITH " + VALID_POSTS + """
SELECT topic, log_partition, log_offset, post_id, username,
       coalesce(json_extract_string(j, '$.entities.hashtags[*].text'), []) AS raw_tags
FROM posts"""


def post_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages of both topics: null, non-JSON, truncated, or without id or user name."""
    return rejected_messages(_log(spark, base_dir))


POST_REJECTS_SQL = "WITH " + VALID_POSTS + """
SELECT DISTINCT m.topic, m.log_partition, m.log_offset, m.value FROM msgs m
ANTI JOIN posts p USING (topic, log_partition, log_offset)"""


def post_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive key ``<id>_<username>`` of every distinct valid post of both topics."""
    posts = valid_posts(_log(spark, base_dir)).select("post_id", "username").distinct()
    return posts.select("post_id", "username", post_key_col("post_id", "username").alias("post_key"))


POST_KEY_SQL = "WITH " + VALID_POSTS + """
SELECT DISTINCT post_id, username, CAST(post_id AS VARCHAR) || '_' || username AS post_key FROM posts"""


def normalize_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw hashtag text of valid posts with its normalised form."""
    posts = valid_posts(_log(spark, base_dir))
    raw = posts.select(F.explode("raw_tags").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", normalize_text("raw").alias("normalized"))


NORMALIZE_TAGS_SQL = "WITH " + VALID_POSTS + """,
r AS (SELECT unnest(json_extract_string(j, '$.entities.hashtags[*].text')) AS raw FROM posts)
SELECT DISTINCT raw, lower(regexp_replace(raw, '[^A-Za-z0-9]', '', 'g')) AS normalized
FROM r WHERE raw IS NOT NULL"""


def extract_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid indexed message and cleaned distinct tag, no stop-word filtering."""
    posts = valid_posts(_log(spark, base_dir, INDEX_TOPIC))
    tags = explode_tags(posts, keep=["log_partition", "log_offset", "post_id", "username"])
    return tags.dropDuplicates(["log_partition", "log_offset", "tag"])


EXTRACT_HASHTAGS_SQL = "WITH " + INDEX_TAGS + """
SELECT DISTINCT log_partition, log_offset, post_id, username, tag FROM tags WHERE tag <> ''"""


def keyword_feed(spark: SparkSession, base_dir: str, keywords=("tommout", "jaish"),
                 tap_rows: int = 20) -> DataFrame:
    """Indexed posts whose lower-cased text has an ASCII letter/digit run equal to a keyword.

    An empty keyword list keeps every valid post. The result passes through a labelled tap
    that prints at most ``tap_rows`` matches.
    """
    posts = filter_keywords(valid_posts(_log(spark, base_dir, INDEX_TOPIC), with_text=True), "text", list(keywords))
    out = posts.select("post_id", "username", "text").distinct()
    return tap(out, "keyword_feed", tap_rows)


KEYWORD_FEED_SQL = "WITH " + VALID_POSTS + """
SELECT DISTINCT post_id, username, text FROM posts
WHERE topic = 'post_index' AND text IS NOT NULL
  AND len(list_intersect(regexp_extract_all(lower(text), '[a-z0-9]+'), ['tommout', 'jaish'])) > 0"""


def posting_gaps(spark: SparkSession, base_dir: str, start: str = WEEK_START,
                 block_seconds: int = 3_600) -> DataFrame:
    """Whole seconds since the same author's previous post (or since ``start`` for the first).

    The previous post is found with a blocked lag (one block per ``block_seconds`` of post
    time), so an author with a large share of all posts is still spread over many tasks.
    """
    posts = (valid_posts(_log(spark, base_dir, INDEX_TOPIC))
             .where(F.col("created_at").isNotNull())
             .select("username", "post_id", "created_at").distinct())
    with_prev = lag_k(posts, ["username"], ["created_at", "post_id"], "created_at", 1,
                      F.floor(F.col("created_at") / (block_seconds * 1000)), "prev_ms")
    origin_ms = (utc_micros(start) / 1000).cast("bigint")
    prev = F.coalesce(F.col("prev_ms"), origin_ms)
    gap = F.floor((F.col("created_at") - prev) / 1000).cast("bigint")
    return with_prev.select("username", "post_id", gap.alias("gap_seconds"))


POSTING_GAPS_SQL = "WITH " + VALID_POSTS + """,
p AS (SELECT DISTINCT username, post_id, created_at FROM posts
      WHERE topic = 'post_index' AND created_at IS NOT NULL)
SELECT username, post_id,
       CAST(floor((created_at - coalesce(lag(created_at) OVER (PARTITION BY username ORDER BY created_at, post_id),
                                         epoch_ms(TIMESTAMP '2026-05-04 00:00:00'))) / 1000) AS BIGINT) AS gap_seconds
FROM p"""
