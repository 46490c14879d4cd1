"""Hashtag statistics over the whole indexed stream: counts, authors, bands, sketches, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.counting import count_histogram
from postflow.operators.ranking import top_n, top_n_per_group
from postflow.operators.sketches import count_min_sketch, estimate_counts
from postflow.operators.windows import distinct_sliding_counts
from postflow.plans.search import postings
from postflow.plans.sql_fragments import POSTINGS


def tag_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """tag, posts: distinct post ids carrying each kept tag.

    ``countDistinct`` is planned as a partial de-duplication on (tag, post_id) before the
    shuffle, so a tag on a large share of posts does not become one hot task.
    """
    return postings(spark, base_dir).groupBy("tag").agg(F.countDistinct("post_id").alias("posts"))


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_post_counts(spark, base_dir)


HASHTAG_COUNTS_SQL = "WITH " + POSTINGS + """
SELECT tag, count(DISTINCT post_id) AS posts FROM postings GROUP BY tag"""


def distinct_users_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """tag, users: distinct author names that used each kept tag."""
    return postings(spark, base_dir).groupBy("tag").agg(F.countDistinct("username").alias("users"))


DISTINCT_USERS_PER_TAG_SQL = "WITH " + POSTINGS + """
SELECT tag, count(DISTINCT username) AS users FROM postings GROUP BY tag"""


def hashtag_count_histogram(spark: SparkSession, base_dir: str, bucket_size: int = 10) -> DataFrame:
    """bucket, n_keys: how many tags have a post count in each band of ``bucket_size``."""
    return count_histogram(tag_post_counts(spark, base_dir), "posts", bucket_size)


HASHTAG_COUNT_HISTOGRAM_SQL = "WITH " + POSTINGS + """,
c AS (SELECT tag, count(DISTINCT post_id) AS n FROM postings GROUP BY tag)
SELECT CAST(n // 10 AS BIGINT) AS bucket, count(*) AS n_keys FROM c GROUP BY 1"""


def top_tags_per_user(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """username, rank, tag, count: each author's ``n`` tags on the most distinct posts."""
    counts = postings(spark, base_dir).groupBy("username", "tag").agg(
        F.countDistinct("post_id").alias("count"))
    ranked = top_n_per_group(counts, ["username"], key="tag", count="count", n=n)
    return ranked.select("username", "rank", "tag", "count")


TOP_TAGS_PER_USER_SQL = "WITH " + POSTINGS + """,
c AS (SELECT username, tag, count(DISTINCT post_id) AS cnt FROM postings GROUP BY 1, 2),
r AS (SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY cnt DESC, tag) AS INTEGER) AS rank,
             tag, cnt AS count FROM c)
SELECT * FROM r WHERE rank <= 5"""


def trending_hashtags(spark: SparkSession, base_dir: str, window_seconds: int = 3600,
                      slide_seconds: int = 600, n: int = 5) -> DataFrame:
    """window_end, rank, tag, count: the ``n`` tags on the most distinct posts per sliding window.

    Windows are ``[e - window, e)`` for every ``e`` that is a multiple of the slide, over the
    post's own ``created_at``; posts without one are skipped.
    """
    p = postings(spark, base_dir, extra=["created_at"]).where(F.col("created_at").isNotNull())
    counts = distinct_sliding_counts(p, "tag", "post_id", F.col("created_at") * 1000,
                                     window_seconds, slide_seconds)
    ranked = top_n_per_group(counts, ["window_end"], key="tag", count="count", n=n)
    return ranked.select("window_end", "rank", "tag", "count")


TRENDING_HASHTAGS_SQL = "WITH " + POSTINGS + """,
p AS (SELECT DISTINCT tag, post_id, CAST(floor(created_at / 600000) AS BIGINT) AS slot
      FROM postings WHERE created_at IS NOT NULL),
w AS (SELECT DISTINCT tag, post_id, slot + k AS e FROM p, range(1, 7) t(k)),
c AS (SELECT e, tag, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT make_timestamp(e * 600 * 1000000) AS window_end,
             CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, tag) AS INTEGER) AS rank,
             tag, cnt AS count FROM c)
SELECT * FROM r WHERE rank <= 5"""


def approx_hashtag_counts(spark: SparkSession, base_dir: str, depth: int = 5, width: int = 8192) -> DataFrame:
    """tag, count_estimate: posting counts read from a count-min sketch (never an undercount).

    With the default 5 x 8192 counters the overcount is at most ``e/8192 N`` (about 0.00033 N)
    for all but ``exp(-5)`` of the tags.
    """
    # a redelivered copy of a message is the same posting: one per (message, tag)
    p = postings(spark, base_dir).dropDuplicates(["log_partition", "log_offset", "tag"]).select("tag")
    sketch = count_min_sketch(p, "tag", depth, width)
    return estimate_counts(p, sketch, "tag", depth, width)


def approx_top_hashtags(spark: SparkSession, base_dir: str, n: int = 10, depth: int = 5,
                        width: int = 8192) -> DataFrame:
    """rank, tag, count_estimate: the ``n`` tags with the largest sketch estimates."""
    est = approx_hashtag_counts(spark, base_dir, depth, width)
    return top_n(est, key="tag", count="count_estimate", n=n).select("rank", "tag", "count_estimate")


# Exact posting counts, used by the tests to check the sketch's error bounds.
EXACT_POSTING_COUNTS_SQL = "WITH " + POSTINGS + """
SELECT tag, count(*) AS count FROM postings GROUP BY tag"""


def related_hashtags(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """tag, rank, related_tag, posts: the ``n`` tags most often used on the same posts as each tag.

    Only the few tags of one message are paired, so a common tag costs no more than its messages.
    """
    tags = postings(spark, base_dir).select("log_partition", "log_offset", "post_id", "tag").distinct()
    others = tags.select("log_partition", "log_offset", F.col("tag").alias("related_tag"))
    pairs = tags.join(others, ["log_partition", "log_offset"]).where("tag != related_tag")
    counts = pairs.groupBy("tag", "related_tag").agg(F.countDistinct("post_id").alias("posts"))
    return top_n_per_group(counts, ["tag"], key="related_tag", count="posts", n=n).select("tag", "rank", "related_tag", "posts")


RELATED_HASHTAGS_SQL = "WITH " + POSTINGS + """,
c AS (SELECT a.tag, b.tag AS related_tag, count(DISTINCT a.post_id) AS posts
      FROM postings a JOIN postings b USING (log_partition, log_offset) WHERE a.tag <> b.tag GROUP BY 1, 2)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY posts DESC, related_tag) AS INTEGER) AS rank, related_tag, posts
FROM c QUALIFY rank <= 5"""
