"""Hashtag index and search jobs: postings, the last-N window, lookups and search replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.asof import replies_as_of
from postflow.operators.bloom import build_bitmaps
from postflow.operators.hashtags import (DEFAULT_WINDOW, POSTING_ORDER, drop_flagged_by_bitmaps,
                                         drop_stop_words, explode_tags, index_lookup as lookup,
                                         hour_bucket, inverted_index as build_index, last_n, search_matches,
                                         search_replies, term_array)
from postflow.operators.prefix import running_sum
from postflow.plans.sql_fragments import POSTINGS, WINDOW_INDEX
from postflow.session import computed_once
from postflow.sources.posts import valid_posts
from postflow.sources.stopwords import stop_entries
from postflow.sources.tables import read_table

INDEX_TOPIC = "post_index"
POSTING_COLS = ["log_partition", "log_offset", "msg_ts", "post_id", "username"]


def index_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet_log").where(F.col("topic") == INDEX_TOPIC)


def tags_of(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cleaned tags of the valid messages of a log, one row per message copy and tag."""
    return explode_tags(valid_posts(log), keep=POSTING_COLS + list(extra or []))


def postings(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Postings: cleaned tags of valid indexed posts minus short tags and exact stop entries."""
    entries = stop_entries(read_table(spark, base_dir, "stop_words"))
    return drop_stop_words(tags_of(index_log(spark, base_dir), extra), entries)


def newest(spark: SparkSession, base_dir: str, window: int,
           postings_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The last ``window`` postings, reading the newest hours of the log only.

    Messages are counted per hour from their time alone. The hours that hold enough of them are
    read first, and more if they give fewer than ``window`` distinct postings.
    """
    log = index_log(spark, base_dir)
    hours = (log.where("msg_ts is not null").groupBy(F.date_trunc("hour", "msg_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("hour")).collect())  # a row per hour
    read, wanted = 0, window
    for i, hour in enumerate(hours):
        read += hour["n"]
        if read >= wanted and i + 1 < len(hours):
            # At most ``window`` rows, which the caller reads again.
            recent = computed_once(last_n(postings_of(log.where(F.col("msg_ts") >= F.lit(hour["hour"]))), POSTING_ORDER, window, hour_bucket()))
            if recent.count() >= window:
                return recent
            wanted = 4 * read
    return last_n(postings_of(log), POSTING_ORDER, window, hour_bucket())


def _newest_postings(spark: SparkSession, base_dir: str, window: int) -> DataFrame:
    entries = stop_entries(read_table(spark, base_dir, "stop_words"))
    return newest(spark, base_dir, window, lambda log: drop_stop_words(tags_of(log), entries))


def window_index(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The current index: distinct (tag, post_id, username) of the last ``window`` postings."""
    return build_index(_newest_postings(spark, base_dir, window))


def last_n_postings(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The ``window`` most recent postings in (msg_ts, partition, offset, tag) order."""
    return _newest_postings(spark, base_dir, window).select(
        "log_partition", "log_offset", "tag", "msg_ts", "post_id", "username")


LAST_N_POSTINGS_SQL = "WITH " + WINDOW_INDEX + """
SELECT log_partition, log_offset, tag, msg_ts, post_id, username FROM last_postings"""


def inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full index over every valid indexed post, with no window."""
    return build_index(postings(spark, base_dir))


INVERTED_INDEX_SQL = "WITH " + POSTINGS + """
SELECT DISTINCT tag, post_id, username FROM postings"""


def index_lookup(spark: SparkSession, base_dir: str, tag: str = "tommout",
                 window: int = DEFAULT_WINDOW) -> DataFrame:
    """Posts of the current index carrying exactly ``tag``."""
    return lookup(window_index(spark, base_dir, window), tag)


INDEX_LOOKUP_SQL = "WITH " + WINDOW_INDEX + """
SELECT DISTINCT post_id, username FROM idx WHERE tag = 'tommout'"""


def index_search(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """request_id, post_id, username for every request and distinct matching post."""
    requests = read_table(spark, base_dir, "search_requests")
    return search_matches(window_index(spark, base_dir, window), requests)


_TERMS = """,
terms AS (
  SELECT DISTINCT request_id, t AS term
  FROM (SELECT request_id, unnest(string_split(args, ' ')) AS t FROM search_requests WHERE args IS NOT NULL)
  WHERE t <> ''
)"""

INDEX_SEARCH_SQL = "WITH " + WINDOW_INDEX + _TERMS + """
SELECT DISTINCT request_id, post_id, username FROM terms JOIN idx ON idx.tag = terms.term"""


def hashtag_search(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """request_id, reply: the matching posts of each request as ``,id_user,...,``."""
    requests = read_table(spark, base_dir, "search_requests")
    return search_replies(window_index(spark, base_dir, window), requests)


def _reply_sql(index_cte: str, terms_cte: str) -> str:
    return "WITH " + index_cte + terms_cte + """,
hits AS (SELECT DISTINCT request_id, post_id, username FROM terms JOIN idx ON idx.tag = terms.term)
SELECT r.request_id,
       ',' || coalesce(string_agg(CAST(h.post_id AS VARCHAR) || '_' || h.username || ',', ''
                                  ORDER BY h.post_id, h.username), '') AS reply
FROM search_requests r LEFT JOIN hits h USING (request_id)
GROUP BY r.request_id"""


HASHTAG_SEARCH_SQL = _reply_sql(WINDOW_INDEX, _TERMS)


def hashtag_search_normalized(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Search replies with request terms cleaned like tags, so case and punctuation do not matter."""
    requests = read_table(spark, base_dir, "search_requests")
    return search_replies(window_index(spark, base_dir, window), requests, normalize=True)


_NORMALIZED_TERMS = """,
terms AS (
  SELECT DISTINCT request_id, lower(regexp_replace(t, '[^A-Za-z0-9]', '', 'g')) AS term
  FROM (SELECT request_id, unnest(string_split(args, ' ')) AS t FROM search_requests WHERE args IS NOT NULL)
  WHERE lower(regexp_replace(t, '[^A-Za-z0-9]', '', 'g')) <> ''
)"""

HASHTAG_SEARCH_NORMALIZED_SQL = _reply_sql(WINDOW_INDEX, _NORMALIZED_TERMS)


def stop_bitmaps(spark: SparkSession, base_dir: str, bits: int = 100_000) -> DataFrame:
    """bitmap, position: the two stop-word bitmaps (murmur and java hash), one row per set bit."""
    return build_bitmaps(stop_entries(read_table(spark, base_dir, "stop_words")), bits=bits)


def filter_bloom(spark: SparkSession, base_dir: str, bits: int = 100_000) -> DataFrame:
    """Distinct (post_id, username, tag) of indexed posts kept by the bitmap filter."""
    kept = drop_flagged_by_bitmaps(tags_of(index_log(spark, base_dir)), stop_bitmaps(spark, base_dir, bits), bits=bits)
    return kept.select("post_id", "username", "tag").distinct()


def hashtag_search_bloom(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW,
                         bits: int = 100_000) -> DataFrame:
    """Search replies from a window index whose stop words were removed by the bitmaps."""
    bitmaps = stop_bitmaps(spark, base_dir, bits)
    index = build_index(newest(spark, base_dir, window, lambda log: drop_flagged_by_bitmaps(tags_of(log), bitmaps, bits=bits)))
    requests = read_table(spark, base_dir, "search_requests")
    return search_replies(index, requests)


# The index itself (distinct entries of the window), as kept by the streaming index.
WINDOW_INDEX_SQL = "WITH " + WINDOW_INDEX + """
SELECT tag, post_id, username FROM idx"""


def index_as_of_request(spark: SparkSession, base_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """request_id, reply: each request answered from the ``window`` postings last made before it.

    Postings get their place in arrival order, and a request the place it would have had.
    """
    requests = read_table(spark, base_dir, "search_requests")
    made = postings(spark, base_dir).dropDuplicates(POSTING_ORDER)
    moments = (made.select(*POSTING_ORDER, "post_id", "username", F.lit(1).alias("is_posting"), F.lit(None).cast("bigint").alias("request_id"))
               .unionByName(requests.select(F.col("requested_at").alias("msg_ts"), F.lit(0).alias("is_posting"), "request_id", term_array().alias("terms")),
                            allowMissingColumns=True))
    # At the same time, the request comes first.
    order = ["msg_ts", "is_posting", "log_partition", "log_offset", "tag", "request_id"]
    placed = computed_once(running_sum(moments, [], order, F.col("is_posting").cast("bigint"), hour_bucket(), "place")
                           .select("is_posting", "tag", "post_id", "username", "request_id", "terms", "place"))
    return replies_as_of(placed.where("is_posting = 1"), placed.where("is_posting = 0"), window)


INDEX_AS_OF_REQUEST_SQL = "WITH " + POSTINGS + _TERMS + """,
placed AS (SELECT *, row_number() OVER (ORDER BY msg_ts, log_partition, log_offset, tag) AS place FROM postings),
asked AS (SELECT r.request_id, (SELECT count(*) FROM placed p WHERE p.msg_ts < r.requested_at) AS before FROM search_requests r),
hits AS (SELECT DISTINCT t.request_id, p.post_id, p.username FROM terms t JOIN asked a USING (request_id)
         JOIN placed p ON p.tag = t.term AND p.place <= a.before AND p.place > a.before - 20000)
SELECT r.request_id,
       ',' || coalesce(string_agg(CAST(h.post_id AS VARCHAR) || '_' || h.username || ',', ''
                                  ORDER BY h.post_id, h.username), '') AS reply
FROM search_requests r LEFT JOIN hits h USING (request_id)
GROUP BY r.request_id"""
