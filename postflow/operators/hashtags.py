"""Hashtag postings, stop-word filters, the last-N posting window, the inverted index and search.

Postings stay flat (one row per tag and post) all the way to the final reply, so a popular tag
never becomes one huge array in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.hashing import bit_position, java_string_hash, murmur2_32
from postflow.functions.text import normalize_text, split_tokens

POSTING_ORDER = ["msg_ts", "log_partition", "log_offset", "tag"]
DEFAULT_WINDOW = 20_000


def clean_tags(raw_tags: str = "raw_tags"):
    """Normalised, non-empty, de-duplicated tags of a post, as an array column."""
    return F.array_distinct(F.filter(F.transform(F.col(raw_tags), normalize_text),
                                     lambda t: t.isNotNull() & (t != "")))


def explode_tags(posts: DataFrame, raw_tags: str = "raw_tags", keep: list[str] | None = None) -> DataFrame:
    """One row per post and cleaned tag; posts without tags give no row."""
    keep = keep if keep is not None else [c for c in posts.columns if c != raw_tags]
    return posts.select(*keep, F.explode(clean_tags(raw_tags)).alias("tag"))


def drop_short(df: DataFrame, col: str = "tag", min_len: int = 3) -> DataFrame:
    """Remove values with fewer than ``min_len`` characters."""
    return df.where(F.char_length(col) >= min_len)


def drop_stop_words(df: DataFrame, entries: DataFrame, col: str = "tag", min_len: int = 3) -> DataFrame:
    """Remove short values and values equal to a stop entry (exact, case-sensitive).

    The stop list is joined with ``left_anti``; the planner broadcasts it when its size
    estimate is under the broadcast threshold and shuffles otherwise.
    """
    kept = drop_short(df, col, min_len)
    return kept.join(entries, kept[col] == entries["entry"], "left_anti")


def drop_flagged_by_bitmaps(df: DataFrame, bitmaps: DataFrame, col: str = "tag", min_len: int = 3,
                            bits: int = 100_000) -> DataFrame:
    """Approximate stop-word removal: drop a value whose murmur bit and java bit are both set.

    ``bitmaps`` holds ``bitmap`` ('murmur' or 'java') and ``position`` rows (see
    ``postflow.operators.bloom.build_bitmaps``); it has at most two rows per bit, so its size is
    bounded by the bitmap width and it is broadcast.
    """
    kept = drop_short(df, col, min_len)
    # Each distinct value is hashed once; only flagged ones are joined back.
    hashed = kept.select(F.col(col).alias("_flagged")).distinct()
    hashed = hashed.withColumn("_mpos", bit_position(murmur2_32("_flagged"), bits)) \
                   .withColumn("_jpos", bit_position(java_string_hash("_flagged"), bits))
    mur = F.broadcast(bitmaps.where(F.col("bitmap") == "murmur").select(F.col("position").alias("_mpos")))
    jav = F.broadcast(bitmaps.where(F.col("bitmap") == "java").select(F.col("position").alias("_jpos")))
    flagged = hashed.join(mur, "_mpos", "left_semi").join(jav, "_jpos", "left_semi").select("_flagged")
    return kept.join(flagged, kept[col] == flagged["_flagged"], "left_anti")


def allow_group_limit(spark, n: int) -> None:
    """Let the optimizer push a rank filter of ``n`` below the shuffle as ``WindowGroupLimit``.

    Spark only does so up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by
    default); without it every row would reach the single ranking task.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < n:
        spark.conf.set(key, str(n))


def last_n(df: DataFrame, order_cols: list[str], n: int = DEFAULT_WINDOW, bucket=None) -> DataFrame:
    """The ``n`` greatest distinct rows by ``order_cols`` (a count window over the whole input).

    Exact copies (same order key) share one place, hence ``dense_rank``. Ranking runs in two
    levels: first within each ``bucket`` (a coarse, order-preserving key such as the hour of
    the first order column), where every input partition keeps only its top ``n`` per bucket
    before the shuffle; then globally, over at most ``n`` rows per bucket. The single final
    task therefore sees ``n x buckets`` rows, whatever the input volume.
    """
    if n < 1:
        raise ValueError("window size must be at least 1")
    allow_group_limit(df.sparkSession, n)
    order = [F.col(c).desc() for c in order_cols]
    if bucket is not None:
        per_bucket = Window.partitionBy(bucket).orderBy(*order)
        df = df.withColumn("_place", F.dense_rank().over(per_bucket)).where(F.col("_place") <= n).drop("_place")
    w = Window.orderBy(*order)
    return (df.withColumn("_place", F.dense_rank().over(w))
            .where(F.col("_place") <= n)
            .drop("_place")
            .dropDuplicates(order_cols))


def hour_bucket(ts_col: str = "msg_ts"):
    """Hour of a timestamp column, a bucket that preserves arrival order."""
    return F.floor(F.unix_seconds(F.col(ts_col)) / 3600)


def inverted_index(postings: DataFrame) -> DataFrame:
    """Distinct (tag, post_id, username) entries."""
    return postings.select("tag", "post_id", "username").distinct()


def index_lookup(index: DataFrame, tag: str) -> DataFrame:
    """Posts whose index entry has exactly this tag (no normalisation)."""
    return index.where(F.col("tag") == F.lit(tag)).select("post_id", "username").distinct()


def term_array(args: str = "args", normalize: bool = False):
    """The distinct terms of a request, sorted: space-separated pieces of ``args``."""
    pieces = split_tokens(args, "drop_empty")
    if normalize:
        pieces = F.filter(F.transform(pieces, normalize_text), lambda t: t != "")
    return F.array_sort(F.array_distinct(pieces))


def _keyed_requests(requests: DataFrame, normalize: bool) -> DataFrame:
    """request_id, _q: each request's distinct terms, sorted and space-joined (its query key).

    Requests with the same set of terms share one key, so their matches are computed once.
    Terms never contain a space, so the key is unambiguous.
    """
    return requests.select("request_id", F.array_join(term_array("args", normalize), " ").alias("_q"))


def _spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows by ``key`` to all shuffle partitions, however few bytes they have: each may match much of the index."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _query_hits(keyed: DataFrame, index: DataFrame) -> DataFrame:
    """_q, post_id, username for every distinct query key and matching index entry.

    The index goes to every task, so the matches of a key are found and gathered in one place, without a shuffle.
    """
    terms = (_spread(keyed.select("_q"), "_q").distinct()
             .select("_q", F.explode(F.split("_q", " ")).alias("term")).where(F.col("term") != ""))
    idx = F.broadcast(index.select("tag", "post_id", "username"))
    return terms.join(idx, terms["term"] == idx["tag"], "inner").select("_q", "post_id", "username")


def search_matches(index: DataFrame, requests: DataFrame, normalize: bool = False) -> DataFrame:
    """request_id, post_id, username for every distinct post carrying any term of a request.

    ``index`` is bounded by its window and is sent to every task. A post counts for the least of the terms that it
    carries, so matches need not be compared with each other and go straight to the result.
    """
    entries = index.select("tag", "post_id", "username").distinct()
    tags = entries.groupBy("post_id", "username").agg(F.sort_array(F.collect_set("tag")).alias("_tags"))
    first = F.filter("_tags", lambda t: F.array_contains("_terms", t))[0]
    asked = (_spread(requests.select("request_id", term_array("args", normalize).alias("_terms")), "request_id")
             .select("request_id", "_terms", F.explode("_terms").alias("term")))
    idx = F.broadcast(tags.select("post_id", "username", "_tags", F.explode("_tags").alias("tag")))
    return (asked.join(idx, asked["term"] == idx["tag"]).where(F.col("tag") == first)
            .select("request_id", "post_id", "username"))


def search_replies(index: DataFrame, requests: DataFrame, normalize: bool = False) -> DataFrame:
    """request_id, reply: ``,id_user,id_user,`` for the matching posts ordered by id then user.

    A request without a match (or with null or blank args) gets ``,``. Matches are gathered
    once per distinct set of terms, in a single aggregation whose groups a windowed index
    bounds, and the replies are joined back to the requests. ``index`` is sent to every task.
    """
    keyed = _keyed_requests(requests, normalize)
    return reply_lines(_query_hits(keyed, index), keyed, "_q")


def reply_lines(hits: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """request_id, reply for the distinct (``key``, post_id, username) of ``hits``."""
    grouped = hits.groupBy(key).agg(F.sort_array(F.collect_set(F.struct("post_id", "username"))).alias("_h"))
    items = F.transform("_h",
                        lambda h: F.concat(h["post_id"].cast("string"), F.lit("_"), h["username"], F.lit(",")))
    replies = grouped.select(key, F.concat(F.lit(","), F.array_join(items, "")).alias("reply"))
    return (requests.join(replies, key, "left")
            .select("request_id", F.coalesce(F.col("reply"), F.lit(",")).alias("reply")))
