"""Word jobs over the two sentence feeds: totals, rankings, sliding windows, splits and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import SPLIT_MODES, is_blank, java_trim, split_literal, utc_micros
from postflow.operators.counting import count_by, floor_div, slot_counts as tumbling_counts, slot_of
from postflow.operators.extend import AWK_SPLIT_KEEP_EMPTY, pipe_lines
from postflow.operators.prefix import lag_k, running_count as running_number
from postflow.operators.ranking import merge_rankings as merge_ranked, ranking_text as render, top_n, \
    top_n_latest, top_n_per_group
from postflow.operators.windows import sliding_counts
from postflow.plans.sql_fragments import SENTENCE_WORDS
from postflow.sources.sentences import distinct_sentences, sentence_words
from postflow.sources.stopwords import stop_entries
from postflow.sources.tables import read_table

# Start of the activity week: origin of warm-up windows and spans.
WEEK_START = "2026-05-04 00:00:00"


def _micros(ts: str = "emitted_at"):
    return F.unix_micros(F.col(ts))


def words(spark: SparkSession, base_dir: str) -> DataFrame:
    """sentence_id, source, emitted_at, pos, word for every word of both feeds."""
    return sentence_words(read_table(spark, base_dir, "sentences"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """word, count: total occurrences of each exact word over the union of both feeds."""
    return count_by(words(spark, base_dir).select("word"), "word")


WORD_COUNT_SQL = "WITH " + SENTENCE_WORDS + """
SELECT word, count(*) AS count FROM words GROUP BY word"""


def top_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """rank, word, count: the ``n`` most frequent words."""
    return top_n(word_count(spark, base_dir), key="word", n=n).select("rank", "word", "count")


TOP_WORDS_SQL = "WITH " + SENTENCE_WORDS + """,
c AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt AS count
FROM c ORDER BY cnt DESC, word LIMIT 10"""


def slot_counts(spark: SparkSession, base_dir: str, slot_seconds: int = 60) -> DataFrame:
    """word, slot, count: occurrences per word and one-minute slot of event time."""
    return tumbling_counts(words(spark, base_dir), "word", _micros(), slot_seconds)


SLOT_COUNTS_SQL = "WITH " + SENTENCE_WORDS + """
SELECT word, CAST(floor(epoch_us(emitted_at) / 60000000) AS BIGINT) AS slot, count(*) AS count
FROM words GROUP BY 1, 2"""


def top_words_latest(spark: SparkSession, base_dir: str, n: int = 10, slot_seconds: int = 60) -> DataFrame:
    """rank, word, count: words ranked by their newest per-minute count (newer replaces older)."""
    updates = tumbling_counts(words(spark, base_dir), "word", _micros(), slot_seconds)
    return top_n_latest(updates, key="word", count="count", order="slot", n=n).select("rank", "word", "count")


TOP_WORDS_LATEST_SQL = "WITH " + SENTENCE_WORDS + """,
u AS (SELECT word, CAST(floor(epoch_us(emitted_at) / 60000000) AS BIGINT) AS slot, count(*) AS cnt
      FROM words GROUP BY 1, 2),
l AS (SELECT word, arg_max(cnt, slot) AS cnt FROM u GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt AS count
FROM l ORDER BY cnt DESC, word LIMIT 10"""


def merge_rankings(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """rank, word, count: feed_a's and feed_b's top-``n`` merged, feed_b's counts replacing feed_a's."""
    w = words(spark, base_dir)
    per_feed = [top_n(count_by(w.where(F.col("source") == src).select("word"), "word"), key="word", n=n)
                for src in ("feed_a", "feed_b")]
    return merge_ranked(per_feed, key="word", count="count", n=n).select("rank", "word", "count")


MERGE_RANKINGS_SQL = "WITH " + SENTENCE_WORDS + """,
c AS (SELECT source, word, count(*) AS cnt FROM words GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS rn FROM c),
a AS (SELECT word, cnt FROM r WHERE source = 'feed_a' AND rn <= 10),
b AS (SELECT word, cnt FROM r WHERE source = 'feed_b' AND rn <= 10),
m AS (SELECT word, cnt FROM b UNION ALL SELECT word, cnt FROM a WHERE word NOT IN (SELECT word FROM b)),
k AS (SELECT * FROM m WHERE cnt > 0)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt AS count
FROM k ORDER BY cnt DESC, word LIMIT 10"""


def _trending(spark: SparkSession, base_dir: str, window_seconds: int, slide_seconds: int, n: int) -> DataFrame:
    counts = sliding_counts(words(spark, base_dir), "word", _micros(), window_seconds, slide_seconds)
    return top_n_per_group(counts, ["window_end"], key="word", count="count", n=n)


def trending_words(spark: SparkSession, base_dir: str, window_seconds: int = 9, slide_seconds: int = 3,
                   n: int = 5) -> DataFrame:
    """window_end, rank, word, count: the ``n`` most frequent words of every sliding window."""
    return _trending(spark, base_dir, window_seconds, slide_seconds, n).select(
        "window_end", "rank", "word", "count")


_TRENDING_COUNTS = """,
s AS (SELECT word, CAST(floor(epoch_us(emitted_at) / 3000000) AS BIGINT) AS slot, count(*) AS n
      FROM words GROUP BY 1, 2),
c AS (SELECT slot + k AS e, word, sum(n) AS cnt FROM s, range(1, 4) t(k) GROUP BY 1, 2),
r AS (SELECT make_timestamp(e * 3000000) AS window_end,
             CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, word) AS INTEGER) AS rank,
             word, cnt AS count FROM c)"""

TRENDING_WORDS_SQL = "WITH " + SENTENCE_WORDS + _TRENDING_COUNTS + """
SELECT * FROM r WHERE rank <= 5"""


def ranking_text(spark: SparkSession, base_dir: str, window_seconds: int = 9, slide_seconds: int = 3,
                 n: int = 5) -> DataFrame:
    """window_end, rankings: each window's ranking as ``[[word|count], ...]`` in rank order."""
    ranked = _trending(spark, base_dir, window_seconds, slide_seconds, n)
    return render(ranked, "window_end", key="word", count="count")


RANKING_TEXT_SQL = "WITH " + SENTENCE_WORDS + _TRENDING_COUNTS + """
SELECT window_end, '[' || string_agg('[' || word || '|' || CAST(count AS VARCHAR) || ']', ', ' ORDER BY rank) || ']'
       AS rankings
FROM r WHERE rank <= 5 GROUP BY window_end"""


def rolling_count(spark: SparkSession, base_dir: str, window_seconds: int = 300, slide_seconds: int = 60,
                  start: str = WEEK_START) -> DataFrame:
    """window_end, word, count, span_seconds over sliding windows, with one zero row on exit.

    ``span_seconds`` is the window's length, shortened during warm-up to the time since
    ``start``.
    """
    counts = sliding_counts(words(spark, base_dir), "word", _micros(), window_seconds, slide_seconds,
                            emit_zero_on_exit=True)
    since = floor_div(F.unix_micros("window_end") - utc_micros(start), 1_000_000)
    return counts.select("window_end", "word", "count",
                         F.least(F.lit(window_seconds).cast("bigint"), since).alias("span_seconds"))


ROLLING_COUNT_SQL = "WITH " + SENTENCE_WORDS + """,
s AS (SELECT word, CAST(floor(epoch_us(emitted_at) / 60000000) AS BIGINT) AS slot, count(*) AS n
      FROM words GROUP BY 1, 2),
c AS (SELECT slot + k AS e, word, sum(CASE WHEN k <= 5 THEN n ELSE 0 END) AS cnt
      FROM s, range(1, 7) t(k) GROUP BY 1, 2)
SELECT make_timestamp(e * 60000000) AS window_end, word, CAST(cnt AS BIGINT) AS count,
       CAST(least(300, e * 60 - epoch(TIMESTAMP '2026-05-04 00:00:00')) AS BIGINT) AS span_seconds
FROM c"""


def window_span(spark: SparkSession, base_dir: str, k: int = 5, start: str = WEEK_START,
                block_seconds: int = 3600) -> DataFrame:
    """sentence_id, source, emitted_at, span_seconds since the k-th previous sentence of the feed.

    The k-th previous tick comes from a blocked lag (blocks of ``block_seconds`` of event
    time), so a feed is not processed by a single task.
    """
    s = distinct_sentences(read_table(spark, base_dir, "sentences")).select("sentence_id", "source", "emitted_at")
    s = s.withColumn("_us", _micros())
    lagged = lag_k(s, ["source"], ["emitted_at", "sentence_id"], "_us", k,
                   slot_of(F.col("_us"), block_seconds), "_prev_us")
    origin = utc_micros(start)
    diff = F.col("_us") - F.coalesce(F.col("_prev_us"), origin)
    return lagged.select("sentence_id", "source", "emitted_at", floor_div(diff, 1_000_000).alias("span_seconds"))


WINDOW_SPAN_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, source, emitted_at FROM sentences)
SELECT sentence_id, source, emitted_at,
       CAST(floor((epoch_us(emitted_at) - coalesce(lag(epoch_us(emitted_at), 5) OVER (PARTITION BY source ORDER BY emitted_at, sentence_id),
                                                   epoch_us(TIMESTAMP '2026-05-04 00:00:00'))) / 1000000) AS BIGINT) AS span_seconds
FROM s"""


def running_count(spark: SparkSession, base_dir: str, block_seconds: int = 60) -> DataFrame:
    """sentence_id, pos, word, count: each occurrence's 1-based place among its word's occurrences.

    Occurrences are ordered by (emitted_at, sentence_id, pos). The numbering runs in blocks of
    ``block_seconds`` of event time, so a word with a large share of all rows is spread out.
    """
    w = words(spark, base_dir)
    numbered = running_number(w, ["word"], ["emitted_at", "sentence_id", "pos"],
                              slot_of(_micros(), block_seconds), "count")
    return numbered.select("sentence_id", "pos", "word", "count")


RUNNING_COUNT_SQL = "WITH " + SENTENCE_WORDS + """
SELECT sentence_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY emitted_at, sentence_id, pos) AS count
FROM words"""


def split_words(spark: SparkSession, base_dir: str, modes=SPLIT_MODES) -> DataFrame:
    """mode, sentence_id, pos, word: every sentence split under each empty-token mode."""
    s = read_table(spark, base_dir, "sentences")
    parts = None
    for mode in modes:
        w = sentence_words(s, mode, keep=("sentence_id",)).select(F.lit(mode).alias("mode"), "sentence_id", "pos", "word")
        parts = w if parts is None else parts.unionByName(w)
    return parts


SPLIT_WORDS_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, sentence FROM sentences WHERE sentence IS NOT NULL),
k AS (SELECT sentence_id, string_split(sentence, ' ') AS p,
             regexp_split_to_array(sentence, '[ \\t\\n\\r\\f\\x0B]+') AS ws,
             CASE WHEN regexp_replace(sentence, ' +$', '') = '' THEN []
                  ELSE string_split(regexp_replace(sentence, ' +$', ''), ' ') END AS dt
      FROM s),
m AS (
  SELECT 'keep' AS mode, sentence_id, p AS pieces FROM k
  UNION ALL SELECT 'drop_trailing', sentence_id, dt FROM k
  UNION ALL SELECT 'drop_empty', sentence_id, list_filter(p, lambda x: x <> '') FROM k
  UNION ALL SELECT 'whitespace', sentence_id, list_filter(ws, lambda x: x <> '') FROM k
)
SELECT mode, sentence_id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos, unnest(pieces) AS word FROM m"""


def split_lower(spark: SparkSession, base_dir: str, delimiter: str = " ") -> DataFrame:
    """request_id, pos, token: search args split on a literal delimiter, lower-cased, empties kept."""
    r = read_table(spark, base_dir, "search_requests").where(F.col("args").isNotNull())
    return r.select("request_id", F.posexplode(split_literal("args", delimiter)).alias("pos", "token")) \
            .select("request_id", F.col("pos").cast("int"), F.lower("token").alias("token"))


SPLIT_LOWER_SQL = """
SELECT request_id, CAST(generate_subscripts(string_split(args, ' '), 1) - 1 AS INTEGER) AS pos,
       lower(unnest(string_split(args, ' '))) AS token
FROM search_requests WHERE args IS NOT NULL"""


def filter_not_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence rows whose text is not null, empty, or only characters up to U+0020."""
    s = read_table(spark, base_dir, "sentences")
    return s.where(~is_blank("sentence")).select("sentence_id", "source", "emitted_at", "sentence")


FILTER_NOT_BLANK_SQL = """
SELECT sentence_id, source, emitted_at, sentence FROM sentences
WHERE sentence IS NOT NULL AND regexp_matches(sentence, '[^\\x00-\\x20]')"""


def filter_stop_words(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    """sentence_id, pos, word: words kept after removing short words and exact stop entries.

    The comparison uses the word trimmed of characters up to U+0020; the word itself is kept
    unchanged.
    """
    w = words(spark, base_dir).withColumn("_t", java_trim("word"))
    entries = stop_entries(read_table(spark, base_dir, "stop_words"))
    kept = w.where(F.char_length("_t") >= min_len)
    kept = kept.join(entries, kept["_t"] == entries["entry"], "left_anti")
    return kept.select("sentence_id", "pos", "word")


FILTER_STOP_WORDS_SQL = "WITH " + SENTENCE_WORDS + """,
stop AS (SELECT DISTINCT regexp_replace(regexp_replace(word, '^\\x{FEFF}', ''), '\\r$', '') AS entry FROM stop_words),
t AS (SELECT *, regexp_replace(word, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tw FROM words)
SELECT sentence_id, pos, word FROM t
WHERE length(tw) >= 3 AND tw NOT IN (SELECT entry FROM stop)"""


def external_split_word_count(spark: SparkSession, base_dir: str, command=None) -> DataFrame:
    """word, count, where sentences are split by an external program that keeps empty pieces.

    Each distinct non-null sentence goes to the program as one escaped line; every output line
    is one piece. The default program is an awk script splitting on single spaces.
    """
    s = distinct_sentences(read_table(spark, base_dir, "sentences")).where(F.col("sentence").isNotNull())
    pieces = pipe_lines(spark, s, F.col("sentence"), command or AWK_SPLIT_KEEP_EMPTY, out="word")
    return count_by(pieces, "word")


EXTERNAL_SPLIT_WORD_COUNT_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, sentence FROM sentences WHERE sentence IS NOT NULL)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(string_split(sentence, ' ')) AS w FROM s) GROUP BY w"""
