"""DuckDB SQL building blocks shared by the reference queries of several jobs.

They restate the table semantics independently of the Spark code: which log messages are
valid posts, how tags are cleaned, and how the stop list is read.
"""

# Valid posts: one row per distinct message whose value is a JSON object with an integer id
# and a string user.screen_name.
VALID_POSTS = """
msgs AS (
  SELECT DISTINCT topic, log_partition, log_offset, msg_ts, value FROM tweet_log
),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM msgs
),
posts AS (
  SELECT topic, log_partition, log_offset, msg_ts,
         CAST(json_extract(j, '$.id') AS BIGINT) AS post_id,
         json_extract_string(j, '$.user.screen_name') AS username,
         CASE WHEN json_type(j, '$.created_at') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.created_at') AS BIGINT) END AS created_at,
         json_extract_string(j, '$.text') AS text,
         j
  FROM parsed
  WHERE json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.user.screen_name') = 'VARCHAR'
)"""

# Cleaned tags of post_index messages, distinct per message, without stop-word filtering.
INDEX_TAGS = VALID_POSTS + """,
raw_tags AS (
  SELECT log_partition, log_offset, msg_ts, post_id, username, created_at,
         unnest(json_extract_string(j, '$.entities.hashtags[*].text')) AS raw_tag
  FROM posts WHERE topic = 'post_index'
),
tags AS (
  SELECT DISTINCT log_partition, log_offset, msg_ts, post_id, username, created_at,
         lower(regexp_replace(raw_tag, '[^A-Za-z0-9]', '', 'g')) AS tag
  FROM raw_tags WHERE raw_tag IS NOT NULL
)"""

STOP_ENTRIES = """
stop AS (
  SELECT DISTINCT regexp_replace(regexp_replace(word, '^\\x{FEFF}', ''), '\\r$', '') AS entry
  FROM stop_words
)"""

# Postings: cleaned tags of post_index messages that survive the length and stop-word rules.
POSTINGS = INDEX_TAGS + "," + STOP_ENTRIES + """,
postings AS (
  SELECT * FROM tags
  WHERE tag <> '' AND length(tag) >= 3 AND tag NOT IN (SELECT entry FROM stop)
)"""

# The index: distinct entries of the last 20,000 postings in arrival order.
WINDOW_INDEX = POSTINGS + """,
last_postings AS (
  SELECT * FROM postings
  ORDER BY msg_ts DESC, log_partition DESC, log_offset DESC, tag DESC
  LIMIT 20000
),
idx AS (SELECT DISTINCT tag, post_id, username FROM last_postings)"""

# Words of the sentence feeds: one copy per sentence_id, split on U+0020, empty pieces dropped.
SENTENCE_WORDS = """
sent AS (SELECT DISTINCT sentence_id, source, emitted_at, sentence FROM sentences WHERE sentence IS NOT NULL),
pieces AS (
  SELECT sentence_id, source, emitted_at, unnest(string_split(sentence, ' ')) AS word,
         generate_subscripts(string_split(sentence, ' '), 1) AS piece_no
  FROM sent
),
words AS (
  SELECT sentence_id, source, emitted_at, word,
         CAST(row_number() OVER (PARTITION BY sentence_id ORDER BY piece_no) - 1 AS INTEGER) AS pos
  FROM pieces WHERE word <> ''
)"""
