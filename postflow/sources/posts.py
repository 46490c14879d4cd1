"""Decode the post log: JSON messages of two topics into typed post rows, plus a rejects table.

A message is a valid post when its value is one JSON object with an integer ``id`` and a string
``user.screen_name``. Everything else (null values, truncated text, text after the object, other
quotes, ids or names that are missing or of another type) is quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only the paths the jobs use are declared, so the JSON parser materialises nothing else.
# The post body is parsed only for jobs that read it: bodies can be very long. The user name is
# a variant, since a string column would also take numbers and objects.
POST_FIELDS = ("id: bigint, created_at: bigint, user: struct<screen_name: variant>, "
               "entities: struct<hashtags: array<struct<text: string>>>")
POST_FIELDS_WITH_TEXT = POST_FIELDS + ", text: string"

MESSAGE_KEY = ["topic", "log_partition", "log_offset"]


def decode_posts(log: DataFrame, with_text: bool = False) -> DataFrame:
    """Attach the parsed post and a validity flag to every log message (no rows dropped)."""
    fields = POST_FIELDS_WITH_TEXT if with_text else POST_FIELDS
    # As the only element of an array, an object with text after it is malformed.
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})
    name = F.col("_post.user.screen_name")
    return (log.withColumn("_parsed", parsed).withColumn("_post", F.get("_parsed", F.lit(0)))
            .withColumn("is_valid", F.coalesce((F.size("_parsed") == 1) & F.col("_post.id").isNotNull()
                                               & (F.schema_of_variant(name) == "STRING"), F.lit(False)))
            .drop("_parsed"))


def _typed(decoded: DataFrame, with_text: bool = False) -> DataFrame:
    extra = [c for c in ("msg_ts",) if c in decoded.columns]
    text = F.col("_post.text") if with_text else F.lit(None).cast("string")
    return decoded.select(
        *[c for c in MESSAGE_KEY if c in decoded.columns], *extra,
        F.col("_post.id").alias("post_id"),
        F.try_variant_get("_post.user.screen_name", "$", "string").alias("username"),
        F.coalesce(F.transform("_post.entities.hashtags", lambda h: h["text"]),
                   F.array().cast("array<string>")).alias("raw_tags"),
        F.col("_post.created_at").alias("created_at"),
        text.alias("text"),
    )


def valid_posts(log: DataFrame, with_text: bool = False) -> DataFrame:
    """One typed row per valid message, repeats included.

    Columns: topic, log_partition, log_offset, msg_ts, post_id, username, raw_tags
    (hashtag texts in document order, nulls kept), created_at (epoch ms) and text (null
    unless ``with_text``).
    """
    decoded = decode_posts(log, with_text)
    return _typed(decoded.where("is_valid"), with_text)


def distinct_messages(posts: DataFrame) -> DataFrame:
    """Keep one copy of each (topic, log_partition, log_offset); copies are identical."""
    return posts.dropDuplicates(MESSAGE_KEY)


def rejected_messages(log: DataFrame) -> DataFrame:
    """One row per distinct message that is not a valid post: topic, partition, offset, raw value."""
    decoded = decode_posts(log)
    return (decoded.where(~F.col("is_valid"))
            .select(*MESSAGE_KEY, "value")
            .dropDuplicates(MESSAGE_KEY))


def split_valid_and_rejected(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of one decode, for jobs that keep the good rows and quarantine the rest."""
    decoded = decode_posts(log)
    good = _typed(decoded.where("is_valid"))
    bad = decoded.where(~F.col("is_valid")).select(*MESSAGE_KEY, "value")
    return good, bad
