"""What accounts do: profiles joined from three inputs, and activity by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.graph import distinct_count
from postflow.operators.influence import influence_scores
from postflow.operators.joins import natural_single_join
from postflow.operators.rows import union_by_position
from postflow.plans.sql_fragments import VALID_POSTS
from postflow.sources.posts import valid_posts
from postflow.sources.tables import read_table


def account_profiles(spark: SparkSession, base_dir: str,
                     fields: tuple[str, ...] = ("account", "posts", "shared_urls", "followers")) -> DataFrame:
    """One row per account that posts, shares and is followed, with the chosen ``fields``."""
    posts = valid_posts(read_table(spark, base_dir, "tweet_log")).withColumnRenamed("username", "account")
    shares = read_table(spark, base_dir, "url_shares").withColumnRenamed("sharer", "account")
    return natural_single_join([
        distinct_count(posts, "account", "post_id", "posts"),
        distinct_count(shares, "account", "url", "shared_urls"),
        distinct_count(read_table(spark, base_dir, "user_follows"), "account", "follower", "followers"),
    ], list(fields))


ACCOUNT_PROFILES_SQL = "WITH " + VALID_POSTS + """,
p AS (SELECT username AS account, count(DISTINCT post_id) AS posts FROM posts GROUP BY 1),
s AS (SELECT sharer AS account, count(DISTINCT url) AS shared_urls FROM url_shares GROUP BY 1),
f AS (SELECT account, count(DISTINCT follower) AS followers FROM user_follows GROUP BY 1)
SELECT account, posts, shared_urls, followers FROM p JOIN s USING (account) JOIN f USING (account)"""


def daily_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """day, accounts: distinct accounts that posted, shared or followed on each UTC day."""
    posts = valid_posts(read_table(spark, base_dir, "tweet_log")).where("created_at is not null")
    actions = union_by_position(
        posts.select("username", F.timestamp_millis("created_at").alias("at")),
        read_table(spark, base_dir, "url_shares").select("sharer", "shared_at"),
        read_table(spark, base_dir, "user_follows").select("follower", "since"))
    days = actions.where("at is not null and username is not null").select("username", F.to_date("at").alias("day"))
    return distinct_count(days, "day", "username", "accounts")


DAILY_ACTIVE_ACCOUNTS_SQL = "WITH " + VALID_POSTS + """,
a AS (SELECT username AS name, CAST(epoch_ms(created_at) AS DATE) AS day FROM posts WHERE created_at IS NOT NULL
      UNION ALL SELECT sharer, CAST(shared_at AT TIME ZONE 'UTC' AS DATE) FROM url_shares
      UNION ALL SELECT follower, CAST(since AT TIME ZONE 'UTC' AS DATE) FROM user_follows)
SELECT day, count(DISTINCT name) AS accounts FROM a WHERE day IS NOT NULL AND name IS NOT NULL GROUP BY day"""


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """account, score: influence in the follower graph, where influential followers count for more."""
    return influence_scores(read_table(spark, base_dir, "user_follows"))
