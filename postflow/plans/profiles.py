"""The gender and age profile feeds: joined one-to-one on user id, and as a history of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.history import value_periods
from postflow.operators.joins import join_duplicates as duplicates, join_expired as expired, \
    single_join as one_to_one
from postflow.sources.tables import read_table

TIMEOUT_SECONDS = 30


def _feeds(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "gender_feed"), read_table(spark, base_dir, "age_feed")


def single_join(spark: SparkSession, base_dir: str, out_fields=("gender", "age")) -> DataFrame:
    """gender, age: the i-th gender row of a user paired with the i-th age row."""
    g, a = _feeds(spark, base_dir)
    return one_to_one(g, a, "user_id", "gender", "age", list(out_fields))


_PAIRS = """
g AS (SELECT user_id, gender, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, gender NULLS FIRST) AS n FROM gender_feed),
a AS (SELECT user_id, age, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, age NULLS FIRST) AS n FROM age_feed)"""

SINGLE_JOIN_SQL = "WITH " + _PAIRS + """
SELECT g.gender, a.age FROM g JOIN a ON g.user_id IS NOT DISTINCT FROM a.user_id AND g.n = a.n"""


def join_expired(spark: SparkSession, base_dir: str, timeout_seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """user_id, side, ts of profile rows whose one-to-one join did not complete in time."""
    g, a = _feeds(spark, base_dir)
    return expired(g, a, "user_id", "gender", "age", "gender", "age", timeout_seconds)


JOIN_EXPIRED_SQL = "WITH " + _PAIRS + """,
j AS (SELECT g.user_id AS gu, g.ts AS gts, a.user_id AS au, a.ts AS ats, g.n AS gn, a.n AS an
      FROM g FULL OUTER JOIN a ON g.user_id IS NOT DISTINCT FROM a.user_id AND g.n = a.n)
SELECT gu AS user_id, 'gender' AS side, gts AS ts FROM j
WHERE gn IS NOT NULL AND (an IS NULL OR abs(epoch_us(gts) - epoch_us(ats)) > 30000000)
UNION ALL
SELECT au, 'age', ats FROM j
WHERE an IS NOT NULL AND (gn IS NULL OR abs(epoch_us(gts) - epoch_us(ats)) > 30000000)"""


def join_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """user_id, side, count for users whose same feed delivered twice while the join was pending."""
    g, a = _feeds(spark, base_dir)
    return duplicates(g, a, "user_id", "gender", "age")


JOIN_DUPLICATES_SQL = """
WITH r AS (SELECT user_id, ts, 'gender' AS side, 0 AS o FROM gender_feed
           UNION ALL SELECT user_id, ts, 'age', 1 FROM age_feed),
n AS (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY ts, o) - 1) // 2 AS rnd FROM r),
b AS (SELECT user_id, rnd, min(side) AS side, count(*) AS c FROM n GROUP BY user_id, rnd
      HAVING count(*) = 2 AND count(DISTINCT side) = 1),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rnd) AS k FROM b)
SELECT user_id, side, CAST(c AS BIGINT) AS count FROM f WHERE k = 1"""


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """user_id, valid_from, valid_to, gender, age: the periods in which each user's profile stayed the same."""
    g, a = _feeds(spark, base_dir)
    changes = g.select("user_id", "ts", "gender").unionByName(a.select("user_id", "ts", "age"), allowMissingColumns=True)
    return value_periods(changes, "user_id", "ts", ["gender", "age"], F.to_date("ts"))


PROFILE_HISTORY_SQL = """
WITH r AS (SELECT user_id, ts, gender, NULL AS age FROM gender_feed WHERE gender IS NOT NULL
           UNION ALL SELECT user_id, ts, NULL, age FROM age_feed WHERE age IS NOT NULL),
e AS (SELECT user_id, ts, max(gender) AS gender, max(age) AS age FROM r WHERE user_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT user_id, ts, last_value(gender IGNORE NULLS) OVER w AS gender, last_value(age IGNORE NULLS) OVER w AS age
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
c AS (SELECT *, lag(gender) OVER w AS old_gender, lag(age) OVER w AS old_age FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts))
SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to, gender, age
FROM c WHERE gender IS DISTINCT FROM old_gender OR age IS DISTINCT FROM old_age"""
