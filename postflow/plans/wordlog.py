"""Jobs over the partitioned word log replayed in fixed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import append_suffix
from postflow.operators.batches import batch_totals, bucket_deltas as deltas_of, bucket_totals as totals_of, \
    count_changes
from postflow.operators.counting import count_by, count_histogram as histogram
from postflow.sources.replay import assign_batches
from postflow.sources.tables import read_table

TAKE = 3
BUCKET_SIZE = 10


def replay_batches(spark: SparkSession, base_dir: str, take: int = TAKE) -> DataFrame:
    """log_partition, log_offset, word, batch_id for every row of the log."""
    log = read_table(spark, base_dir, "word_log").select("log_partition", "log_offset", "word")
    return assign_batches(log, take).select("log_partition", "log_offset", "word", "batch_id")


_BATCHES = """
b AS (SELECT log_partition, log_offset, word,
             CAST((row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) - 1) // 3 AS BIGINT) AS batch_id
      FROM word_log)"""

REPLAY_BATCHES_SQL = "WITH " + _BATCHES + " SELECT * FROM b"


def global_count_batches(spark: SparkSession, base_dir: str, take: int = TAKE) -> DataFrame:
    """batch_id, count, total: rows per batch (null words included) and the running total."""
    return batch_totals(replay_batches(spark, base_dir, take))


GLOBAL_COUNT_BATCHES_SQL = "WITH " + _BATCHES + """,
c AS (SELECT batch_id, count(*) AS count FROM b GROUP BY batch_id)
SELECT batch_id, count, CAST(sum(count) OVER (ORDER BY batch_id) AS BIGINT) AS total FROM c"""


def word_count_changes(spark: SparkSession, base_dir: str, take: int = TAKE) -> DataFrame:
    """batch_id, word, count, prev_count for every word a batch touched."""
    return count_changes(replay_batches(spark, base_dir, take), "word")


_CHANGES = "WITH " + _BATCHES + """,
n AS (SELECT batch_id, word, count(*) AS n FROM b WHERE word IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT batch_id, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS count,
              CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_id) - n AS BIGINT) AS p FROM n),
changes AS (SELECT batch_id, word, count, CASE WHEN p > 0 THEN p END AS prev_count FROM ch)"""

WORD_COUNT_CHANGES_SQL = _CHANGES + " SELECT * FROM changes"


def bucket_deltas(spark: SparkSession, base_dir: str, take: int = TAKE, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """batch_id, bucket, delta: net change of each count band touched by a batch."""
    return deltas_of(word_count_changes(spark, base_dir, take), bucket_size)


_DELTAS = _CHANGES + """,
mv AS (
  SELECT batch_id, count // 10 AS bucket, 1 AS d FROM changes WHERE prev_count IS NULL
  UNION ALL SELECT batch_id, count // 10, 1 FROM changes WHERE prev_count IS NOT NULL AND count // 10 <> prev_count // 10
  UNION ALL SELECT batch_id, prev_count // 10, -1 FROM changes WHERE prev_count IS NOT NULL AND count // 10 <> prev_count // 10
),
deltas AS (SELECT batch_id, CAST(bucket AS BIGINT) AS bucket, CAST(sum(d) AS BIGINT) AS delta FROM mv GROUP BY 1, 2)"""

BUCKET_DELTAS_SQL = _DELTAS + " SELECT * FROM deltas"


def bucket_totals(spark: SparkSession, base_dir: str, take: int = TAKE, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """batch_id, bucket, count: size of each touched band after the batch."""
    return totals_of(bucket_deltas(spark, base_dir, take, bucket_size))


BUCKET_TOTALS_SQL = _DELTAS + """
SELECT batch_id, bucket, CAST(sum(delta) OVER (PARTITION BY bucket ORDER BY batch_id) AS BIGINT) AS count FROM deltas"""


def count_histogram(spark: SparkSession, base_dir: str, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """bucket, n_keys: how many distinct words have a total in each band."""
    log = read_table(spark, base_dir, "word_log").where(F.col("word").isNotNull()).select("word")
    return histogram(count_by(log, "word"), "count", bucket_size)


COUNT_HISTOGRAM_SQL = """
WITH c AS (SELECT word, count(*) AS n FROM word_log WHERE word IS NOT NULL GROUP BY word)
SELECT CAST(n // 10 AS BIGINT) AS bucket, count(*) AS n_keys FROM c GROUP BY 1"""


def exclaim_words(spark: SparkSession, base_dir: str, suffix: str = "!!!", times: int = 2) -> DataFrame:
    """log_partition, log_offset, word with ``suffix`` appended ``times`` times (nulls stay null)."""
    log = read_table(spark, base_dir, "word_log").select("log_partition", "log_offset", "word")
    for _ in range(times):
        log = log.withColumn("word", append_suffix("word", suffix))
    return log


EXCLAIM_WORDS_SQL = "SELECT log_partition, log_offset, word || '!!!' || '!!!' AS word FROM word_log"
