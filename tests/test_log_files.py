"""Message logs kept as files: offsets, restarts, and the jobs that follow them."""

import json

import pytest
from pyspark.sql import functions as F

from postflow.plans import search
from postflow.sources.log_files import _Reader, keep_messages
from postflow.sources.tables import read_table
from postflow.streaming.post_table import POST_TABLE_SQL, stream_post_table
from tests.helpers import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def log(spark):
    return read_table(spark, data_dir("sf0.001"), "tweet_log")


def halves(log):
    """Messages as they arrived: the first half of each partition, then all, so that the first is delivered again."""
    middle = log.selectExpr("percentile_approx(log_offset, 0.5)").first()[0]
    return [log.where(F.col("log_offset") <= middle), log]


def test_each_message_is_kept_and_read_once(spark, log, tmp_path):
    folder = str(tmp_path / "log")
    for part in halves(log):
        keep_messages(part, folder)
    reader = _Reader(folder)
    end = reader.latestOffset()
    rows = [r for p in reader.partitions({}, end) for b in reader.read(p) for r in zip(b.column("topic").to_pylist(), b.column("log_partition").to_pylist(),
                                                                                     b.column("log_offset").to_pylist())]
    want = {tuple(r) for r in log.select("topic", "log_partition", "log_offset").collect()}
    assert set(rows) == want and reader.partitions(end, end) == []
    key = max(end)
    some = [b for p in reader.partitions(end | {key: 2}, end | {key: 4}) for b in reader.read(p)]
    assert {(*key.split("/"), o) for b in some for o in b.column("log_offset").to_pylist()} == {(*key.split("/"), 2), (*key.split("/"), 3)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_post_table_has_the_newest_versions(spark, scale, tmp_path):
    assert_same_rows(stream_post_table(spark, data_dir(scale), root=str(tmp_path / "run")), POST_TABLE_SQL, data_dir(scale))


def test_post_table_takes_messages_in_any_order(spark, log, tmp_path):
    root, base = str(tmp_path / "run"), data_dir("sf0.001")
    for newer in (True, False):  # the newer half first
        for table in (log,):
            part = table.where((F.col("msg_ts") > F.lit("2026-05-07").cast("timestamp")) == newer)
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / "messages"))
        found = stream_post_table(spark, base, root=root, messages=spark.readStream.schema(log.schema).parquet(str(tmp_path / "messages")))
    assert_same_rows(found, POST_TABLE_SQL, base)
