"""Streams equal their table form, also after a restart that replays the last micro-batch."""

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from postflow.plans import posts, search, wordlog, words
from postflow.streaming import profiles, wordlog as stream_wordlog, words as stream_words
from postflow.streaming.rankings import boards_of, ranking_schema
from postflow.streaming.runner import StreamRun
from postflow.streaming.sinks import Versions, committed_epochs, epoch_exists, read_epochs, write_epoch
from tests.helpers import TABLES, assert_same_rows, data_dir
from tests.tables import T0


def _drop_last_commit(root: str) -> None:
    """Simulate a crash after the sink wrote its output but before the batch was committed."""
    commits = sorted(glob.glob(os.path.join(root, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert commits
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def in_files(spark, base: str, folder, rows: slice = slice(None)) -> str:
    """Add the tables of ``base`` to ``folder`` in several files each, or only a part of the files."""
    for name in TABLES:
        table = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        for i in range(3)[rows]:
            part = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(3)) == i)
            part.coalesce(1).write.mode("append").parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job,sql", [
    (stream_wordlog.stream_global_count, stream_wordlog.STREAM_GLOBAL_COUNT_SQL),
    (stream_wordlog.stream_count_changes, wordlog.WORD_COUNT_CHANGES_SQL),
    (stream_wordlog.stream_histogram, wordlog.BUCKET_TOTALS_SQL),
], ids=["global_count", "count_changes", "histogram"])
def test_restart_replays_batches_once(spark, job, sql, tmp_path):
    base = data_dir("odd")
    root = str(tmp_path / "run")
    job(spark, base, root=root)
    _drop_last_commit(root)
    assert_same_rows(job(spark, base, root=root), sql, base)


@pytest.mark.parametrize("job,sql", [
    (stream_wordlog.stream_global_count, stream_wordlog.STREAM_GLOBAL_COUNT_SQL),
    (stream_wordlog.stream_count_changes, wordlog.WORD_COUNT_CHANGES_SQL),
    (stream_wordlog.stream_histogram, wordlog.BUCKET_TOTALS_SQL),
], ids=["global_count", "count_changes", "histogram"])
def test_batches_of_a_growing_log_are_those_of_the_whole_log(spark, job, sql, tmp_path):
    log, folder, root = spark.read.parquet(f"{data_dir('sf0.001')}/word_log.parquet"), str(tmp_path), str(tmp_path / "run")
    # Partitions stop inside a batch, and not all of them grow each time.
    ends = [F.lit(7) + F.col("log_partition"), F.when(F.col("log_partition") == 0, 100).otherwise(F.lit(7) + F.col("log_partition")), F.lit(1 << 40)]
    for before, end in zip([F.lit(0), *ends], ends):
        log.where((F.col("log_offset") >= before) & (F.col("log_offset") < end)).coalesce(1).write.mode("append").parquet(f"{folder}/word_log.parquet")
        found = job(spark, folder, root=root)
        stored = {tuple(r) for r in read_epochs(spark, f"{root}/out", ", ".join(f"{c} {t}" for c, t in found.dtypes)).drop("epoch").collect()}
        assert stored and stored <= {tuple(r) for r in found.collect()}
    assert_same_rows(found, sql, data_dir("sf0.001"))


def in_time(spark, base: str, folder, later: bool) -> str:
    """Add the first or the second half of the tables, as they arrived, to ``folder``.

    Rows up to half an hour (posts up to six hours) older than the newest of the first half follow in the second.
    """
    for name, arrival in (("sentences", "sentence_id"), ("tweet_log", "unix_micros(msg_ts)"), ("gender_feed", "unix_micros(ts)"),
                          ("age_feed", "unix_micros(ts)")):
        table = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        middle = table.selectExpr(f"percentile_approx({arrival}, 0.5)").first()[0]
        table.where(f"({arrival} > {middle}) = {later}").coalesce(1).write.mode("append").parquet(os.path.join(str(folder), f"{name}.parquet"))
    if not later:
        spark.read.parquet(f"{base}/stop_words.parquet").write.parquet(f"{folder}/stop_words.parquet")
    return str(folder)


def test_rows_ten_minutes_late_count_in_the_next_run(spark, tmp_path):
    # Sentences made up for the test.
    schema, folder = "sentence_id bigint, source string, emitted_at timestamp, sentence string", str(tmp_path / "tables")
    for rows in ([(1, 3600), (2, 7200)], [(3, 7200 - 600), (4, 7201), (1, 3600)]):
        spark.createDataFrame([(i, "feed_a", T0 + dt.timedelta(seconds=s), "word") for i, s in rows], schema).coalesce(1).write.mode(
            "append").parquet(f"{folder}/sentences.parquet")
        found = stream_words.stream_trending_words(spark, folder, root=str(tmp_path / "run"), window_seconds=1, slide_seconds=1)
    ends = found.select((F.col("window_end").cast("bigint") - int(T0.timestamp())).alias("end"), "count").collect()
    assert sorted(map(tuple, ends)) == [(3601, 1), (6601, 1), (7201, 1), (7202, 1)]


def test_open_windows_are_ranked_at_an_interval(spark, tmp_path):
    base, run = data_dir("sf0.001"), StreamRun(spark, "test", str(tmp_path / "run"))
    final = stream_words.stream_trending_words(spark, in_files(spark, base, tmp_path / "tables"), root=run.root, emit_seconds=1)
    assert_same_rows(final, words.TRENDING_WORDS_SQL, base)
    board = boards_of(run, ranking_schema("word"))
    assert board.latest().columns == final.columns and len(committed_epochs(spark, board.root)) in range(1, board.keep + 1)
    for wrong in ({"emit_seconds": 0}, {"n": 0}):
        with pytest.raises(ValueError):
            stream_words.stream_trending_words(spark, base, root=str(tmp_path / "wrong"), **wrong)


def test_few_versions_of_a_state_are_kept(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "state"), "id long", keep=2)
    for epoch in range(7):
        assert versions.before(epoch).count() == epoch
        versions.write(spark.range(epoch + 1).coalesce(1), epoch)
    assert committed_epochs(spark, versions.root) == [5, 6] and versions.latest().count() == 7 and versions.before(6).count() == 6
    # Versions of an earlier run are not removed.
    Versions(spark, versions.root, "id long", keep=2).write(spark.range(1), 7)
    assert committed_epochs(spark, versions.root) == [5, 6, 7]


def _word_batches(spark, batches):
    return spark.createDataFrame([(0, i, w, b) for i, (b, w) in enumerate(batches)], stream_wordlog.BATCH_SCHEMA)


def test_a_batch_delivered_again_later_is_not_added_twice(spark, tmp_path):
    deliveries = [[(0, "a"), (0, "b"), (1, "a")], [(1, "a"), (2, "a"), (2, None)], [(2, "a"), (2, None)], [(3, "c"), (3, "a")]]
    totals, changes, bands = (StreamRun(spark, "test", str(tmp_path / name)) for name in ("totals", "changes", "bands"))
    writers = [stream_wordlog.global_count_writer(spark, totals),
               stream_wordlog.count_change_writer(spark, changes, lambda df, epoch: write_epoch(df, changes.out, epoch)),
               stream_wordlog.histogram_writer(spark, bands, bucket_size=2)]
    for epoch, rows in enumerate(deliveries):
        for write in writers:
            write(_word_batches(spark, rows), epoch)
            write(_word_batches(spark, rows), epoch)
    got = [sorted(tuple(r)[:-1] for r in read_epochs(spark, run.out, schema).collect()) for run, schema in (
        (totals, "batch_id long, total long"), (changes, stream_wordlog.COUNT_CHANGE_SCHEMA), (bands, "batch_id long, bucket long, count long"))]
    assert got[0] == [(0, 2), (1, 3), (2, 5), (3, 7)]
    assert got[1] == [(0, "a", 1, None), (0, "b", 1, None), (1, "a", 2, 1), (2, "a", 3, 2), (3, "a", 4, 3), (3, "c", 1, None)]
    assert got[2] == [(0, 0, 2), (1, 0, 1), (1, 1, 1), (3, 0, 2), (3, 1, 0), (3, 2, 1)]


def test_a_half_written_epoch_does_not_count(spark, tmp_path):
    out = str(tmp_path / "out")
    write_epoch(spark.range(3).select("id"), out, 0)
    spark.range(5).select("id").write.parquet(f"{out}/epoch=1")  # files are there, the commit record is not
    assert epoch_exists(spark, out, 0) and not epoch_exists(spark, out, 1)
    assert read_epochs(spark, out, "id long").count() == 3
    write_epoch(spark.range(7).select("id"), out, 1)
    assert read_epochs(spark, out, "id long").count() == 10


def simulate_join(base: str, timeout_us: int = 30_000_000) -> collections.Counter:
    """Reference model of the streaming one-to-one join, run over whole tables."""
    con = duckdb.connect()
    rows = collections.defaultdict(list)
    for side, (table, col) in enumerate((("gender_feed", "gender"), ("age_feed", "age"))):
        for u, t, v in con.execute(f"SELECT user_id, epoch_us(ts), {col} FROM '{base}/{table}.parquet'").fetchall():
            rows[u].append((t, side, v))
    out = collections.Counter()
    for rs in rows.values():
        rs.sort(key=lambda r: (r[0], r[1], r[2] is not None, str(r[2]) if r[2] is not None else ""))
        pending = None
        for t, s, v in rs:
            if pending is None or t > pending[0] + timeout_us:
                pending = (t, s, v)
            elif s != pending[1]:
                g, a = (pending[2], v) if pending[1] == 0 else (v, pending[2])
                out[(g, a)] += 1
                pending = None
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stream_single_join_matches_model(spark, scale, tmp_path):
    base = data_dir(scale)
    got = collections.Counter((r.gender, r.age) for r in
                              profiles.stream_single_join(spark, base, root=str(tmp_path / "run")).collect())
    assert got == simulate_join(base)
