"""Golden vectors: small made-up inputs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postflow.functions.text import is_blank, normalize_text, split_tokens
from postflow.operators.batches import batch_totals, bucket_deltas, bucket_totals, count_changes
from postflow.operators.counting import slot_counts
from postflow.operators.joins import join_duplicates, join_expired, single_join
from postflow.operators.prefix import lag_k, running_count
from postflow.operators.ranking import merge_rankings, ranking_text, top_n, top_n_latest
from postflow.operators.windows import sliding_counts
from postflow.plans import search
from postflow.sources.replay import assign_batches
from tests.tables import LOG_SCHEMA, REQUEST_SCHEMA, STOP_SCHEMA, T0, post, write_tables

SEC = dt.timedelta(seconds=1)


# ---- sliding counts: counts at each tick, a dash (None) meaning no row -------------------------
@pytest.mark.parametrize("slots,rows,expected", [
    (2, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 2, 0, 1, 1, 0, None]),
    (3, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 2, 1, 1, 1, 0]),
    (4, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 3, 1, 1, 1]),
    (5, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 6, 3, 1, 1]),
    (5, [3, 11, 5, 13, 7, 17, 0, 3, 50, 600, 7000], [3, 14, 19, 32, 39, 53, 42, 40, 77, 670, 7653]),
])
def test_sliding_counts_at_each_tick(spark, slots, rows, expected):
    data = [("k", T0 + slot * SEC) for slot, n in enumerate(rows) for _ in range(n)]
    df = spark.createDataFrame(data, "key string, ts timestamp")
    out = sliding_counts(df, "key", F.unix_micros("ts"), slots, 1, emit_zero_on_exit=True)
    t0 = int(T0.timestamp())
    got = {r.e - t0 - 1: r["count"] for r in out.select(F.unix_seconds("window_end").alias("e"), "count").collect()}
    for tick, want in enumerate(expected):
        assert got.get(tick) == want, (tick, got)


def test_sliding_counts_need_whole_slides(spark):
    df = spark.createDataFrame([("k", T0)], "key string, ts timestamp")
    with pytest.raises(ValueError):
        sliding_counts(df, "key", F.unix_micros("ts"), 10, 3)


# ---- slot counts ---------------------------------------------------------------------------
def test_slot_counts(spark):
    rows = [("foo", T0)] * 3 + [("bar", T0)] * 2 + [("baz", T0 + 60 * SEC)]
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    got = {(r.key, r.slot - int(T0.timestamp()) // 60): r["count"]
           for r in slot_counts(df, "key", F.unix_micros("ts"), 60).collect()}
    assert got == {("foo", 0): 3, ("bar", 0): 2, ("baz", 1): 1}


# ---- window span: k-th previous tick, or the start -------------------------------------------
@pytest.mark.parametrize("lag,gaps,expected", [
    (1, [1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 4, 5, 6, 7]),
    (2, [1, 2, 3, 4, 5, 6, 7], [1, 3, 5, 7, 9, 11, 13]),
    (3, [2, 2, 2, 2, 2, 2, 2], [2, 4, 6, 6, 6, 6, 6]),
    (5, [1, 2, 3, 4, 5, 6, 7], [1, 3, 6, 10, 15, 20, 25]),
])
def test_window_span_vectors(spark, lag, gaps, expected):
    t, rows = 0, []
    for i, g in enumerate(gaps):
        t += g
        rows.append(("s", i, t))
    df = spark.createDataFrame(rows, "series string, i int, t long")
    # blocks of 4 seconds so that the lag crosses block boundaries
    out = lag_k(df, ["series"], ["t", "i"], "t", lag, (F.col("t") / 4).cast("long"), "prev")
    got = [r.t - (r.prev if r.prev is not None else 0) for r in out.orderBy("i").collect()]
    assert got == expected


def test_running_count_across_blocks_and_keys(spark):
    rows = [("a", i) for i in range(10)] + [("b", i) for i in range(0, 10, 3)]
    df = spark.createDataFrame(rows, "k string, t long")
    out = running_count(df, ["k"], ["t"], (F.col("t") / 3).cast("long"), "n").collect()
    assert sorted((r.k, r.t, r.n) for r in out) == sorted(
        [("a", i, i + 1) for i in range(10)] + [("b", t, j + 1) for j, t in enumerate(range(0, 10, 3))])


# ---- rankings ------------------------------------------------------------------------------
COUNTS = {k: i + 1 for i, k in enumerate("ABCDEFGH")}


def _ranking(spark, keys, counts=COUNTS):
    return spark.createDataFrame([(k, counts[k]) for k in keys], "key string, count long")


def test_top_n_orders_by_count(spark):
    out = top_n(_ranking(spark, "GBFACDEH"), n=10).orderBy("rank").collect()
    assert [r.key for r in out] == list("HGFEDCBA")
    assert [r["rank"] for r in out] == list(range(1, 9))


def test_top_n_size_cap_and_bad_n(spark):
    assert top_n(_ranking(spark, "ABCD"), n=2).count() == 2
    for bad in (0, -1, -2, -10):
        with pytest.raises(ValueError):
            top_n(_ranking(spark, "AB"), n=bad)


def test_top_n_rejects_null_keys_and_negative_counts(spark):
    for rows in ([(None, 1)], [("A", -1)]):
        df = spark.createDataFrame(rows, "key string, count long")
        with pytest.raises(Exception):
            top_n(df, n=3).collect()


def test_merge_replaces_and_prunes_zeros(spark):
    first = _ranking(spark, "BFA")
    second = _ranking(spark, "CDE")
    assert [r.key for r in merge_rankings([first, second], n=10).orderBy("rank").collect()] == list("FEDCBA")
    zeros = spark.createDataFrame([("B", 2), ("D", 4), ("C", 3), ("W", 0), ("X", 0), ("Y", 0), ("Z", 0)],
                                  "key string, count long")
    assert [r.key for r in merge_rankings([zeros], n=10).orderBy("rank").collect()] == list("DCB")
    # a later count replaces an earlier one, even when lower
    later = spark.createDataFrame([("F", 1)], "key string, count long")
    got = {r.key: r["count"] for r in merge_rankings([first, later], n=10).collect()}
    assert got["F"] == 1


def test_latest_count_replaces_older(spark):
    updates = spark.createDataFrame([("A", 1, 1), ("A", 3, 2), ("A", 2, 3), ("B", 5, 1)],
                                    "key string, count long, order int")
    got = [(r.key, r["count"]) for r in top_n_latest(updates, n=5).orderBy("rank").collect()]
    assert got == [("B", 5), ("A", 2)]


def test_ranking_text_format(spark):
    ranked = spark.createDataFrame([(1, 1, "ab", 3), (1, 2, "cd", 1), (2, 1, "x|y", 7)],
                                   "w int, rank int, key string, count long")
    got = {r.w: r.rankings for r in ranking_text(ranked, "w").collect()}
    assert got == {1: "[[ab|3], [cd|1]]", 2: "[[x|y|7]]"}


# ---- partitioned word log -----------------------------------------------------------------------
WORD_LOG = {0: "cat dog chicken cat dog apple", 1: "cat dog apple banana",
            2: "cat cat cat cat cat dog dog dog dog"}


def _word_log(spark):
    rows = [(p, o, w) for p, text in WORD_LOG.items() for o, w in enumerate(text.split())]
    return assign_batches(spark.createDataFrame(rows, "log_partition int, log_offset long, word string"), 3)


def test_batch_totals(spark):
    got = {r.batch_id: (r["count"], r.total) for r in batch_totals(_word_log(spark)).collect()}
    assert got == {0: (9, 9), 1: (7, 16), 2: (3, 19)}


def test_count_changes_and_bands(spark):
    changes = count_changes(_word_log(spark), "word")
    got = {(r.batch_id, r.word): (r["count"], r.prev_count) for r in changes.collect()}
    assert got == {(0, "apple"): (1, None), (0, "cat"): (5, None), (0, "chicken"): (1, None),
                   (0, "dog"): (2, None), (1, "apple"): (2, 1), (1, "banana"): (1, None),
                   (1, "cat"): (8, 5), (1, "dog"): (4, 2), (2, "dog"): (7, 4)}
    totals = bucket_totals(bucket_deltas(changes, 3))
    got = {(r.batch_id, r.bucket): r["count"] for r in totals.collect()}
    assert got == {(0, 0): 3, (0, 1): 1, (1, 0): 3, (1, 1): 1, (1, 2): 1, (2, 1): 0, (2, 2): 2}


# ---- one-to-one join -----------------------------------------------------------------------------
def _feeds(spark, genders, ages):
    g = spark.createDataFrame(genders, "user_id long, gender string, ts timestamp")
    a = spark.createDataFrame(ages, "user_id long, age int, ts timestamp")
    return g, a


def test_single_join_example(spark):
    g, a = _feeds(spark, [(i, "male" if i % 2 == 0 else "female", T0 + i * SEC) for i in range(10)],
                  [(i, i + 20, T0 + (20 - i) * SEC) for i in range(10)])
    got = sorted((r.gender, r.age) for r in single_join(g, a, "user_id", "gender", "age", ["gender", "age"]).collect())
    assert got == sorted(("male" if i % 2 == 0 else "female", i + 20) for i in range(10))
    with pytest.raises(ValueError):
        single_join(g, a, "user_id", "gender", "age", ["gender", "height"])


def test_join_edge_cases(spark):
    g, a = _feeds(spark,
                  [(1, "m", T0), (2, "f", T0), (3, "m", T0), (3, "m", T0 + SEC), (4, "f", T0), (4, "f", T0 + 2 * SEC),
                   (None, "x", T0)],
                  [(2, 30, T0 + 60 * SEC), (3, 40, T0 + 2 * SEC), (4, 50, T0 + SEC), (4, 51, T0 + 3 * SEC),
                   (None, 9, T0 + SEC)])
    pairs = sorted((r.gender, r.age) for r in single_join(g, a, "user_id", "gender", "age", ["gender", "age"]).collect())
    assert pairs == [("f", 30), ("f", 50), ("f", 51), ("m", 40), ("x", 9)]
    expired = sorted((r.user_id, r.side) for r in
                     join_expired(g, a, "user_id", "gender", "age", "gender", "age", 30).collect())
    # user 1 has no partner; user 2's partner came after the timeout; user 3's second gender row is alone
    assert expired == [(1, "gender"), (2, "age"), (2, "gender"), (3, "gender")]
    dups = {r.user_id: (r.side, r["count"]) for r in join_duplicates(g, a, "user_id", "gender", "age").collect()}
    # user 3: gender, gender first; user 4: gender, age, gender, age is fine
    assert dups == {3: ("gender", 2)}


# ---- posts, index and search ------------------------------------------------------------------
def _posts_folder(spark, tmp_path):
    msgs = [
        post(1, "ann", ["Spark", "SPARK!", "the", "ai"]),
        post(2, "bo_b", ["Big_Data", "spark"]),
        post(3, "cy", ["Café", "日本"]),
        post(4, "di", None),
        '{"id": 5, "user": {"screen_name": "ed"}, "entities": {"hasht',  # made-up truncated message
        post(6, None, ["spark"]),
    ]
    log = [("post_index", 0, i + 1, None, T0 + (i + 1) * SEC, v) for i, v in enumerate(msgs)]
    log.append(log[1])  # a redelivered copy
    stop = [(1, "﻿a\r"), (2, "the\r")]
    reqs = [(1, "spark bigdata", T0), (2, "Spark", T0), (3, "spark", T0), (4, "bigdata", T0), (5, "spark caf", T0),
            (6, None, T0), (7, "  ", T0)]
    return write_tables(spark, tmp_path, {"tweet_log": (log, LOG_SCHEMA), "stop_words": (stop, STOP_SCHEMA),
                                          "search_requests": (reqs, REQUEST_SCHEMA)})


@pytest.mark.parametrize("window,expected", [
    (4, {1: ",1_ann,2_bo_b,", 2: ",", 3: ",1_ann,2_bo_b,", 4: ",2_bo_b,", 5: ",1_ann,2_bo_b,3_cy,"}),
    (3, {3: ",2_bo_b,", 5: ",2_bo_b,3_cy,"}),
    (2, {4: ",", 5: ",2_bo_b,3_cy,"}),
])
def test_search_replies_with_window(spark, tmp_path, window, expected):
    folder = _posts_folder(spark, tmp_path)
    got = {r.request_id: r.reply for r in search.hashtag_search(spark, folder, window=window).collect()}
    assert got[6] == "," and got[7] == ","
    for rid, reply in expected.items():
        assert got[rid] == reply


def test_postings_and_rejects(spark, tmp_path):
    from postflow.plans import posts

    folder = _posts_folder(spark, tmp_path)
    got = sorted((r.post_id, r.tag) for r in search.postings(spark, folder).distinct().collect())
    assert got == [(1, "spark"), (2, "bigdata"), (2, "spark"), (3, "caf")]
    rejected = sorted(r.log_offset for r in posts.post_rejects(spark, folder).collect())
    assert rejected == [5, 6]


# ---- text -------------------------------------------------------------------------------------
def test_split_modes(spark):
    df = spark.createDataFrame([(" a  b\tc ",)], "t string")
    got = {m: df.select(split_tokens("t", m).alias("x")).first().x
           for m in ("keep", "drop_trailing", "drop_empty", "whitespace")}
    assert got == {"keep": ["", "a", "", "b\tc", ""], "drop_trailing": ["", "a", "", "b\tc"],
                   "drop_empty": ["a", "b\tc"], "whitespace": ["a", "b", "c"]}


def test_blank_and_normalize(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\t\n",), (" ",), ("x",)], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [True, True, True, True, False, False]
    df = spark.createDataFrame([("Café",), ("Big_Data!",), ("日本",)], "t string")
    assert [r.n for r in df.select(normalize_text("t").alias("n")).collect()] == ["caf", "bigdata", ""]


def test_natural_join_of_three_inputs(spark):
    from postflow.operators.joins import natural_single_join

    g = spark.createDataFrame([(1, "m", T0), (2, "f", T0), (None, "x", T0), (1, "m2", T0 + SEC)],
                              "id long, gender string, ts timestamp")
    a = spark.createDataFrame([(1, 30, T0), (2, 40, T0 + SEC), (None, 9, T0), (1, 31, T0 + 2 * SEC)],
                              "id long, age int, ts timestamp")
    c = spark.createDataFrame([(1, "nyc", T0), (None, "sf", T0), (1, "la", T0 + SEC)],
                              "id long, city string, ts timestamp")
    got = sorted(natural_single_join([g, a, c], ["id", "gender", "age", "city"]).collect(),
                 key=lambda r: (r.id is None, r.id or 0, r.gender))
    assert [tuple(r) for r in got] == [(1, "m", 30, "nyc"), (1, "m2", 31, "la"), (None, "x", 9, "sf")]
    with pytest.raises(ValueError):
        natural_single_join([g, a], ["height"])
    with pytest.raises(ValueError):
        natural_single_join([g.withColumnRenamed("id", "uid"), a], ["age"])
    # a field all inputs share joins as part of the key
    both = natural_single_join([g.select("id", "gender", "ts"), g.select("id", "gender", "ts")], ["id", "gender"])
    assert both.count() == g.count()


def test_stream_parameters_are_checked_up_front(spark):
    from postflow.streaming.words import stream_rolling_count, stream_trending_words

    with pytest.raises(ValueError):
        stream_trending_words(spark, "unused", n=0)
    with pytest.raises(ValueError):
        stream_rolling_count(spark, "unused", window_seconds=100, slide_seconds=60)
