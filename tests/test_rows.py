"""Row helpers, the delimited sink and the text-file message stream."""

import os

from pyspark.sql import functions as F

from postflow.operators import taps
from postflow.operators.rows import (drop_slots, filter_keyword_table, filter_keywords, filter_not_null,
                                     project_fields, union_by_position)
from postflow.operators.taps import print_all, write_delimited


def test_project_and_null_filter(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id long, name string")
    out = project_fields(df, {"key": F.concat(F.col("id").cast("string"), F.lit("_"), F.col("name"))}, ["key"])
    assert [r.key for r in out.collect()] == ["1_a", None, None]
    assert filter_not_null(df, ["name"]).count() == 1
    assert filter_not_null(df, ["id"]).count() == 3


def test_keyword_filters(spark):
    df = spark.createDataFrame([(1, "Go #Tommout now"), (2, "tommouts here"), (3, None), (4, "JAISH and tommout")],
                               "id long, text string")
    assert sorted(r.id for r in filter_keywords(df, "text", ["tommout"]).collect()) == [1, 4]
    assert filter_keywords(df, "text", []).count() == 4
    kw = spark.createDataFrame([("Tommout",), ("jaish",)], "keyword string")
    assert sorted(r.id for r in filter_keyword_table(df, "text", kw, key="id").collect()) == [1, 4]


def test_union_by_position_and_drop_slots(spark):
    a = spark.createDataFrame([("x",)], "sentence string")
    b = spark.createDataFrame([("y",), ("y",)], "word string")
    assert [r[0] for r in union_by_position(a, b).collect()] == ["x", "y", "y"]
    counts = spark.createDataFrame([("k1", 0, 2), ("k2", 0, 1), ("k2", 1, 1)], "key string, slot long, count long")
    assert [(r.key, r.slot) for r in drop_slots(counts, [0]).collect()] == [("k2", 1)]


def test_delimited_sink_round_trip(spark, tmp_path):
    rows = [(f"{i}_user_{i}", f"tag{i % 7}") for i in range(2000)] + [("9_a,b", "x\"y")]  # a comma and a quote
    df = spark.createDataFrame(rows, "post_key string, tag string")
    path = str(tmp_path / "archive")
    write_delimited(df, ["post_key", "tag"], path, file_bytes=4_000)
    back = spark.read.schema("post_key string, tag string").csv(path)
    assert sorted(back.collect()) == sorted(df.collect())
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) > 5
    assert max(os.path.getsize(os.path.join(path, f)) for f in files) < 8_000


def test_printed_rows_travel_compressed(spark, monkeypatch, capsys):
    sent, unpack = [], taps.bz2.decompress
    monkeypatch.setattr(taps.bz2, "decompress", lambda part: sent.append(len(part)) or unpack(part))
    # Posts made up for the test.
    posts = spark.range(2000).selectExpr("id", "concat('a post with a\\nline break, number ', id) AS text", "CAST(NULL AS string) AS lang")
    print_all(posts, "posts", 600)
    label, *lines = capsys.readouterr().out.splitlines()
    assert label == "--- posts (2000 rows)"
    assert sorted(lines) == sorted(f"{i}\ta post with a\\nline break, number {i}\tNone" for i in range(2000))
    assert len(sent) == 4 and sum(sent) < sum(map(len, lines)) / 4
