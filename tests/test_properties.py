"""Property tests: blocked prefix operators equal plain windows; rankings merge as specified."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from postflow.operators.counting import count_histogram
from postflow.operators.prefix import lag_k, running_sum
from postflow.operators.ranking import merge_rankings, top_n

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(-5, 5)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 20), k=st.integers(1, 4))
def test_blocked_prefix_equals_window(spark, rows, block, k):
    df = spark.createDataFrame(rows, "key string, t int, v int")
    blk = (F.col("t") / block).cast("long")
    w = Window.partitionBy("key").orderBy("t")
    want = df.select("key", "t", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.lag("v", k).over(w).alias("p"))
    got = lag_k(running_sum(df, ["key"], ["t"], "v", blk, "s"), ["key"], ["t"], "v", k, blk, "p")
    assert sorted(want.collect()) == sorted(got.select("key", "t", "s", "p").collect())


@SETTINGS
@given(counts=st.dictionaries(st.text("abcdef", min_size=1, max_size=3), st.integers(0, 50), min_size=1, max_size=20),
       split=st.integers(0, 20), n=st.integers(1, 8))
def test_merging_disjoint_rankings_equals_global_top(spark, counts, split, n):
    items = sorted(counts.items())
    left, right = items[:split], items[split:]
    schema = "key string, count long"
    lt = top_n(spark.createDataFrame(left or [("zz", 0)], schema), n=n)
    rt = top_n(spark.createDataFrame(right or [("zz", 0)], schema), n=n)
    merged = [(r.key, r["count"]) for r in merge_rankings([lt, rt], n=n).orderBy("rank").collect()]
    positive = sorted(((k, c) for k, c in items if c > 0), key=lambda kc: (-kc[1], kc[0]))[:n]
    assert merged == positive


@SETTINGS
@given(counts=st.lists(st.integers(0, 200), min_size=1, max_size=30), size=st.integers(1, 25))
def test_band_sizes_sum_to_number_of_keys(spark, counts, size):
    df = spark.createDataFrame(pd.DataFrame({"count": counts}))
    bands = count_histogram(df, "count", size).collect()
    assert sum(r.n_keys for r in bands) == len(counts)
