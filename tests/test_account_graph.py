"""Influence scores, share cascades and value periods on small inputs made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.operators import cascades
from postflow.operators.cascades import first_sources, trace_origins
from postflow.operators.history import value_periods
from postflow.operators.influence import influence_scores
from postflow.session import dealt_once


def plain_scores(follows):
    names = sorted({name for row in follows for name in row if name is not None})
    place = {name: i for i, name in enumerate(names)}
    links = {row for row in follows if None not in row}
    follower_count = np.zeros(len(names))
    for _, follower in links:
        follower_count[place[follower]] += 1
    step = np.tile(np.where(follower_count == 0, 1 / len(names), 0.0), (len(names), 1))
    for account, follower in links:
        step[place[account], place[follower]] += 1 / follower_count[place[follower]]
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


def test_influence_equals_solving_the_equations(spark):
    rng = random.Random(3)
    follows = [(f"a{int(rng.paretovariate(0.7)) % 40}", f"a{rng.randrange(60)}") for _ in range(150)]
    # A circle that others only lead into, a long chain, a follower of itself and rows with one name.
    follows += [("x", "y"), ("y", "x"), ("x", "a1"), ("self", "self"), ("lone", None), (None, "idle"), ("x", "y")]
    follows += [(f"c{i}", f"c{i + 1}") for i in range(30)]
    want = plain_scores(follows)
    got = {r.account: r.score for r in influence_scores(spark.createDataFrame(follows, "account string, follower string")).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    for name, score in want.items():
        assert got[name] == pytest.approx(score, rel=1e-3), name


def test_links_stay_where_their_follower_is(spark):
    links = dealt_once(spark.range(90).selectExpr("id % 9 AS follower", "id AS account"), "follower")
    parts = dealt_once(spark.range(9).selectExpr("id AS follower", "1.0D AS part"), "follower")
    joined = links.join(parts.hint("merge"), "follower")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 90
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_influence_without_links_and_with_bad_settings(spark):
    none = spark.createDataFrame([], "account string, follower string")
    assert influence_scores(none).count() == 0
    with pytest.raises(ValueError):
        influence_scores(none, damping=1.0)
    with pytest.raises(ValueError):
        influence_scores(none, error=0)


def test_sources_are_found_by_url_and_by_follows(spark):
    rng = random.Random(4)
    # One url that everybody shares and many small ones; some follow nearly everybody, most a few.
    shares = [(f"u{0 if i % 3 == 0 else rng.randrange(1, 40)}", f"s{rng.randrange(50)}", dt.datetime(2026, 5, 4, 0, rng.randrange(30))) for i in range(400)]
    follows = [(f"s{rng.randrange(55)}", f"s{i}") for i in range(50) for _ in range(90 if i < 5 else 3)] + [(None, "s1"), ("s1", None)]
    first, followed = {}, set(follows)
    for url, sharer, at in shares:
        first[url, sharer] = min(at, first.get((url, sharer), at))
    want = {(url, sharer): min(((t, a) for (u, a), t in first.items() if u == url and t < at and (a, sharer) in followed), default=(None, None))[1]
            for (url, sharer), at in first.items()}
    got = first_sources(spark.createDataFrame(shares, "url string, sharer string, shared_at timestamp"),
                        spark.createDataFrame(follows, "account string, follower string")).collect()
    assert {(r.url, r.sharer): r.source for r in got} == want and len(got) == len(want)


def test_only_sharers_who_passed_a_url_on_are_traced(spark, monkeypatch):
    kept, whole = [], cascades.computed_once
    monkeypatch.setattr(cascades, "computed_once", lambda df: kept.append(whole(df)) or kept[-1])
    rows = [("u", "s0", None), ("u", "s1", "s0")] + [("u", f"t{i}", "s1") for i in range(100)]
    got = trace_origins(spark.createDataFrame(rows, "url string, sharer string, source string")).collect()
    assert {(r.origin, r.depth) for r in got if r.sharer[0] == "t"} == {("s0", 2)} and len(got) == 102
    assert [df.count() for df in kept[1:]] == [2] * len(kept[1:]) and len(kept) > 1


def test_long_chains_are_followed_to_their_end(spark):
    rows = [("u", f"s{i}", f"s{i - 1}" if i else None) for i in range(300)] + [("v", "s5", None), ("v", "s6", "s5")]
    got = {(r.url, r.sharer): (r.origin, r.depth) for r in trace_origins(spark.createDataFrame(rows, "url string, sharer string, source string")).collect()}
    assert got == {("u", f"s{i}"): ("s0", i) for i in range(300)} | {("v", "s5"): ("s5", 0), ("v", "s6"): ("s5", 1)}


@pytest.mark.parametrize("seconds", [1, 7, 1000])
def test_periods_do_not_depend_on_the_blocks(spark, seconds):
    rng = random.Random(8)
    start = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([1, 1, 1, 2, None]), start + dt.timedelta(seconds=rng.randrange(60)), rng.choice(["a", "b", "", None]), rng.choice([-1, 5, None, None]))
            for _ in range(150)]
    want = []
    for key in (1, 2):
        known, open_row = (None, None), None
        for at in sorted({r[1] for r in rows if r[0] == key}):
            new = [max((r[i] for r in rows if r[:2] == (key, at) and r[i] is not None), default=None) for i in (2, 3)]
            now = tuple(old if value is None else value for value, old in zip(new, known))
            if now != known:
                if open_row:
                    want.append((*open_row[:2], at, *open_row[2:]))
                known, open_row = now, (key, at, *now)
        want.append((*open_row[:2], None, *open_row[2:]))
    table = spark.createDataFrame(rows, "id int, at timestamp, name string, age int")
    block = F.floor(F.unix_seconds("at") / seconds)
    got = value_periods(table, "id", "at", ["name", "age"], block).select(
        "id", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "name", "age").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((k, int(a.timestamp()), b and int(b.timestamp()), *v) for k, a, b, *v in want), key=str)
