"""Matches of search requests are many times the requests and the index together, and are not to be shuffled."""

import random
import re

import pytest

from postflow.operators.asof import replies_as_of
from postflow.operators.hashtags import search_matches, search_replies

# Posts and requests made up for the test.
INDEX = [("sun", 1, "ann"), ("sea", 1, "ann"), ("sea", 2, "bo"), ("sun", 1, "bo"), ("ice", None, "cy")]
REQUESTS = [(1, "sun sea"), (2, "sea sun sea"), (3, "Sun"), (4, None), (5, " "), (6, "ice"), (7, "sea"), (7, "sea")]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(INDEX, "tag string, post_id bigint, username string"),
            spark.createDataFrame(REQUESTS, "request_id bigint, args string"))


def test_each_post_matches_a_request_once(tables):
    both, sea = {(1, "ann"), (1, "bo"), (2, "bo")}, [(1, "ann"), (2, "bo")]
    want = [(r, *post) for r in (1, 2) for post in both] + [(6, None, "cy")] + [(7, *post) for post in sea * 2]
    assert sorted(map(tuple, search_matches(*tables).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("search", [search_matches, search_replies])
def test_matches_are_not_shuffled(tables, search):
    lines = search(*tables)._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    depth = len(lines[at])
    for line in reversed(lines[:at + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:  # the join and what takes its rows
            assert "Exchange" not in line
            depth = indent


@pytest.mark.parametrize("per_task", [3, 1000])
def test_requests_are_answered_where_their_stretch_of_the_log_is(spark, per_task):
    rng = random.Random(6)
    # Postings and requests made up for the test; half of the requests come after the whole log.
    log = [(f"t{rng.randrange(6)}", rng.randrange(30), rng.choice("ab"), place) for place in range(1, 60)]
    asked = [(i, rng.choice([None, [], ["t1"], ["t1", "t4"], ["other"]]), rng.choice([0, 59, rng.randrange(60)])) for i in range(60)]
    want = {i: "," + "".join(f"{p}_{u}," for p, u in sorted({(p, u) for tag, p, u, at in log if tag in (terms or ()) and before - 20 < at <= before}))
            for i, terms, before in asked}
    replies = replies_as_of(spark.createDataFrame(log, "tag string, post_id long, username string, place long"),
                            spark.createDataFrame(asked, "request_id long, terms array<string>, place long"), 20, per_task)
    assert dict(map(tuple, replies.collect())) == want
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)", replies._jdf.queryExecution().executedPlan().toString())
    assert dealt and all("stretch" in keys for keys in dealt)  # matches are not shuffled by request
