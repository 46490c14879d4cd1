"""One-to-one joins of streams. All events are made up for the test, but for those of the tables."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from postflow.sources.posts import valid_posts
from postflow.sources.tables import read_table
from postflow.streaming import accounts, profiles
from postflow.streaming.joins import match_events, one_to_one
from postflow.streaming.state import read_list_state
from tests.helpers import data_dir
from tests.tables import T0

FEEDS = "user_id bigint, {} {}, ts timestamp"


def groups_of(events, inputs, timeout_us):
    """Plain version: go over a key's sorted events once."""
    out, group, opened = [], {}, 0
    for at, source, value in events:
        if group and at > opened + timeout_us:
            group = {}
        opened = opened if group else at
        group.setdefault(source, value)
        if len(group) == inputs:
            out.append((opened, at, *(group[i] for i in range(inputs))))
            group = {}
    return out


def test_events_taken_in_parts_give_the_same_groups():
    rng = random.Random(1)
    for _ in range(300):
        inputs, timeout = rng.randint(2, 4), rng.randint(0, 6)
        events = sorted({(rng.randint(0, 40), rng.randrange(inputs), None, rng.choice("abc")) for _ in range(25)}, key=lambda e: (e[0], e[1], e[3]))
        want = groups_of([(at, source, value) for at, source, _, value in events], inputs, timeout)
        found, held, taken = [], [], -1
        for until in [*sorted(rng.sample(range(40), 3)), 100]:
            complete, held = match_events([*held, *(e for e in events if taken < e[0] <= until)], until, inputs, timeout)
            found, taken = found + complete, until
        assert [(a, b, *values) for a, b, values in found] == want


def write_feeds(spark, folder, genders, ages):
    for name, kind, rows in (("gender", "string", genders), ("age", "int", ages)):
        rows = [(user, value, T0 + dt.timedelta(seconds=s)) for user, value, s in rows]
        spark.createDataFrame(rows, FEEDS.format(name, kind)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}_feed.parquet")


def test_a_pending_row_completes_in_a_later_run(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    day = 86_400
    write_feeds(spark, folder, [(1, "f", 0), (2, "m", 5 * day)], [(1, 30, 7), (3, 50, 5 * day)])
    first = profiles.stream_single_join(spark, folder, root=root)
    assert [tuple(r) for r in first.collect()] == [("f", 30)]
    # Nine seconds after the opening, in another run; the partner of user 3 comes too late.
    write_feeds(spark, folder, [(3, "x", 5 * day + 31)], [(2, 40, 5 * day + 9)])
    second = profiles.stream_single_join(spark, folder, root=root)
    assert {tuple(r) for r in second.collect()} == {("f", 30), ("m", 40)}
    write_feeds(spark, folder, [(4, "z", 20 * day)], [(4, 1, 20 * day)])
    third = profiles.stream_single_join(spark, folder, root=root)
    assert sorted(tuple(r) for r in third.collect()) == [("f", 30), ("m", 40), ("z", 1)]
    # What the watermark has passed is written for good and no longer held.
    assert {r["key"] for r in read_list_state(spark, f"{root}/checkpoint", "events", "key string, at bigint, input int, number bigint, value string").collect()} == {"4"}


def test_busy_accounts_equal_a_plain_join(spark, tmp_path):
    base = data_dir("sf0.001")
    events = collections.defaultdict(set)
    posts = valid_posts(read_table(spark, base, "tweet_log").where("topic = 'post_index'"))
    for i, table in enumerate((posts.select("username", "msg_ts", "post_id"), read_table(spark, base, "url_shares").select("sharer", "shared_at", "url"),
                               read_table(spark, base, "user_follows").select("follower", "since", "account"))):
        name, at, value = table.columns
        for row in table.select(name, F.unix_micros(at), value).collect():
            events[row[0]].add((row[1], i, row[2]))
    want = collections.Counter((name, *group) for name, own in events.items() for group in groups_of(sorted(own), 3, 86_400_000_000))
    found = accounts.stream_busy_accounts(spark, base, root=str(tmp_path / "run"))
    found = found.select("account", F.unix_micros("opened_at"), F.unix_micros("completed_at"), "post_id", "url", "followed")
    assert want and collections.Counter(map(tuple, found.collect())) == want


def test_joins_need_two_inputs_and_a_timeout(spark):
    with pytest.raises(ValueError, match="two"):
        one_to_one([spark.range(1)], 1)
    with pytest.raises(ValueError, match="timeout"):
        one_to_one([spark.range(1)] * 2, -1)
