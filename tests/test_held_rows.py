"""Streams hold back recent rows only, whatever the length of the backlog. All rows are made up for the test."""

import datetime as dt
import os

from postflow.streaming import accounts, profiles, words
from postflow.streaming.state import read_list_state
from tests.tables import LOG_SCHEMA, T0, post, write_tables

EVENTS = "key string, at bigint, input int, number bigint, value string"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def held(spark, root, name, schema):
    assert not os.path.exists(f"{root}/checkpoint/state")  # no row went through a state store
    return read_list_state(spark, f"{root}/checkpoint", name, schema).collect()


def test_word_rankings_hold_the_last_hour(spark, tmp_path):
    rows = [(i, "feed_a", at(i), f"word{i}") for i in range(48)]
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    write_tables(spark, folder, {"sentences": (rows, "sentence_id bigint, source string, emitted_at timestamp, sentence string")})
    assert words.stream_trending_words(spark, folder, root=root).count() == 3 * 48
    kept = held(spark, root, "sentences", "sentence_id bigint, emitted_at timestamp, sentence string")
    assert sorted(r.sentence_id for r in kept) == [46, 47]


def test_profile_pairs_hold_the_last_two_days(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    write_tables(spark, folder, {"gender_feed": ([(i, "f", at(i)) for i in range(96)], "user_id bigint, gender string, ts timestamp"),
                                 "age_feed": ([(i, i, at(i)) for i in range(96)], "user_id bigint, age int, ts timestamp")})
    assert profiles.stream_single_join(spark, folder, root=root).count() == 96
    assert {int(r.key) for r in held(spark, root, "events", EVENTS)} == set(range(48, 96))


def test_busy_accounts_hold_what_may_still_complete(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    days = range(0, 240, 24)
    write_tables(spark, folder, {
        "tweet_log": ([("post_index", 0, h, None, at(h), post(h, f"user{h}", [])) for h in days], LOG_SCHEMA),
        "url_shares": ([(f"url{h}", f"user{h}", at(h + 1), None) for h in days], "url string, sharer string, shared_at timestamp, post_id bigint"),
        "user_follows": ([("star", f"user{h}", at(h + 2)) for h in days], "account string, follower string, since timestamp")})
    found = accounts.stream_busy_accounts(spark, folder, root=root)
    assert {(r.account, r.post_id, r.url, r.followed) for r in found.collect()} == {(f"user{h}", h, f"url{h}", "star") for h in days}
    assert {r.key for r in held(spark, root, "events", EVENTS)} == {"user168", "user192", "user216"}
